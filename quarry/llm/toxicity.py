"""Toxicity scores from confirmed toxic documents and unlabelled text.

Positive-unlabelled learning: no document is taken as clean. With the class prior p,
the risk of calling unlabelled text clean, less the share of it that toxic documents
cause, estimates the risk on clean text; that part is kept from falling below zero
(it cannot truly be negative, and a flexible model would otherwise drive it there).
The model is linear over words and word beginnings and is fitted with numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import text_slices

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7)


def features(text: str) -> set[str]:
    """Distinct lower-case words of a text and, marked ``~``, their beginnings."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({"~" + w[:n] for w in words if len(w) > n} for n in PREFIXES))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability-like score from 0 to 1; an empty text scores by the bias alone."""
        get = self.weights.get
        total = self.bias + sum(sorted(get(f, 0.0) for f in features(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_non_negative(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, size: int, prior: float,
                     turns: int = 1200, rate: float = 0.05, decay: float = 1e-5,
                     slack: float = 0.25) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with sigmoid loss.

    ``rows``/``columns`` list the features present in each document; ``positive`` marks
    confirmed documents, all others are unlabelled. ``slack`` is the part of the prior by
    which the clean risk may fall below zero, which sampling alone can cause. Adam on the
    full sample.
    """
    n = len(positive)
    w = np.zeros(size + 1)
    mean, var = np.zeros(size + 1), np.zeros(size + 1)
    share = np.where(positive, 1 / max(1, positive.sum()), 1 / max(1, (~positive).sum()))
    w[size] = np.log(prior / (1 - prior))
    for t in range(1, turns + 1):
        f = np.bincount(rows, w[columns], n) + w[size]
        p = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        # Expected loss of calling clean text toxic: all unlabelled text less its toxic part.
        clean_risk = (share * p)[~positive].sum() - prior * (share * p)[positive].sum()
        slope = share * p * (1 - p)
        toxic = np.where(positive, -prior * slope, 0.0)
        clean = np.where(positive, -prior * slope, slope)
        # Well below zero the clean part is overfitted: step back on it alone.
        g = toxic + clean if clean_risk >= -slack * prior else -clean
        grad = np.append(np.bincount(columns, g[rows], size), g.sum())
        grad[:size] += decay * w[:size]
        mean = 0.9 * mean + 0.1 * grad
        var = 0.999 * var + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(var / (1 - 0.999 ** t)) + 1e-8)
    return w[:size], float(w[size])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_positive: int = 3000,
          max_unlabelled: int = 9000, max_features: int = 4000, min_lift: float = 5.0,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``max_positive`` toxic and ``max_unlabelled`` unlabelled documents.

    The unlabelled ones are drawn from all usable documents, toxic ones included, so that
    the class prior holds for them.

    ``usable`` is a condition on ``id_col`` that keeps rows out of training. The class
    prior is the share of toxic documents among the usable labels. Features are those that
    toxic documents hold more often than the others by ``min_lift`` standard errors. Which documents are
    drawn depends on a hash of their ids only. Without any toxic example the model
    scores every text 0.
    """
    usable = F.lit(True) if usable is None else usable
    known = (labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ToxicityModel({}, -30.0)
    prior = min(max(prior, 0.001), 0.999)
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").select("id").orderBy(order, "id").limit(max_positive)
    others = (docs.where(usable).select(F.col(id_col).alias("id")).where("id is not null")
              .orderBy(order, "id").limit(max_unlabelled))
    sample = chosen.select("id", F.lit(True).alias("positive")).union(others.select("id", F.lit(False)))

    def found(batches):
        for part, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("positive"), pa.array([sorted(features(t)) for t in texts])],
                ["id", "positive", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    drawn = texts.join(F.broadcast(sample), "id").select("id", "positive", "text").mapInArrow(
        found, f"id {kind}, positive boolean, features array<string>")  # the sample's size is bounded above
    sizes = dict(sample.groupBy("positive").count().collect())
    counts = (drawn.select("positive", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u")).where("p >= 5"))
    n_toxic, n_other = (max(1, sizes.get(k, 0)) for k in (True, False))
    pooled = (F.col("p") + F.col("u")) / (n_toxic + n_other)
    spread = F.greatest(pooled * (1.0 - pooled), F.lit(1e-12)) * (1 / n_toxic + 1 / n_other)
    lift = (F.col("p") / n_toxic - F.col("u") / n_other) / F.sqrt(spread)
    names = [r[0] for r in counts.withColumn("lift", lift).where(F.col("lift") >= min_lift)
             .orderBy(F.col("lift").desc(), "feature").limit(max_features).select("feature").collect()]
    index = {f: i for i, f in enumerate(names)}
    spark = docs.sparkSession
    kept = spark.createDataFrame([(f, i) for f, i in index.items()], "feature string, i int")
    table = (drawn.select("id", "positive", F.explode("features").alias("feature")).join(F.broadcast(kept), "feature")
             .groupBy("id", "positive").agg(F.collect_list("i").alias("present")).orderBy("id").toArrow())
    present = table.column("present").to_pylist()
    rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
    columns = np.array([i for p in present for i in sorted(p)], np.int64)
    positive = np.array(table.column("positive").to_pylist(), bool)
    # Drawn documents without any of the features count as well.
    bare = [np.full(sizes.get(k, 0) - int((positive == k).sum()), k) for k in (True, False)]
    positive = np.concatenate([positive, *bare]).astype(bool)
    weights, bias = fit_non_negative(rows, columns, positive, len(names), prior)
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; NULL and empty texts get the model's base score."""
    def run(batches):
        for part, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([model.score(t) for t in texts], pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``limit``."""
    def run(batches):
        for part, texts in text_slices(batches, text_col):
            yield part.filter(pa.array([model.score(t) < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
