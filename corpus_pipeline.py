"""Prepare a document corpus for training: drop toxic texts and near copies, mask secrets, pack tokens."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import near_dedup, packing, secrets, toxicity
from quarry.llm.queries import vocabulary
from quarry.session import new_run_dir, write_table
from quarry.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the folder's labels does not call toxic.

    A NULL text counts as empty; repeated rows are judged alike. No documents give no documents.
    """
    return toxicity.keep_clean(docs, toxicity.train(docs, read(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies (80 % common shingles or more), the one with the smallest id.

    Rows are told apart by a key of their own, so repeated and NULL ids do no harm. NULL ids
    come last. Rows without words are copies of nothing and stay.
    """
    key = next(name for n in itertools.count() if (name := f"row_key_{n}") not in docs.columns)
    rows = write_table(docs.withColumn(key, F.monotonically_increasing_id()), f"{new_run_dir(spark, 'near-copies')}/rows")
    found = near_dedup.near_duplicates(rows, percent=80, id_col=key).select(key, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("row"))
    first = rows.select(key, "doc_id").join(found, key).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(key)), key, "left_semi").drop(key)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked and their length kept true; NULL texts stay NULL, repeated rows stay."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of at most 2048 tokens that hold every document.

    An empty or NULL text is packed as its end mark alone, repeated rows each; no documents give no sequences.
    """
    return packing.pack_sequences(docs, vocabulary())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents of ``root``; each stage's result is stored and read by the next."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), f"{folder}/stage-{number}")
    return docs
