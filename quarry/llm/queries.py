"""Corpus jobs over a folder of tables: each reads one table, applies its operator and returns digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, edit_classes, edit_fingerprint, html_text, lexical_search, license_scan, near_dedup, packing,
                        resampling, secrets, sharding, toxicity, vector_search, warc)
from quarry.tables import read


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.encoding_digests(read(spark, root, "documents"), vocabulary())


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, root, "documents")
    model = toxicity.train(docs, read(spark, root, "labels"), ~held_out)
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and report the records read back."""
    records = warc.archive_round_trip(spark, read(spark, root, "pages"))
    return records.select(F.expr("try_cast(record_id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.expr("try_cast(refers_to AS bigint)").alias("refers_to"))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Place every token of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), vocabulary(), window=2048, end_id=1, keep_ids=False)


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = secrets.find_secrets(read(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return html_text.extract_pages(read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under 85 % common five-word shingles."""
    return near_dedup.near_duplicates(read(spark, root, "documents"), percent=85, shingle=5)


def corpus_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, with a score of the best match."""
    found = license_scan.scan_licences(read(spark, root, "documents"))
    phrases = F.transform("places", lambda p: p.label)
    notices = F.transform("notices", lambda n: n.label)
    starts = F.transform("places", lambda p: p.start)
    best = F.array_max(F.transform("notices", lambda n: n.containment))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(phrases, notices))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector against all others."""
    return vector_search.top_k(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Edit-distance fingerprints of every document, compared with an edited copy and the next document, and its class."""
    docs = read(spark, root, "documents")
    return edit_classes.with_classes(edit_fingerprint.edit_probe(docs), docs)


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), k=50)


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document among forty, and the shard it would have among forty-one."""
    placed = sharding.place_documents(read(spark, root, "documents"), sharding.even_tree(40), sharding.even_tree(41))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def resample_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of the documents that resembles the benchmark texts most."""
    drawn = resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
