"""Corpus jobs over a folder of tables; each function takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    backoff_scores,
    byte_pairs,
    contamination,
    line_chunks,
    packing,
    repeated_passages,
    simhash,
    toxicity,
    vector_search,
)
from cardwatch.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its group."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document, or piece of a long one, goes in training sequences of 2048 tokens."""
    places = packing.pack_documents(read_table(spark, base_dir, "documents"))
    return places.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold a benchmark item or an edited copy of one, with the place and score."""
    leaks = contamination.leaked_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The passages that documents repeat from earlier ones, as offsets in their texts."""
    passages = repeated_passages.repeated_passages(read_table(spark, base_dir, "documents"))
    return passages.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def repeated_line_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocks of lines that documents repeat from earlier ones, as offsets in their texts."""
    chunks = line_chunks.repeated_chunks(read_table(spark, base_dir, "documents"))
    return chunks.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    scored = toxicity.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings by inner product for every embedding whose id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_predictability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's stupid-backoff score under the n-grams of up to three words of all others."""
    return backoff_scores.backoff_scores(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of byte-pair tokens, and digests of their ids and of the text they decode to."""
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(read_table(spark, base_dir, "documents")))
    return decoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
