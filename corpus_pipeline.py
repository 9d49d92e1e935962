"""Turn a table of documents into packed training sequences.

``run(spark, base_dir)`` applies the stages in order to the ``documents`` table of a folder. Each stage
works on all that the one before it kept, and its result is written before the next one reads it. All
stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.contamination import leaked_items
from cardwatch.llm.line_chunks import remove_spans, repeated_chunks
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.simhash import near_duplicate_groups
from cardwatch.llm.toxicity import model_of, toxicity
from cardwatch.sinks.staging import stage
from cardwatch.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not, by a model of the ``labels`` table."""
    model = model_of(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out the blocks of lines that an earlier document has; every document stays.

    What is left of a full copy is an empty text. ``n_chars`` is counted anew.
    """
    return remove_spans(docs, repeated_chunks(docs)).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.filter("id > component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table or an edited copy of one.

    Rows without an id stay.
    """
    leaks = leaked_items(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", keep_civil),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table below ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), name)
    return docs
