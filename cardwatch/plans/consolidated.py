"""One fact table from every source, in which each row names the one that it comes from.

A key that several sources deliver keeps the row of the first of them in a fixed order, whatever was read
first. Corrections then replace or add rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.cleaning import clean_transactions
from cardwatch.operators.fact import REASON, accepted_facts, conform, key_summary, rejected_rows
from cardwatch.operators.upsert import batch_winners, conform_updates, final_winners, update_rejects
from cardwatch.plans.run_record import recorded
from cardwatch.schema import FACT_COLUMNS, KEY_COLUMNS, MONTH_COLUMN
from cardwatch.sinks.fact_table import FACT_TABLE_SCHEMA, read_fact_table, write_fact_table
from cardwatch.sinks.staging import stage

SOURCE, CORRECTION = "source", "correction"
TABLE_SCHEMA = T.StructType([*FACT_TABLE_SCHEMA.fields, T.StructField(SOURCE, T.StringType())])


class Source(NamedTuple):
    """All ``rows`` that a source delivers, one fact row per accepted key, and the rejected rows."""

    rows: DataFrame
    facts: DataFrame
    rejects: DataFrame


def checked_source(raw: DataFrame) -> Source:
    """A table of raw transactions after the checks of the fact load; rows without id, time or label are rejected."""
    columns = raw.select(*[c for c in raw.columns if c in FACT_COLUMNS])
    conformed = conform(clean_transactions(columns, keep_amount_text=True, strict=False))
    summary = stage(key_summary(conformed), "source-keys")
    return Source(raw, accepted_facts(conformed, summary), rejected_rows(conformed, summary))


def correction_source(updates: DataFrame) -> Source:
    """The correction batches with the winning row of each key."""
    conformed = conform_updates(updates)
    return Source(updates, stage(final_winners(batch_winners(conformed)), "corrections"), update_rejects(conformed))


def consolidate(sources: dict[str, Source], corrections: Source, table_path: str, rejects_path: str) -> DataFrame:
    """Replace the fact table by the rows of all sources, the first ones first, and then the corrections.

    Rejected rows are written before, with source and reason. The table changes in one step. Returns it.
    """
    spark = corrections.rows.sparkSession
    with recorded("consolidated load", table_path):
        everything = {**sources, CORRECTION: corrections}
        rejects = [s.rejects.select(F.lit(name).alias(SOURCE), *KEY_COLUMNS, REASON) for name, s in everything.items()]
        reduce(DataFrame.union, rejects).write.mode("overwrite").parquet(rejects_path)
        kept = first_of(sources).join(corrections.facts.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        write_fact_table(kept.unionByName(corrections.facts.withColumn(SOURCE, F.lit(CORRECTION))), table_path)
    return read_consolidated(spark, table_path)


def read_consolidated(spark: SparkSession, table_path: str) -> DataFrame:
    return read_fact_table(spark, table_path, TABLE_SCHEMA)


def first_of(sources: dict[str, Source]) -> DataFrame:
    """One fact row per key, from the first source that has the key."""
    values = [c for c in [*FACT_COLUMNS, MONTH_COLUMN] if c not in KEY_COLUMNS]
    ranked = [
        s.facts.select(*KEY_COLUMNS, F.struct(F.lit(rank).alias("rank"), F.lit(name).alias(SOURCE), *values).alias("row"))
        for rank, (name, s) in enumerate(sources.items())
    ]
    first = reduce(DataFrame.union, ranked).groupBy(*KEY_COLUMNS).agg(F.min("row").alias("row"))
    return first.select(*KEY_COLUMNS, *[f"row.{c}" for c in [*values, SOURCE]])


def reconcile(sources: dict[str, Source], corrections: Source, table: DataFrame) -> DataFrame:
    """What became of every input row, per source: rejected, repeated, displaced by another source or stored."""
    parts = []
    for name, source in {**sources, CORRECTION: corrections}.items():
        keys = source.facts
        if name == CORRECTION:
            # Also keys whose rows contradict each other, so that none of them won.
            keys = conform_updates(source.rows).where(F.col(REASON).isNull()).select(*KEY_COLUMNS).distinct()
        for kind, rows in (("rows_read", source.rows), ("rows_rejected", source.rejects), ("keys", keys)):
            parts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias(SOURCE), F.lit(kind).alias("kind"), "n"))
    counts = reduce(DataFrame.union, parts).groupBy(SOURCE).pivot("kind", ["rows_read", "rows_rejected", "keys"]).sum("n")
    stored = table.groupBy(SOURCE).agg(F.count(F.lit(1)).alias("stored"), F.sum("TransactionAmt").alias("amount"))
    rows_stored = F.coalesce("stored", F.lit(0))
    return counts.join(stored, SOURCE, "left").select(
        SOURCE,
        "rows_read",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("keys")).alias("rows_repeated"),
        (F.col("keys") - rows_stored).alias("rows_displaced"),
        rows_stored.alias("rows_stored"),
        F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("stored_amt"),
    )
