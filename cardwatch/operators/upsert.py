"""Correction batches: pick each key's winning restatement and apply it to the facts.

Update rows are cleaned, conformed and checked like the fact load; rejected rows are
ignored. Within one batch, identical repeats of a key count once and the row with
the latest ``received_at`` wins; if differing rows share that time, the batch has no
winner for the key. Across batches the highest batch with a winner decides, which is
what applying the batches one after another in ascending order gives.

Every step is an aggregation keyed by the transaction key (with map-side combine),
so a key restated many times never gathers its rows into one group; the only window
runs over a key's winners, at most one per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import utc_month
from cardwatch.operators.cleaning import clean_transactions
from cardwatch.operators.fact import REASON, conform, fact_projection, row_struct
from cardwatch.schema import FACT_COLUMNS, KEY_COLUMNS, MONTH_COLUMN

BATCH = "batch_id"
RECEIVED = "received_at"


def conform_updates(updates: DataFrame) -> DataFrame:
    """Update rows cleaned and conformed, with batch id, receipt time and first failure."""
    return conform(clean_transactions(updates, keep_amount_text=True), carry=[BATCH, RECEIVED])


def update_rejects(conformed: DataFrame) -> DataFrame:
    """Update rows failing a fact check (repeats kept): batch, key and reason."""
    return conformed.where(F.col(REASON).isNotNull()).select(BATCH, *KEY_COLUMNS, REASON)


def batch_winners(conformed: DataFrame) -> DataFrame:
    """Per (key, batch) with accepted rows: the winning row, when the batch has one.

    Output columns: the key, ``batch_id`` and the nine typed fact columns.
    """
    accepted = conformed.where(F.col(REASON).isNull())
    per_time = accepted.groupBy(*KEY_COLUMNS, BATCH, RECEIVED).agg(
        F.min(row_struct()).alias("lo"), F.max(row_struct()).alias("hi")
    )
    latest = per_time.groupBy(*KEY_COLUMNS, BATCH).agg(
        F.max(F.struct(F.col(RECEIVED), F.col("lo").eqNullSafe(F.col("hi")).alias("single"), F.col("lo").alias("row"))).alias("w")
    )
    won = latest.where(F.col("w.single")).select(*KEY_COLUMNS, BATCH, F.col("w.row").alias("row"))
    return won.select(BATCH, *fact_projection("row"))


def final_winners(winners: DataFrame) -> DataFrame:
    """Per key, the winner of the highest batch that has one (fact columns and month)."""
    last = winners.groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct(F.col(BATCH), F.struct(*[c for c in FACT_COLUMNS if c not in KEY_COLUMNS]).alias("v"))).alias("m")
    )
    return last.select(
        *KEY_COLUMNS, *[F.col(f"m.v.{c}").alias(c) for c in FACT_COLUMNS if c not in KEY_COLUMNS]
    ).select(*FACT_COLUMNS).withColumn(MONTH_COLUMN, utc_month(F.col("TransactionDT")))


def apply_winners(facts: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace the stored row of each winner's key, or insert it; other keys keep theirs."""
    kept = facts.join(winners.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    return kept.unionByName(winners.select(*FACT_COLUMNS, MONTH_COLUMN))


def upsert(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """The fact table after applying every correction batch, one row per key."""
    return apply_winners(facts, final_winners(batch_winners(conform_updates(updates))))


def transaction_versions(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each transaction: its fact row, then each batch's winner that changes a value.

    ``version`` counts from 1 per key. ``valid_from_batch`` is null for the rows of ``facts``, and
    ``valid_to_batch`` for the current version. A key has at most one row per batch.
    """
    winners = batch_winners(conform_updates(updates)).select(*FACT_COLUMNS, BATCH)
    states = facts.select(*FACT_COLUMNS, F.lit(None).cast("long").alias(BATCH)).unionByName(winners)
    by_batch = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col(BATCH).asc_nulls_first())
    values = F.struct(*[c for c in FACT_COLUMNS if c not in KEY_COLUMNS])
    first = F.row_number().over(by_batch) == 1
    changes = states.withColumn("_new", first | ~values.eqNullSafe(F.lag(values).over(by_batch))).where("_new")
    return changes.select(
        *FACT_COLUMNS,
        F.row_number().over(by_batch).cast("long").alias("version"),
        F.col(BATCH).alias("valid_from_batch"),
        F.lead(BATCH).over(by_batch).alias("valid_to_batch"),
    )


def label_changes_by_batch(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Per batch with accepted rows: winners, matched and new keys, label flips each way.

    The row stored just before a batch is the key's winner from the latest earlier
    batch, or else its original fact row.
    """
    conformed = conform_updates(updates)
    winners = batch_winners(conformed)
    by_key = Window.partitionBy(*KEY_COLUMNS).orderBy(BATCH)
    stored = facts.select(*KEY_COLUMNS, F.col("isFraud").alias("_fact_flag"), F.lit(True).alias("_in_fact"))
    chained = winners.select(
        *KEY_COLUMNS,
        BATCH,
        "isFraud",
        F.lag("isFraud").over(by_key).alias("_prev_flag"),
        F.lag(F.lit(True)).over(by_key).alias("_has_prev"),
    ).join(stored, KEY_COLUMNS, "left")
    has_prev = F.coalesce(F.col("_has_prev"), F.lit(False))
    matched = has_prev | F.coalesce(F.col("_in_fact"), F.lit(False))
    before = F.when(has_prev, F.col("_prev_flag")).otherwise(F.col("_fact_flag"))
    counts = chained.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("winners"),
        F.count_if(matched).alias("matched_keys"),
        F.count_if(matched & (F.col("isFraud") == 1) & (before == 0)).alias("to_fraud"),
        F.count_if(matched & (F.col("isFraud") == 0) & (before == 1)).alias("to_genuine"),
        F.count_if(~matched).alias("new_keys"),
    )
    batches = conformed.where(F.col(REASON).isNull()).select(BATCH).distinct()
    return (
        batches.join(counts, BATCH, "left")
        .select(BATCH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["winners", "matched_keys", "to_fraud", "to_genuine", "new_keys"]])
        .orderBy(BATCH)
    )
