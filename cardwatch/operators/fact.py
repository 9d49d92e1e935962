"""Conform cleaned transactions to the nine-column fact schema and check its constraints.

A relational fact table would enforce NOT NULL, the key, the column types and the
partition range on insert; Parquet enforces none of them, so the checks run here as
column expressions and one keyed aggregation, before anything is written.

Key handling: rows equal in all nine conformed columns count once, and a key
(TransactionID, TransactionDT) whose rows differ is rejected entirely. The key check
is a single hash-partitioned aggregation with map-side combine, so even a key (or a
group of exact copies) holding a large share of all rows collapses before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.amounts import cents_wide, magnitude_violation, to_cents
from cardwatch.functions.timecols import in_period, utc_month
from cardwatch.operators.cleaning import AMOUNT_TEXT, clean_transactions
from cardwatch.schema import (
    FACT_COLUMNS,
    FLAG_MAX,
    FLAG_MIN,
    KEY_COLUMNS,
    MONTH_COLUMN,
    PERIOD_END,
    PERIOD_START,
    TEXT_LIMITS,
)

_CENTS = "_cents"
REASON = "reason"

# Conformed values compared by the key check (the key itself is the grouping).
_VALUE_COLUMNS = [c for c in FACT_COLUMNS if c not in KEY_COLUMNS]


def _text_too_long() -> Column:
    checks = [F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in TEXT_LIMITS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def constraint_flags(start: _dt.datetime = PERIOD_START, end: _dt.datetime = PERIOD_END) -> dict[str, Column]:
    """Boolean column per row-level fact constraint, over a conformed frame; times must lie in [start, end)."""
    flag = F.col("isFraud")
    return {
        "null_key": F.col("TransactionID").isNull() | F.col("TransactionDT").isNull() | flag.isNull(),
        "time_range": F.coalesce(~in_period(F.col("TransactionDT"), start, end), F.lit(False)),
        "amount_magnitude": magnitude_violation(F.col("TransactionAmt"), F.col(_CENTS)),
        "text_length": _text_too_long(),
        "flag_range": F.coalesce((flag < FLAG_MIN) | (flag > FLAG_MAX), F.lit(False)),
    }


def first_failure(start: _dt.datetime = PERIOD_START, end: _dt.datetime = PERIOD_END) -> Column:
    """Name of the first failing row-level check, in check order; null when all pass."""
    flags = constraint_flags(start, end)
    expr = F.lit(None).cast("string")
    for name in reversed(["null_key", "time_range", "amount_magnitude", "text_length", "flag_range"]):
        expr = F.when(flags[name], F.lit(name)).otherwise(expr)
    return expr


def conform(cleaned: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep the nine fact columns, add exact cents and the first failed check.

    ``cleaned`` is the output of ``clean_transactions(..., keep_amount_text=True)``.
    ``TransactionAmt`` stays the parsed double (for reports of rejects); the exact
    cents are in ``_cents`` and ``reason`` names the first row-level failure.
    ``carry`` lists further columns to keep (such as a batch id).
    """
    # A nullable fact column the input lacks is null, as an insert that omits it would store.
    present = set(cleaned.columns)
    columns = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in FACT_COLUMNS]
    out = cleaned.select(*columns, *(carry or []), cents_wide(F.col(AMOUNT_TEXT)).alias(_CENTS))
    return out.withColumn(REASON, first_failure())


def row_struct() -> Column:
    """Struct of the conformed non-key values (and reason) of a row."""
    return _row_struct()


def _row_struct() -> Column:
    # Amounts compare in cents: texts equal after rounding are the same stored value.
    return F.struct(F.col(_CENTS), *[F.col(c) for c in _VALUE_COLUMNS if c != "TransactionAmt"], F.col(REASON))


def key_summary(conformed: DataFrame) -> DataFrame:
    """Per key: the smallest and largest conformed row and the row count.

    The key's rows are all equal exactly when the two extremes are equal (nulls
    comparing equal), so differing rows are found without collecting any group.
    """
    return conformed.groupBy(*KEY_COLUMNS).agg(
        F.min(_row_struct()).alias("lo"),
        F.max(_row_struct()).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    )


def fact_projection(row: str) -> list[Column]:
    """The nine typed fact columns from struct column ``row`` (keys taken from the frame)."""
    return _fact_projection(row)


def _fact_projection(row: str) -> list[Column]:
    return [
        F.col("TransactionID"),
        F.col("TransactionDT"),
        to_cents(F.col(f"{row}.{_CENTS}")).alias("TransactionAmt"),
        *[F.col(f"{row}.{c}").alias(c) for c in ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]],
        F.col(f"{row}.isFraud").cast("smallint").alias("isFraud"),
    ]


def accepted_facts(conformed: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """One row per accepted key with the nine typed fact columns and transaction_month.

    ``summary`` is :func:`key_summary` of ``conformed`` when the caller already has it.
    """
    keys = summary if summary is not None else key_summary(conformed)
    ok = keys.where(F.col("lo").eqNullSafe(F.col("hi")) & F.col(f"lo.{REASON}").isNull())
    return ok.select(*_fact_projection("lo")).withColumn(MONTH_COLUMN, utc_month(F.col("TransactionDT")))


def fact_rows(raw: DataFrame) -> DataFrame:
    """The rows the fact load writes from raw transactions: cleaned, in cents, checked, one per key."""
    return accepted_facts(conform(clean_transactions(raw.select(*_raw_fact_columns(raw)), keep_amount_text=True)))


def _raw_fact_columns(raw: DataFrame) -> list[str]:
    # Only the columns the fact table needs are read, so the scan prunes the rest.
    return [c for c in raw.columns if c in FACT_COLUMNS]


def rejected_rows(conformed: DataFrame, summary: DataFrame | None = None, with_cents: bool = False) -> DataFrame:
    """Every rejected input row (repeats kept) with the first constraint it breaks.

    Row-level checks come first; a row passing them is rejected as duplicate_key when
    its key holds rows that differ in the conformed columns. Identical repeats of an
    accepted row are not rejects. The differing keys are found by the key summary,
    and only rows that fail or share such a key are emitted. ``with_cents`` keeps the exact
    amounts as well, which :func:`check_again` needs.
    """
    keys = summary if summary is not None else key_summary(conformed)
    differing = keys.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        *KEY_COLUMNS, F.lit(True).alias("_differs")
    )
    # Dealt anew before the join: adaptive execution splits a hot key only in a shuffle made for the join.
    rows = conformed.join(differing.repartition(*KEY_COLUMNS, "_differs"), KEY_COLUMNS, "left")
    reason = F.coalesce(F.col(REASON), F.when(F.col("_differs"), F.lit("duplicate_key")))
    return rows.withColumn(REASON, reason).where(F.col(REASON).isNotNull()).select(
        *FACT_COLUMNS, *([_CENTS] if with_cents else []), F.col(REASON)
    )


def check_again(rejects: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Rejected rows, kept with their cents, as conformed rows of a table that accepts times in [start, end)."""
    return rejects.withColumn(REASON, first_failure(start, end))


def constraint_violations(conformed: DataFrame) -> DataFrame:
    """One row per fact constraint with the number of rows breaking it (0 when none).

    duplicate_key counts rows minus distinct keys, identical repeats included. The
    row-level counts ride along the per-key aggregation, so one shuffle does it all.
    """
    flags = constraint_flags()
    per_key = conformed.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(v).alias(k) for k, v in flags.items()]
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in flags],
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_key"),
    )
    names = list(flags) + ["duplicate_key"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (constraint_name, violating_rows)")


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns; rows with equal digests are copies of each other.

    Hashes skip nulls, so the places of the nulls are hashed as well.
    """
    values = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values), F.xxhash64(*[c.isNull() for c in values]))


def duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """Keys held by more than one cleaned row, with row count and distinct full rows.

    Copies are counted per key and digest first, before any shuffle, so neither a key nor a row that
    makes up much of the table ends in one task.
    """
    distinct = cleaned.groupBy(*KEY_COLUMNS, row_digest(cleaned).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*KEY_COLUMNS).agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("row_count") > 1)
