"""What moves the fraud rate from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schema import CATEGORICAL_COLUMNS, MONTH_COLUMN


def fraud_rate_drivers(facts: DataFrame) -> DataFrame:
    """How much each product, network, card kind and e-mail domain added to a month's fraud rate.

    Each month is compared with the previous one that has rows. A segment contributes its fraud rows per
    hundred rows of the whole month, less the same figure for the previous month; the contributions of one
    column add up to the change of the overall rate.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("segment_column"), F.col(c).alias("segment_value")) for c in CATEGORICAL_COLUMNS)))
    by_segment = ["segment_column", "segment_value"]
    segments = (
        facts.select(MONTH_COLUMN, "isFraud", values.alias("segment"))
        .groupBy(MONTH_COLUMN, *(F.col(f"segment.{c}").alias(c) for c in by_segment))
        .agg(F.count("*").alias("rows"), F.sum("isFraud").alias("fraud"))
    )
    # One row per month.
    order = Window.orderBy(MONTH_COLUMN)
    months = facts.groupBy(MONTH_COLUMN).agg(F.count("*").alias("all_rows"))
    months = months.withColumns(
        {"rows_before": F.lag("all_rows").over(order), "next_month": F.lead(MONTH_COLUMN).over(order)}
    )
    following = months.select(F.col(MONTH_COLUMN).alias("before"), F.col("next_month").alias(MONTH_COLUMN)).dropna()
    nothing = F.lit(0).cast("long")
    now = segments.withColumn("fraud_before", nothing)
    before = (
        segments.withColumnRenamed(MONTH_COLUMN, "before")
        .join(following, "before")
        .select(MONTH_COLUMN, *by_segment, nothing.alias("rows"), nothing.alias("fraud"), F.col("fraud").alias("fraud_before"))
    )
    both = now.unionByName(before).groupBy(MONTH_COLUMN, *by_segment).agg(
        F.sum("rows").alias("total_transactions"), F.sum("fraud").alias("total_fraud"), F.sum("fraud_before").alias("fraud_before")
    )
    return (
        both.join(months.where(F.col("rows_before").isNotNull()), MONTH_COLUMN)
        .select(MONTH_COLUMN, *by_segment, "total_transactions", "total_fraud", _contribution().alias("contribution_pct"))
        .orderBy(MONTH_COLUMN, *by_segment)
    )


def _contribution() -> Column:
    """fraud × 100 / rows less the same of the month before, rounded once to four decimals."""
    wide = "decimal(38,0)"
    now, then = (F.col(c).cast("decimal(18,0)") for c in ("all_rows", "rows_before"))
    difference = (F.col("total_fraud") * then - F.col("fraud_before") * now).cast(wide)
    whole = (now * then).cast(wide)
    # Half away from zero: the magnitude is rounded by a whole division, then the sign put back.
    units = F.call_function("div", (F.abs(difference) * 2_000_000 + whole).cast(wide), (whole * 2).cast(wide))
    return F.signum(difference.cast("double")) * units / 10_000
