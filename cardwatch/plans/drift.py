"""Drift of the fraud model's inputs: does the month to score still look like the training months?"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.fact import fact_rows
from cardwatch.operators.sequence import running_sum
from cardwatch.plans.model import LABEL, SPLIT_DATE, TEST_END
from cardwatch.plans.profile import column_values
from cardwatch.schema import EPOCH_SECONDS, KEY_COLUMNS, MONTH_COLUMN
from cardwatch.sinks.staging import stage


def with_inputs(raw: DataFrame) -> DataFrame:
    """Fact rows with the other columns of their raw row; rows that share a key are copies."""
    facts = fact_rows(raw)
    other = [f"`{c}`" for c in raw.columns if c not in facts.columns]
    time = F.timestamp_seconds(F.col("TransactionDT") + EPOCH_SECONDS).alias("TransactionDT")
    return facts.join(raw.select("TransactionID", time, *other).dropDuplicates(KEY_COLUMNS), KEY_COLUMNS)


def model_input_drift(rows: DataFrame, split_date: _dt.date = SPLIT_DATE, end: _dt.date = TEST_END) -> DataFrame:
    """How far each column's distribution moved between the months before ``split_date`` and those from it to ``end``.

    Numbers are compared by the largest difference between the two cumulative distributions, text by half
    the sum of the differences between the shares of every value. Nulls and NaN don't count; a column
    without values on either side has no drift. Shares are compared as whole numbers and divided once.

    Values are counted before any shuffle, and the cumulative counts run over sorted segments, so no
    task holds all values of a column.
    """
    month = F.col(MONTH_COLUMN)
    inputs = rows.where(month < F.lit(end)).withColumn("is_new", month >= F.lit(split_date)).drop(*KEY_COLUMNS, LABEL, MONTH_COLUMN)
    counts = stage(
        column_values(inputs, ["is_new"])
        .where(F.col("text").isNotNull())
        .groupBy("column_name", "text", "number")
        .agg(F.count_if(~F.col("is_new")).alias("train"), F.count_if("is_new").alias("new")),
        "input-values",
    )
    totals = counts.groupBy("column_name").agg(F.sum("train").alias("train_values"), F.sum("new").alias("new_values"))
    # One row per column of the table.
    known = F.broadcast(totals)
    upto = running_sum(
        counts.where(F.col("number").isNotNull()), ["column_name"], ["number"], {"train_upto": F.col("train"), "new_upto": F.col("new")}
    )
    numbers = upto.join(known, "column_name").groupBy("column_name").agg(F.max(_apart("train_upto", "new_upto")).alias("apart"))
    texts = counts.where(F.col("number").isNull()).join(known, "column_name")
    # Half the sum of all differences is the sum of those where the training share is larger.
    texts = texts.groupBy("column_name").agg(F.sum(F.greatest(_cross("train", "new"), F.lit(0))).alias("apart"))
    names = rows.sparkSession.createDataFrame([(c,) for c in inputs.columns if c != "is_new"], "column_name string")
    whole = F.nullif(_whole("train_values") * _whole("new_values"), F.lit(0))
    count = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("train_values", "new_values")]
    return (
        names.join(totals, "column_name", "left")
        .join(numbers.unionByName(texts), "column_name", "left")
        .select("column_name", *count, F.round(F.col("apart").cast("decimal(38,0)") / whole, 6).cast("double").alias("drift"))
    )


def _whole(name: str) -> Column:
    return F.col(name).cast("decimal(18,0)")


def _cross(train: str, new: str) -> Column:
    """The difference of the two shares, times the number of values on both sides."""
    return _whole(train) * _whole("new_values") - _whole(new) * _whole("train_values")


def _apart(train: str, new: str) -> Column:
    return F.abs(_cross(train, new))
