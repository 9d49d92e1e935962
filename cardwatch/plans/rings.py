"""Rings of cards that are tested together: frauds of one amount, on several cards, close in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.sinks.staging import stage

WEEK = 7 * 86_400


def card_testing_rings(facts: DataFrame, window: int = WEEK) -> DataFrame:
    """Groups of cards tied by frauds of equal amounts at most ``window`` seconds apart.

    ``facts`` are fact rows with ``card1``. Returns per ring: ``ring_id`` (its smallest card), ``cards``, and
    of the frauds that match one of another card their number, total amount and first and last time.

    A fraud is linked only to the latest one before it on another card. That ties the same cards together
    as all matching pairs would, of which a frequent amount has far too many. An amount's rows are cut into
    spans of one window, each of which also sees the spans beside it.
    """
    at = F.unix_seconds("TransactionDT")
    frauds = facts.where((F.col("isFraud") == 1) & (F.col("TransactionAmt") > 0))
    rows = frauds.groupBy("TransactionAmt", "card1", at.alias("at")).agg(F.count("*").alias("frauds"))
    span = F.floor(F.col("at") / window)
    seen = F.explode(F.array(*[F.struct(F.lit(n == 0).alias("own"), (span + n).alias("span")) for n in (-1, 0, 1)]))
    spans = rows.withColumn("seen", seen).select(*rows.columns, "seen.own", "seen.span")
    columns = [F.col("at"), F.col("card1")]
    before = _nearest_other(spans, "before", [c.asc() for c in columns])
    both = _nearest_other(before, "after", [c.desc() for c in columns])
    is_linked = F.coalesce(F.col("at") - F.col("before.at") <= window, F.lit(False))
    is_followed = F.coalesce(F.col("after.at") - F.col("at") <= window, F.lit(False))
    matched = stage(
        both.where(F.col("own") & (is_linked | is_followed)).select(
            *rows.columns, F.when(is_linked, F.col("before.card1")).alias("linked")
        ),
        "matching-frauds",
    )
    links = matched.where(F.col("linked").isNotNull()).select(F.col("card1").alias("a"), F.col("linked").alias("b"))
    per_card = matched.groupBy("card1").agg(
        F.sum("frauds").alias("frauds"),
        F.sum(F.col("TransactionAmt") * F.col("frauds")).alias("amount"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    return (
        per_card.join(connected_components(links), F.col("card1") == F.col("node"))
        .groupBy(F.col("component").alias("ring_id"))
        .agg(
            F.count("*").alias("cards"),
            F.sum("frauds").alias("frauds"),
            F.sum("amount").cast("decimal(22,2)").alias("fraud_amt"),
            F.timestamp_seconds(F.min("first")).alias("first_dt"),
            F.timestamp_seconds(F.max("last")).alias("last_dt"),
        )
    )


def _nearest_other(spans: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Adds the time and card of the nearest row before, in the given order, that has another card."""
    by_amount = Window.partitionBy("TransactionAmt", "span").orderBy(*order)
    previous = F.lag(F.struct("at", "card1")).over(by_amount)
    stepped = spans.withColumn("_previous", previous)
    changed = F.when(F.col("_previous.card1") != F.col("card1"), F.col("_previous"))
    return stepped.withColumn(name, F.last(changed, ignorenulls=True).over(by_amount)).drop("_previous")
