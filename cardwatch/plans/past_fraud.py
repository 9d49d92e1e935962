"""Past fraud of whatever a transaction shares with earlier ones, as features for the fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.sequence import running_sum
from cardwatch.sinks.staging import stage

# What is looked back on, and the column that holds it.
SHARED = {"card": "card1", "domain": "P_emaildomain", "product": "ProductCD"}
LABEL_DELAY = 7 * 86_400


def fraud_history_features(facts: DataFrame, label_delay: int = LABEL_DELAY) -> DataFrame:
    """For every fact row with ``card1``, the transactions and frauds known of its card, e-mail domain and product.

    A label is known ``label_delay`` seconds after its transaction, so what happened later, the row's own
    label included, never counts.

    Rows are first counted per value and second. Each count is then entered at the second in which it
    becomes known, and a running sum over sorted segments adds them up, so a product that makes up most of
    the table is spread over all tasks.
    """
    second = F.unix_seconds("TransactionDT").alias("at")
    rows = stage(facts.select("TransactionID", "TransactionDT", second, "isFraud", *SHARED.values()), "labelled-rows")
    shared = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("value")) for k, c in SHARED.items()]))
    counts = stage(
        rows.select("at", "isFraud", shared)
        .groupBy("kind", "value", "at")
        .agg(F.count("*").alias("txns"), F.sum("isFraud").alias("frauds")),
        "value-seconds",
    )
    asked = counts.select("kind", "value", "at", F.lit(0).alias("txns"), F.lit(0).alias("frauds"), F.lit(True).alias("asked"))
    learned = counts.select("kind", "value", F.col("at") + label_delay, "txns", "frauds", F.lit(False))
    moments = asked.union(learned).groupBy("kind", "value", "at").agg(
        F.sum("txns").alias("txns"), F.sum("frauds").alias("frauds"), F.max("asked").alias("asked")
    )
    known = running_sum(moments, ["kind", "value"], ["at"], {"known_txns": F.col("txns"), "known_frauds": F.col("frauds")})
    known = stage(known.where("asked").select("kind", "value", "at", "known_txns", "known_frauds"), "known-labels")
    for kind, column in SHARED.items():
        past = known.where(F.col("kind") == kind).select(
            F.col("value").alias("_value"),
            F.col("at").alias("_at"),
            F.col("known_txns").alias(f"{kind}_txns"),
            F.col("known_frauds").alias(f"{kind}_frauds"),
        )
        same = F.col(column).cast("string").eqNullSafe(F.col("_value")) & (F.col("at") == F.col("_at"))
        rows = rows.join(past, same).drop("_value", "_at")
    return rows.select("TransactionID", "TransactionDT", *[f"{kind}_{what}" for kind in SHARED for what in ("txns", "frauds")])
