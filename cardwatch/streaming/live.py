"""Live aggregates over the rows an ingestion stream keeps.

The kept table is itself read as a stream, so each aggregate is a stateful
streaming aggregation whose state is one entry per group (hour window, network,
network pair or month), never per row. Results go to small tables:

* complete-mode aggregates (bounded group counts) overwrite their result table
  each micro-batch;
* the monthly summary runs in update mode and replaces only the months that
  changed, with dynamic partition overwrite;
* alerts and late-message reports are selections of kept rows that the ingestion
  stream writes along with them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.metrics import rate_pct, round2
from cardwatch.schema import MONTH_COLUMN


def _amt() -> F.Column:
    return F.col("TransactionAmt")


def _flag() -> F.Column:
    return F.col("isFraud")


def _fraud_cents() -> F.Column:
    return F.when(_flag() == 1, _amt())


def hourly_fraud(kept: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """Per tumbling UTC hour of event time: transactions, fraud count and fraud amount.

    A message received more than ``max_delay_hours`` after its event is too late and
    left out; all others count however late. State holds one entry per hour of the feed.
    """
    on_time = kept.where(F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay_hours} HOURS"))
    return (
        on_time.groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(_flag()).cast("bigint").alias("fraud_count"),
            F.coalesce(F.sum(_fraud_cents()), F.lit(Decimal("0"))).alias("_fraud_amt"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "transactions",
            "fraud_count",
            F.col("_fraud_amt").cast("double").alias("fraud_amt"),
        )
    )


def network_exposure(kept: DataFrame) -> DataFrame:
    """Per card network: transactions, fraud count and running fraud amount."""
    return kept.groupBy(F.col("card4").alias("card_network")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(_flag()).cast("bigint").alias("fraud_count"),
        F.coalesce(F.sum(_fraud_cents()), F.lit(Decimal("0"))).cast("double").alias("fraud_amt"),
    )


def fraud_by_card_live(kept: DataFrame) -> DataFrame:
    """The fraud-by-card breakdown maintained over kept rows (exact sums, one rounding)."""
    return kept.groupBy(F.col("card4").alias("card_network"), F.col("card6").alias("card_type")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(_flag()).cast("bigint").alias("total_fraud"),
        F.sum(_amt()).alias("_sum"),
        F.count(_amt()).alias("_n"),
        F.max(_amt()).alias("_max"),
    )


def finish_fraud_by_card(state: DataFrame) -> DataFrame:
    return state.select(
        "card_network",
        "card_type",
        "total_transactions",
        "total_fraud",
        rate_pct(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate_pct"),
        round2(F.try_divide(F.col("_sum"), F.col("_n").cast("decimal(38,0)"))).alias("avg_amt"),
        round2(F.col("_max")).alias("max_amt"),
    ).orderBy(F.col("fraud_rate_pct").desc_nulls_last(), "card_network", "card_type")


def monthly_summary_live(kept: DataFrame) -> DataFrame:
    """Per month: the monthly fraud summary's sums, kept exact until presentation."""
    return kept.groupBy(MONTH_COLUMN).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(_flag()).cast("bigint").alias("total_fraud"),
        F.sum(_amt()).alias("_sum"),
        F.count(_amt()).alias("_n"),
        F.sum(F.when(_flag() == 1, _amt()).otherwise(F.lit(Decimal("0")))).alias("_fraud_sum"),
    )


def finish_monthly_summary(state: DataFrame) -> DataFrame:
    return state.select(
        MONTH_COLUMN,
        "total_transactions",
        "total_fraud",
        rate_pct(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate_pct"),
        round2(F.try_divide(F.col("_sum"), F.col("_n").cast("decimal(38,0)"))).alias("avg_transaction_amt"),
        round2(F.col("_fraud_sum")).alias("total_fraud_amt"),
    )


def high_risk_alerts(kept: DataFrame, amt_threshold: Decimal | str = Decimal("1000.00")) -> DataFrame:
    """Kept fraud messages with a cent amount strictly above the threshold."""
    threshold = F.lit(Decimal(str(amt_threshold))).cast("decimal(12,2)")
    return kept.where((_flag() == 1) & (_amt() > threshold)).select(
        "TransactionID", "TransactionDT", "TransactionAmt", "card4", F.col("_order").alias("msg_offset"), "ingest_time"
    )


def late_messages(kept: DataFrame, max_delay_hours: int = 1) -> DataFrame:
    """Kept messages received more than ``max_delay_hours`` after they happened."""
    delay = (F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    return kept.where(delay > max_delay_hours * 3600).select(
        F.col("_order").alias("msg_offset"), "TransactionID", "event_time", "ingest_time", delay.alias("delay_seconds")
    )


def write_complete(result: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a complete-mode aggregate, overwriting ``path`` with the whole result per micro-batch."""

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    w = result.writeStream.outputMode("complete").foreachBatch(overwrite).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def write_changed_months(result: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode monthly aggregate, replacing only the months each batch changed."""

    def replace_months(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            batch.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    w = result.writeStream.outputMode("update").foreachBatch(replace_months).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
