"""Streaming ingestion of the authorisation feed and of the transaction file.

Feed messages carry a JSON payload with the nine transaction fields. A payload that
is not a JSON object with integer TransactionID, TransactionDT and isFraud is
'unparseable'; otherwise the fields are cleaned and checked exactly like the fact
load, and the first accepted message per key (lowest ``msg_offset``) is kept.
The transaction-file stream does the same for raw rows, in file order.

Both run as Structured Streaming queries whose micro-batches go to
:class:`~cardwatch.streaming.keep_first.KeepFirstWriter`; the checkpoint folder
lets a stopped query resume where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.timecols import utc_month
from cardwatch.functions.amounts import amount_text, to_cents
from cardwatch.operators.cleaning import (
    AMOUNT_TEXT,
    clean_transactions,
    coerce_amounts,
    convert_timestamp,
    fill_categoricals,
)
from cardwatch.operators.fact import REASON, conform
from cardwatch.schema import FACT_COLUMNS, FEED_FIELDS, KEY_COLUMNS, MONTH_COLUMN
from cardwatch.session import path_exists
from cardwatch.streaming.keep_first import BATCH_COLUMN, ORDER, KeepFirstWriter
from cardwatch.streaming.live import high_risk_alerts, late_messages

FEED_EXTRA = ["msg_offset", "msg_key", "event_time", "ingest_time"]
_INTEGER_FIELDS = "TransactionID bigint, TransactionDT bigint, isFraud bigint"
_TEXT_FIELDS = (
    "TransactionAmt string, ProductCD string, card4 string, card6 string, P_emaildomain string, R_emaildomain string"
)
_VALUE_COLUMNS = [c for c in FACT_COLUMNS if c not in KEY_COLUMNS]


def parse_feed(messages: DataFrame) -> DataFrame:
    """Feed messages -> conformed fact fields, stream position and first failed check.

    Works on a batch or a streaming DataFrame. ``reason`` is 'unparseable', a fact
    check name, or null for an accepted message. ``TransactionAmt`` holds cents.
    """
    # One parse per message: a payload that is not a JSON object, or whose id, time or
    # label is not an integer, leaves those fields null (partial results keep the rest).
    fields = F.from_json(F.col("payload"), f"{_INTEGER_FIELDS}, {_TEXT_FIELDS}")
    parsed = messages.select(*FEED_EXTRA, fields.alias("_p")).select(
        *FEED_EXTRA,
        (
            F.col("_p.TransactionID").isNotNull() & F.col("_p.TransactionDT").isNotNull() & F.col("_p.isFraud").isNotNull()
        ).alias("_parseable"),
        *[F.col(f"_p.{c}").alias(c) for c in FEED_FIELDS],
    )
    typed = parsed.withColumn(AMOUNT_TEXT, amount_text(F.col("TransactionAmt"), T.StringType()))
    typed = fill_categoricals(coerce_amounts(convert_timestamp(typed)))
    checked = conform(typed, carry=[*FEED_EXTRA, "_parseable"])
    reason = F.when(~F.col("_parseable"), F.lit("unparseable")).otherwise(F.col(REASON))
    return checked.select(
        *KEY_COLUMNS,
        F.col("msg_offset").alias(ORDER),
        to_cents(F.col("_cents")).alias("TransactionAmt"),
        *[c for c in _VALUE_COLUMNS if c != "TransactionAmt"],
        utc_month(F.col("TransactionDT")).alias(MONTH_COLUMN),
        *FEED_EXTRA,
        reason.alias("reason"),
    )


def _start(stream: DataFrame, writer: KeepFirstWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def ingest_feed(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery:
    """Start the feed ingestion stream; kept rows land in ``<out_dir>/kept``.

    ``messages`` is a streaming DataFrame of feed messages. Quarantined messages go
    to ``<out_dir>/quarantine``, re-deliveries to ``<out_dir>/redelivered``, review
    alerts to ``<out_dir>/alerts`` and late messages to ``<out_dir>/late``. ``reports`` are more
    such tables, each made from the messages that a micro-batch keeps, so every message is in them once.
    """
    writer = KeepFirstWriter(
        out_dir,
        KEY_COLUMNS,
        _VALUE_COLUMNS,
        [MONTH_COLUMN],
        extra_columns=FEED_EXTRA,
        reports={"alerts": high_risk_alerts, "late": late_messages, **(reports or {})},
    )
    return _start(parse_feed(messages), writer, checkpoint, available_now)


def raw_stream_order(raw: DataFrame) -> F.Column:
    """Stream position of a raw file row: file arrival, file name, row within the file."""
    return F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def parse_transaction_stream(raw: DataFrame) -> DataFrame:
    """Raw transaction rows (streaming) -> conformed fact fields, stream position, failed check."""
    pruned = raw.select(*[c for c in raw.columns if c in FACT_COLUMNS], raw_stream_order(raw).alias(ORDER))
    checked = conform(clean_transactions(pruned, keep_amount_text=True), carry=[ORDER])
    return checked.select(
        *KEY_COLUMNS,
        ORDER,
        to_cents(F.col("_cents")).alias("TransactionAmt"),
        *[c for c in _VALUE_COLUMNS if c != "TransactionAmt"],
        utc_month(F.col("TransactionDT")).alias(MONTH_COLUMN),
        F.col(REASON).alias("reason"),
    )


def ingest_transactions(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming fact load; rows differing from a kept row of their key are set aside."""
    writer = KeepFirstWriter(
        out_dir, KEY_COLUMNS, _VALUE_COLUMNS, [MONTH_COLUMN], extra_columns=[MONTH_COLUMN], quarantine_differing=True
    )
    return _start(parse_transaction_stream(raw), writer, checkpoint, available_now)


KEPT_FACT_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("TransactionDT", T.TimestampType()),
        T.StructField("TransactionAmt", T.DecimalType(12, 2)),
        T.StructField("ProductCD", T.StringType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card6", T.StringType()),
        T.StructField("P_emaildomain", T.StringType()),
        T.StructField("R_emaildomain", T.StringType()),
        T.StructField("isFraud", T.LongType()),
        T.StructField(MONTH_COLUMN, T.DateType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


# Kept feed rows also carry their message.
KEPT_FEED_SCHEMA = T.StructType(
    [
        *KEPT_FACT_SCHEMA.fields,
        T.StructField("msg_offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

# Tables the feed ingestion writes beside the kept rows.
FEED_ALERTS_SCHEMA = (
    "TransactionID bigint, TransactionDT timestamp, TransactionAmt decimal(12,2), card4 string, msg_offset bigint, "
    "ingest_time timestamp"
)
FEED_LATE_SCHEMA = "msg_offset bigint, TransactionID bigint, event_time timestamp, ingest_time timestamp, delay_seconds double"
FEED_QUARANTINE_SCHEMA = (
    "TransactionID bigint, TransactionDT timestamp, _order bigint, msg_offset bigint, msg_key string, "
    "event_time timestamp, ingest_time timestamp, reason string, _batch bigint"
)
FEED_REDELIVERED_SCHEMA = (
    "TransactionID bigint, TransactionDT timestamp, _order bigint, _first_order bigint, differs boolean, "
    "msg_offset bigint, msg_key string, event_time timestamp, ingest_time timestamp, _batch bigint"
)
FEED_SCORES_SCHEMA = "TransactionID bigint, TransactionDT timestamp, msg_offset bigint, fraud_score double"


def kept_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact rows an ingestion stream kept (nine fact columns and transaction_month)."""
    path = os.path.join(out_dir, "kept")
    # A stream without any message writes nothing.
    kept = spark.read.schema(KEPT_FACT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], KEPT_FACT_SCHEMA)
    return kept.select(
        *[c for c in FACT_COLUMNS if c != "isFraud"], F.col("isFraud").cast("smallint").alias("isFraud"), MONTH_COLUMN
    ).select(*FACT_COLUMNS, MONTH_COLUMN)
