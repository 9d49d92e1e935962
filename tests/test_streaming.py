"""Streaming ingestion: results equal a brute-force pass, and a restart loses or repeats nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwatch import catalog
from cardwatch.sources.streams import stream_folder, stream_table
from cardwatch.streaming import feed, live

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LIMITS = {"ProductCD": 10, "card4": 20, "card6": 20, "P_emaildomain": 100, "R_emaildomain": 100}


def _reason(p):
    if not (0 <= p["TransactionDT"] < 18316800):
        return "time_range"
    text = p.get("TransactionAmt")
    text = None if text is None else str(text).strip()
    if text is not None and re.fullmatch(r"[+-]?(?i:inf|infinity)", text):
        return "amount_magnitude"
    if text is not None and NUMBER.fullmatch(text):
        try:
            cents = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return "amount_magnitude"
        if abs(cents) >= Decimal(10) ** 10:
            return "amount_magnitude"
    for c, n in LIMITS.items():
        if len(p.get(c) or "unknown") > n:
            return "text_length"
    if not (-32768 <= p["isFraud"] <= 32767):
        return "flag_range"
    return None


def _brute_feed(path):
    rows = sorted(pq.read_table(path).to_pylist(), key=lambda r: r["msg_offset"])
    kept, quarantine, repeats = {}, {}, {}
    for r in rows:
        try:
            p = json.loads(r["payload"])
        except ValueError:
            p = None
        ok = isinstance(p, dict) and all(
            isinstance(p.get(k), int) and not isinstance(p.get(k), bool) for k in ("TransactionID", "TransactionDT", "isFraud")
        )
        if not ok:
            quarantine[r["msg_offset"]] = "unparseable"
            continue
        reason = _reason(p)
        if reason:
            quarantine[r["msg_offset"]] = reason
            continue
        key = (p["TransactionID"], p["TransactionDT"])
        if key in kept:
            repeats[r["msg_offset"]] = kept[key]
        else:
            kept[key] = r["msg_offset"]
    return kept, quarantine, repeats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_ingest_matches_brute_force(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    kept, quarantine, repeats = _brute_feed(os.path.join(base, "txn_feed.parquet"))
    out = str(tmp_path / "feed")
    feed.ingest_feed(stream_table(spark, base, "txn_feed"), out, str(tmp_path / "ck")).awaitTermination()
    got_kept = {(r.TransactionID, r._order) for r in spark.read.parquet(os.path.join(out, "kept")).collect()}
    assert got_kept == {(k[0], v) for k, v in kept.items()}
    got_q = {r.msg_offset: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert got_q == quarantine
    got_r = {r._order: r._first_order for r in spark.read.parquet(os.path.join(out, "redelivered")).collect()}
    assert got_r == repeats


def test_restart_resumes_without_loss_or_repeat(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    messages = spark.read.parquet(os.path.join(base, "txn_feed.parquet"))
    src = str(tmp_path / "src")
    # Two arrivals: the first half of the feed, then the rest.
    messages.where("msg_offset < 700").coalesce(1).write.parquet(os.path.join(src, "part1"))
    schema = messages.schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.ingest_feed(stream_folder(spark, os.path.join(src, "*"), schema), out, ck).awaitTermination()
    first = spark.read.parquet(os.path.join(out, "kept")).count()
    messages.where("msg_offset >= 700").coalesce(1).write.parquet(os.path.join(src, "part2"))
    feed.ingest_feed(stream_folder(spark, os.path.join(src, "*"), schema), out, ck).awaitTermination()
    # A third start with nothing new changes nothing.
    feed.ingest_feed(stream_folder(spark, os.path.join(src, "*"), schema), out, ck).awaitTermination()
    restarted = spark.read.parquet(os.path.join(out, "kept"))
    one_go = str(tmp_path / "one")
    feed.ingest_feed(stream_table(spark, base, "txn_feed"), one_go, str(tmp_path / "ck1")).awaitTermination()
    whole = spark.read.parquet(os.path.join(one_go, "kept"))
    assert 0 < first < restarted.count()
    cols = ["TransactionID", "TransactionDT", "_order", "TransactionAmt", "isFraud"]
    assert sorted(restarted.select(cols).collect()) == sorted(whole.select(cols).collect())


def test_live_aggregates_equal_batch_definitions(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "feed")
    feed.ingest_feed(stream_table(spark, base, "txn_feed"), out, str(tmp_path / "ck")).awaitTermination()
    kept_path = os.path.join(out, "kept")
    kept_batch = spark.read.parquet(kept_path)
    stream = stream_folder(spark, kept_path, kept_batch.schema)
    result = str(tmp_path / "exposure")
    live.write_complete(live.network_exposure(stream), result, str(tmp_path / "ck2")).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(result).collect()}
    expected = {
        tuple(r)
        for r in kept_batch.groupBy(F.col("card4").alias("card_network")).agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("isFraud").cast("bigint").alias("fraud_count"),
            F.coalesce(F.sum(F.when(F.col("isFraud") == 1, F.col("TransactionAmt"))), F.lit(0)).cast("double").alias("fraud_amt"),
        ).collect()
    }
    assert got == expected


def test_stream_fact_load_equals_batch_load(spark, data_root, tmp_path):
    from cardwatch import catalog

    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "raw")
    feed.ingest_transactions(stream_table(spark, base, "txn_raw"), out, str(tmp_path / "ck")).awaitTermination()
    streamed = feed.kept_facts(spark, out)
    batch = catalog.facts_from(spark, base)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_late_messages_and_alerts_of_kept_rows(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "feed")
    feed.ingest_feed(stream_table(spark, base, "txn_feed"), out, str(tmp_path / "ck")).awaitTermination()
    kept = spark.read.parquet(os.path.join(out, "kept"))
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    for report, condition, schema in (
        ("late", delay > 3_600_000_000, feed.FEED_LATE_SCHEMA),
        ("alerts", "isFraud = 1 and TransactionAmt > 1000", feed.FEED_ALERTS_SCHEMA),
    ):
        got = sorted(r.msg_offset for r in spark.read.schema(schema).parquet(os.path.join(out, report)).collect())
        assert got == sorted(r._order for r in kept.where(condition).collect())


def test_reports_keep_messages_received_long_before_others(spark, tmp_path):
    """A batch of June 10 and then one of June 5: every alert and late message comes once, also after a restart."""
    payload = lambda i, day: json.dumps(
        {"TransactionID": i, "TransactionDT": (181 + day) * 86400, "TransactionAmt": "2000", "isFraud": 1}
    )
    row = "msg_offset bigint, msg_key string, payload string, event_time timestamp, ingest_time timestamp"
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for part, (offset, day) in enumerate([(1, 10), (2, 5), (None, None)]):
        if offset:
            times = dt.datetime(2018, 6, day, 1), dt.datetime(2018, 6, day, 4)
            rows = spark.createDataFrame([(offset, str(offset), payload(offset, day), *times)], row)
            rows.coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
        feed.ingest_feed(stream_folder(spark, os.path.join(src, "*"), rows.schema), out, ck).awaitTermination()
    for report in ("alerts", "late"):
        assert sorted(r.msg_offset for r in spark.read.parquet(os.path.join(out, report)).collect()) == [1, 2]


def test_first_batch_without_an_accepted_message(spark, data_root, tmp_path):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.01", "txn_feed.parquet"))
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    parts = [messages.limit(5).withColumn("payload", F.lit("{")), messages.where("msg_offset > 900")]
    for n, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{n}"))
        feed.ingest_feed(stream_folder(spark, os.path.join(src, "*"), messages.schema), out, ck).awaitTermination()
    assert feed.kept_facts(spark, out).count() > 100


STREAMS = [
    "feed_stream_ingest", "feed_quarantine", "feed_duplicate_messages", "feed_hourly_fraud", "feed_network_exposure",
    "stream_fraud_by_card", "feed_high_risk_alerts", "feed_late_events", "stream_fact_load", "stream_monthly_summary",
]


@pytest.fixture(scope="module")
def in_folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name, order in (("txn_feed", "msg_offset"), ("txn_raw", None)):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table = table.repartitionByRange(4, order) if order else table.coalesce(1)
        table.write.option("maxRecordsPerFile", 600).parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_table_in_several_files_gives_the_same(spark, data_root, in_folders, name):
    from cardwatch import catalog

    one = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")).collect()
    several = getattr(catalog, name)(spark, in_folders).collect()
    assert sorted(map(str, several)) == sorted(map(str, one))


def test_rerun_of_written_micro_batch_is_a_no_op(spark, data_root, tmp_path):
    from cardwatch.streaming.keep_first import KeepFirstWriter

    base = os.path.join(data_root, "sf0.01")
    messages = feed.parse_feed(spark.read.parquet(os.path.join(base, "txn_feed.parquet")))
    out = str(tmp_path / "w")
    writer = KeepFirstWriter(out, ["TransactionID", "TransactionDT"], ["TransactionAmt", "isFraud"], ["transaction_month"],
                             extra_columns=feed.FEED_EXTRA)
    writer(messages, 0)

    def files():
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(os.path.join(out, "kept")) for f in fs)

    first = files()
    writer(messages, 0)
    assert files() == first
    # The same messages again as the next micro-batch are all re-deliveries.
    writer(messages, 1)
    assert not [f for f in files() if "_batch=1" in f and f.endswith(".parquet")]
    repeats = spark.read.parquet(os.path.join(out, "redelivered")).where("_batch = 1").count()
    assert repeats == spark.read.parquet(os.path.join(out, "kept")).count() + \
        spark.read.parquet(os.path.join(out, "redelivered")).where("_batch = 0").count()
