"""The consolidated load equals a merge of the single loads in plain Python."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from cardwatch import catalog
from cardwatch.operators.fact import fact_rows
from cardwatch.operators.upsert import batch_winners, conform_updates, final_winners
from cardwatch.sources.tables import read_updates


def test_equals_a_merge_of_single_loads(spark, data_root):
    base = os.path.join(data_root, "odd")
    csv = catalog.csv_ingest(spark, base).where("TransactionID IS NOT NULL AND TransactionDT IS NOT NULL AND isFraud IS NOT NULL")
    steps = {
        "feed": catalog.feed_stream_ingest(spark, base),
        "csv": fact_rows(csv),
        "file": catalog.facts_from(spark, base),
        "correction": final_winners(batch_winners(conform_updates(read_updates(spark, base)))),
    }
    merged = {}
    for source, rows in steps.items():
        merged |= {(r.TransactionID, r.TransactionDT): (*r, source) for r in rows.collect()}
    got = catalog.consolidated_fact_load(spark, base).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, merged.values()))
    report = {r.source: r for r in catalog.load_reconciliation(spark, base).collect()}
    assert set(report) == set(steps)
    for source, row in report.items():
        own = [r for r in got if r.source == source]
        assert row.rows_stored == len(own) and row.stored_amt == sum(r.TransactionAmt or 0 for r in own)
        assert row.rows_read == row.rows_rejected + row.rows_repeated + row.rows_displaced + row.rows_stored
        assert min(row[1:6]) >= 0
    assert report["file"].rows_rejected == catalog.fact_rejects(spark, base).count()


@pytest.fixture()
def without_files_and_feed(data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name in ("txn_raw", "txn_updates"):
        shutil.copy(os.path.join(base, f"{name}.parquet"), tmp_path)
    for name in ("txn_files", "txn_feed"):
        pq.write_table(pq.read_table(os.path.join(base, f"{name}.parquet")).slice(0, 0), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_without_other_sources_equals_the_upsert(spark, without_files_and_feed):
    got = catalog.consolidated_fact_load(spark, without_files_and_feed).drop("source")
    expected = catalog.upsert_updates(spark, without_files_and_feed)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
