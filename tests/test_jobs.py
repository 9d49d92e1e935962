"""Writing jobs: landing ETL, save modes, fact load, range reads, JDBC, corrections, statistics."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from cardwatch import catalog
from cardwatch.operators import upsert
from cardwatch.plans import reports
from cardwatch.sources.tables import read_updates


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_refresh_replaces_only_target_month(spark, base):
    before = {r.transaction_month: tuple(r) for r in catalog.monthly_fraud_summary(spark, base).collect()}
    after = {r.transaction_month: tuple(r) for r in catalog.refresh_month_stats(spark, base).collect()}
    final = upsert.upsert(catalog.facts_from(spark, base), read_updates(spark, base))
    target = dt.date(2018, 1, 1)
    fresh = {r.transaction_month: tuple(r) for r in reports.monthly_fraud_summary(final).collect()}
    assert after[target] == fresh[target]
    assert all(after[m] == before[m] for m in before if m != target)


def test_validated_read(spark, base, tmp_path):
    from cardwatch.sources.tables import read_validated

    df = read_validated(spark, os.path.join(base, "txn_raw.parquet"), source_name="transactions")
    assert len(df.columns) > 2
    path = str(tmp_path / "one_column")
    spark.createDataFrame([(1,)], "a bigint").write.parquet(path)
    with pytest.raises(ValueError, match="Data validation failed for one"):
        read_validated(spark, path, source_name="one")
