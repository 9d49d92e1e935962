"""Versions of transactions: the table after each batch can be read from them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch import catalog
from cardwatch.operators import upsert
from cardwatch.schema import FACT_COLUMNS
from cardwatch.sources.tables import read_updates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_holds_the_table_after_each_batch(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    history = catalog.transaction_history(spark, base)
    facts, updates = catalog.facts_from(spark, base), read_updates(spark, base)
    for batch in (20180630, 20180703, 20180714):
        then = history.where(
            (F.col("valid_from_batch").isNull() | (F.col("valid_from_batch") <= batch))
            & (F.col("valid_to_batch").isNull() | (F.col("valid_to_batch") > batch))
        )
        expected = upsert.upsert(facts, updates.where(F.col("batch_id") <= batch))
        assert sorted(then.select(*FACT_COLUMNS).collect(), key=str) == sorted(expected.select(*FACT_COLUMNS).collect(), key=str)
    values = [c for c in FACT_COLUMNS if c not in ("TransactionID", "TransactionDT")]
    rows = {(r.TransactionID, r.TransactionDT, r.version): tuple(r[c] for c in values) for r in history.collect()}
    later = [k for k in rows if k[2] > 1]
    assert later and all(rows[k] != rows[k[0], k[1], k[2] - 1] for k in later)
