"""Estimated quantiles stay within their bounds, and the drop-file load writes every accepted row."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from cardwatch import catalog


def test_high_value_fraud_by_an_estimated_threshold(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    frauds = [r for r in catalog.facts_from(spark, base).where("isFraud = 1").collect() if r.TransactionAmt is not None]
    amounts = sorted(r.TransactionAmt for r in frauds)
    low, high = amounts[math.floor(0.94 * (len(amounts) - 1))], amounts[math.ceil(0.96 * (len(amounts) - 1))]
    got = {(r.TransactionID, r.TransactionDT): r.TransactionAmt for r in catalog.high_value_fraud_approx(spark, base).collect()}
    assert all(a > low for a in got.values())
    assert {(r.TransactionID, r.TransactionDT) for r in frauds if r.TransactionAmt > high} <= got.keys()


def test_amount_quantiles_of_each_network(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    amounts = defaultdict(list)
    for r in catalog.facts_from(spark, base).where("TransactionAmt is not null").collect():
        amounts[r.card4].append(float(r.TransactionAmt))
    rows = {r.card_network: r for r in catalog.amount_quantiles_by_network(spark, base).collect()}
    assert rows.keys() == amounts.keys()
    for network, values in amounts.items():
        values.sort()
        assert rows[network].amount_count == len(values)
        for q, got in ((0.5, rows[network].p50), (0.9, rows[network].p90), (0.99, rows[network].p99)):
            near = [i for i, v in enumerate(values) if v == got]
            # In a small group the wanted position lies between two rows.
            assert near and min(abs(i - q * (len(values) - 1)) for i in near) <= max(0.01 * len(values), 1)


def test_drop_file_load_counts_the_rows_read(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = catalog.csv_ingest(spark, base).count()
    assert [tuple(r) for r in catalog.csv_etl_job(spark, base).collect()] == [(rows, rows, "success")]
