"""Database tables are replaced together or not at all."""

from __future__ import annotations

import os

import pytest

from cardwatch import catalog


def test_published_figures_equal_the_reports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {(r.report, r.item, r.measure): r.value for r in catalog.dashboard_publish(spark, base).collect()}
    summary, cards, high = (getattr(catalog, n)(spark, base).collect() for n in ("monthly_fraud_summary", "fraud_by_card", "high_value_fraud"))
    expected = {("fraud_summary", str(r[0]), c): r[c] for r in summary for c in r.asDict() if c != "transaction_month"}
    expected |= {("fraud_by_card", f"{r[0]}|{r[1]}", c): r[c] for r in cards for c in list(r.asDict())[2:]}
    high = {(r.TransactionID, float(r.TransactionAmt)) for r in high}
    assert {(int(i.split("|")[0]), v) for (report, i, _), v in got.items() if report == "high_value_fraud"} == high
    assert {k: v for k, v in got.items() if k[0] != "high_value_fraud"} == expected
