"""Plans stay on the JVM, prune and push down, and split ordered work across tasks."""

from __future__ import annotations

import os

import pytest

from cardwatch import catalog
from tests.plan_text import formatted_plan

REPORTS = [
    "monthly_fraud_summary", "fraud_by_card", "high_value_fraud", "top_fraud_per_month", "previous_amount_all",
    "next_transaction_all", "running_exposure_all", "fraud_spikes", "identity_enrichment", "csv_ingest",
    "card_fraud_profile", "amount_quantiles_by_network",
]


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, base, name):
    plan = formatted_plan(getattr(catalog, name)(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, base):
    plan = formatted_plan(catalog.monthly_fraud_summary(spark, base))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "card1" not in schema and "V258" not in schema and "TransactionAmt" in schema


def test_top_k_per_month_limits_before_shuffle(spark, base):
    plan = formatted_plan(catalog.top_fraud_per_month(spark, base))
    assert "WindowGroupLimit" in plan


def test_network_windows_run_per_range_segment(spark, base):
    df = catalog.previous_amount_all(spark, base)
    df.collect()
    plan = formatted_plan(df)
    # Rows are range-partitioned before the checkpoint; windows run per segment, never per network.
    assert "hashpartitioning(card4" not in plan
    assert "_segment" in plan


def test_limited_reports_take_top_rows_first(spark, base):
    plan = formatted_plan(catalog.running_exposure(spark, base))
    assert "TakeOrderedAndProject" in plan
