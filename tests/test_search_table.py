"""Searches of the sorted fact table: the right rows, from a small part of the data."""

from __future__ import annotations

import os

import pytest

from cardwatch import catalog
from cardwatch.session import new_run_dir
from cardwatch.sinks.search_table import Search, find, write_search_table

SEARCHES = {
    "isFraud = 1": Search(label=1),
    "TransactionAmt between 1847 and 1847": Search(amounts=("1847.00", "1847.00")),
    "TransactionAmt between 117 and 117.50": Search(amounts=("117.00", "117.50")),
    "card4 = 'discover'": Search(network="discover"),
    "card4 = 'visa' and isFraud = 1": Search(label=1, network="visa"),
}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    facts = catalog.facts_from(spark, os.path.join(data_root, "sf0.1"))
    path = new_run_dir(spark, "search")
    write_search_table(facts, path)
    return facts.cache(), spark.read.parquet(path)


def rows_read(df) -> int:
    """Rows that the scan of a query that has run gave to it."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


@pytest.mark.parametrize("condition", SEARCHES)
def test_finds_all_and_skips_most(tables, condition):
    facts, table = tables
    found = find(table, SEARCHES[condition])
    rows = found.collect()
    assert sorted(map(str, rows)) == sorted(map(str, facts.where(condition).collect()))
    rest = facts.count() - len(rows)
    assert 0 <= rows_read(found) - len(rows) < 0.25 * rest
