"""Each query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from cardwatch import catalog
from cardwatch.plans import oracles
from tests.helpers import assert_same_rows, duck

NAMES = oracles.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(catalog, name)(spark, base)
    cols = got.columns
    expected = duck(base).sql(oracles.over_facts(name))
    assert list(expected.columns) == cols
    assert_same_rows(got.collect(), expected.fetchall())
