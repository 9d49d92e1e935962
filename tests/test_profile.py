"""Column profiles equal direct calculations over all values."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardwatch import catalog


def _direct(values: list, numeric: bool) -> tuple:
    known = [v for v in values if v is not None and v == v]
    counts = Counter(known)
    numbers = [v for v in known if math.isfinite(v)] if numeric else []
    figures = (min(numbers), max(numbers), statistics.median(numbers), math.fsum(numbers) / len(numbers)) if numbers else (None,) * 4
    return len(values) - len(known), len(counts), max(counts.values(), default=0), *figures


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_direct_figures(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in catalog.file_profile(spark, base).collect()}
    expected = {}
    for name in ("txn_raw", "txn_identity"):
        table = pq.read_table(os.path.join(base, f"{name}.parquet"))
        for column in table.column_names:
            numeric = not str(table.schema.field(column).type).endswith("string")
            expected[name, column] = _direct(table.column(column).to_pylist(), numeric)
    assert got.keys() == expected.keys()
    for key, figures in expected.items():
        assert [v is None for v in got[key]] == [v is None for v in figures], key
        assert [v for v in got[key] if v is not None] == pytest.approx([v for v in figures if v is not None], rel=1e-12), key
