"""Nearest vectors against a direct comparison with all."""

from __future__ import annotations

import math
import random

import pytest

from cardwatch.llm import vector_search
from cardwatch.llm.vector_search import nearest_vectors


def slow_nearest(rows, queries, k):
    whole = lambda v: None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(1024 * x) for x in v]
    valid = [(i, whole(v)) for i, v in rows if i is not None and whole(v) is not None]
    result = []
    for q, v in {(i, tuple(v)) for i, v in valid if i in queries}:
        scored = sorted((-sum(a * b for a, b in zip(v, c)), i) for i, c in valid if i != q and len(c) == len(v))
        result += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(result)


@pytest.mark.parametrize("block", [7, 4096])
def test_same_as_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = random.Random(block)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 420)]
    rows += [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (None, [9.0] * 8)]
    rows += [(504, [1.0, 2.0]), (505, [1.0, 3.0]), (506, []), (507, [1e9] * 8), (508, [-1e9] * 8)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    queries = {i for i in range(0, 520) if i % 12 == 0} | {504, 507, 501}
    asked = vectors.filter(vectors.vec_id.isin(*queries))
    got = sorted(map(tuple, nearest_vectors(vectors.repartition(3), asked, k=10).collect()))
    assert got == slow_nearest(rows, queries, 10)


def test_few_reads_suffice(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    values = rng.integers(-400, 400, (4000, 32))
    lowest = values.min(axis=0)
    width = (values.max(axis=0) - lowest) // 256 + 1
    cells = ((values - lowest) // width).astype(np.uint8)
    query, vec, score = vector_search.search_block(np.array([-1]), values[:1], np.arange(4000), values, cells, lowest, width, 10)
    exact = values @ values[0]
    assert list(score) == sorted(exact, reverse=True)[:10]
    assert vec[0] == 0 and set(query) == {-1}


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors.limit(0)).collect() == []
    assert nearest_vectors(vectors, vectors).collect() == []
