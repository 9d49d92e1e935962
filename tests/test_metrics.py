"""Rates of large counts against exact fractions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cardwatch.functions.metrics import rate_pct


def test_rates_are_rounded_once(spark):
    rng = random.Random(1)
    pairs = [(1, 20_001), (1, 20_000), (0, 5), (3, 0), (7, 7), (1, 3), (-1, 3), (-1, 20_000), (-1, 20_001)]
    for _ in range(3000):
        total = rng.randrange(1, 10 ** rng.randrange(1, 11))
        pairs.append((rng.randrange(total + 1), total))
    rows = spark.createDataFrame(pairs, "part long, total long")
    got = [r.rate for r in rows.coalesce(1).select(rate_pct(F.col("part"), F.col("total")).alias("rate")).collect()]
    assert got[:2] == [0.0, 0.01]
    for (part, total), rate in zip(pairs, got):
        if not total:
            assert rate is None
            continue
        exact = Fraction(part * 10_000, total)
        hundredths = int((Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(Decimal(1), ROUND_HALF_UP))
        assert rate == hundredths / 100
