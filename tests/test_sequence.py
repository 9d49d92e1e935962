"""Segmented ordered windows equal a brute-force computation over sorted rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.metrics import fraud_amount
from cardwatch.operators.sequence import running_sum, with_neighbour

BASE = dt.datetime(2018, 1, 1)


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Clustered times with ties and long empty stretches between clusters.
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 5, 5, 7, 300, 301, 3600, 7200]) + 10000 * rnd.randint(0, 6))
        amt = None if rnd.random() < 0.15 else Decimal(rnd.randint(0, 500)) / 4
        rows.append((i, t, amt, rnd.choice(["a", "b", "b", "c"]), rnd.choice([0, 0, 1])))
    return rows


SCHEMA = "TransactionID bigint, TransactionDT timestamp, TransactionAmt decimal(12,2), card4 string, isFraud smallint"


def _brute_neighbours(rows, direction):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_key.setdefault(r[3], []).append(r)
    for seq in by_key.values():
        for i, r in enumerate(seq):
            j = i - 1 if direction == "previous" else i + 1
            out[r[0]] = seq[j][2] if 0 <= j < len(seq) else None
    return out


@pytest.mark.parametrize("segments", [1, 2, 7, 50])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_matches_brute_force(spark, segments, direction):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    out = with_neighbour(
        df, ["card4"], ["TransactionDT", "TransactionID"], {"TransactionAmt": "n"}, direction, segments
    )
    got = {r.TransactionID: r.n for r in out.collect()}
    assert got == _brute_neighbours(rows, direction)


def _brute_running(rows, by_month=False):
    out = {}
    totals = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        key = (r[1].year, r[1].month) if by_month else None
        x = r[2] if r[4] == 1 else Decimal(0)
        amt, cnt, seen = totals.get(key, (Decimal(0), 0, False))
        if x is not None:
            amt, seen = amt + x, True
        cnt += r[4]
        totals[key] = (amt, cnt, seen)
        out[r[0]] = (amt if seen else None, cnt)
    return out


@pytest.mark.parametrize("segments", [1, 3, 40])
def test_running_sum_matches_brute_force(spark, segments):
    rows = _rows(seed=11)
    # A leading fraud row without amount keeps the running amount null for a while.
    rows.append((10_000, BASE - dt.timedelta(days=1), None, "a", 1))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sums = {"amt": fraud_amount(F.col("TransactionAmt"), F.col("isFraud")), "cnt": F.col("isFraud").cast("bigint")}
    out = running_sum(df, [], ["TransactionDT", "TransactionID"], sums, segments)
    got = {r.TransactionID: (r.amt, r.cnt) for r in out.collect()}
    assert got == _brute_running(rows)


def test_running_sum_restarts_per_partition(spark):
    rows = _rows(seed=5)
    rows += [(20_000 + i, dt.datetime(2018, 2, 1) + dt.timedelta(seconds=i), Decimal(i), "a", 1) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("m", F.trunc(F.to_date("TransactionDT"), "month"))
    sums = {"amt": fraud_amount(F.col("TransactionAmt"), F.col("isFraud")), "cnt": F.col("isFraud").cast("bigint")}
    out = running_sum(df, ["m"], ["TransactionDT", "TransactionID"], sums, 9)
    got = {r.TransactionID: (r.amt, r.cnt) for r in out.collect()}
    assert got == _brute_running(rows, by_month=True)
