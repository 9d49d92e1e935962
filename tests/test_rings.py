"""Rings of tested cards against a comparison of all pairs of frauds."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

import pytest

from cardwatch.plans import cards
from cardwatch.plans.rings import card_testing_rings
from cardwatch.sources.tables import read_transactions

WEEK = 7 * 86_400


def direct(rows):
    frauds = [r for r in rows if r.isFraud == 1 and r.TransactionAmt is not None and r.TransactionAmt > 0]
    ring = {r.card1: r.card1 for r in frauds}
    matching = set()
    by_amount = {}
    for i, r in enumerate(frauds):
        by_amount.setdefault(r.TransactionAmt, []).append(i)
    for same in by_amount.values():
        for i, j in combinations(same, 2):
            a, b = frauds[i], frauds[j]
            if a.card1 != b.card1 and abs((a.TransactionDT - b.TransactionDT).total_seconds()) <= WEEK:
                matching |= {i, j}
                low, high = sorted((ring[a.card1], ring[b.card1]))
                ring = {c: low if r == high else r for c, r in ring.items()}
    found = {}
    for i in matching:
        found.setdefault(ring[frauds[i].card1], []).append(frauds[i])
    return {
        (k, len({r.card1 for r in v}), len(v), sum(r.TransactionAmt for r in v), min(r.TransactionDT for r in v), max(r.TransactionDT for r in v))
        for k, v in found.items()
    }


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rings_of_all_cards(spark, data_root, folder):
    facts = cards.with_card(read_transactions(spark, os.path.join(data_root, folder))).cache()
    got = card_testing_rings(facts).collect()
    assert {tuple(r) for r in got} == direct(facts.collect())
    assert got or folder == "odd"


def test_chains_ties_and_edges_of_the_window(spark):
    start = dt.datetime(2018, 1, 1)
    # Made up: card, seconds, amount.
    frauds = [
        (1, 0, "5"), (1, 10, "5"), (2, WEEK + 10, "5"), (3, 2 * WEEK + 11, "5"),
        (4, 50, "7"), (5, 50, "7"), (4, 50, "7"), (6, 50 + WEEK, "7"), (6, 60, "9"), (6, 70, "9"), (7, 0, None), (8, 0, "-5"), (9, 0, "-5"),
    ]
    rows = [(c, start + dt.timedelta(seconds=s), a and Decimal(a), 1) for c, s, a in frauds]
    facts = spark.createDataFrame(rows, "card1 long, TransactionDT timestamp, TransactionAmt decimal(12,2), isFraud int")
    got = {tuple(r)[:4] for r in card_testing_rings(facts).collect()}
    assert got == {(1, 2, 2, Decimal("10.00")), (4, 3, 4, Decimal("28.00"))}
    assert card_testing_rings(facts.where("false")).collect() == []
