"""Past fraud and input drift against direct calculations over all rows."""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from cardwatch.plans import cards, drift, past_fraud
from cardwatch.sources.tables import read_transactions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_labels_known_by_then_count(spark, data_root, folder):
    facts = cards.with_card(read_transactions(spark, os.path.join(data_root, folder))).cache()
    rows = facts.collect()
    past = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.TransactionDT):
        for column in past_fraud.SHARED.values():
            past[column, r[column]].append((r.TransactionDT.timestamp() + past_fraud.LABEL_DELAY, r.isFraud))

    def known(row, column):
        entries = past[column, row[column]]
        n = bisect_right(entries, row.TransactionDT.timestamp(), key=lambda e: e[0])
        return n, sum(label for _, label in entries[:n])

    expected = Counter(
        (r.TransactionID, r.TransactionDT, *[n for c in past_fraud.SHARED.values() for n in known(r, c)]) for r in rows
    )
    assert Counter(tuple(r) for r in past_fraud.fraud_history_features(facts).collect()) == expected


def moved(train, new):
    if not train or not new:
        return None
    a, b = Counter(train), Counter(new)
    share = lambda counts, total, x: Fraction(counts[x], total)
    if isinstance(train[0], str):
        apart = sum(abs(share(a, len(train), x) - share(b, len(new), x)) for x in a | b) / 2
    else:
        apart, sums = Fraction(0), Fraction(0)
        for x in sorted(a | b):
            sums += share(a, len(train), x) - share(b, len(new), x)
            apart = max(apart, abs(sums))
    return float(Fraction(math.floor(apart * 10**6 + Fraction(1, 2)), 10**6))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_every_input(spark, data_root, folder):
    raw = read_transactions(spark, os.path.join(data_root, folder))
    rows = drift.with_inputs(raw).cache()
    collected = rows.collect()
    assert len(collected) == cards.fact_rows(raw).count()
    expected = {}
    for column in set(raw.columns) - {"TransactionID", "TransactionDT", "isFraud"}:
        known = [(r.transaction_month >= date(2018, 6, 1), r[column]) for r in collected if r[column] is not None and r[column] == r[column]]
        known = [(is_new, float(v) if isinstance(v, Decimal) else v) for is_new, v in known]
        train, new = ([v for is_new, v in known if is_new == side] for side in (False, True))
        expected[column] = (len(train), len(new), moved(train, new))
    assert {r.column_name: tuple(r)[1:] for r in drift.model_input_drift(rows).collect()} == expected


def test_no_rows(spark, data_root):
    raw = read_transactions(spark, os.path.join(data_root, "odd")).where("false")
    assert {tuple(r)[1:] for r in drift.model_input_drift(drift.with_inputs(raw)).collect()} == {(0, 0, None)}
    assert past_fraud.fraud_history_features(cards.with_card(raw)).collect() == []
