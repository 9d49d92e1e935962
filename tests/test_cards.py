"""Cards under test against a direct search of each card's rows."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from cardwatch.plans import cards
from cardwatch.sources.tables import read_transactions


@pytest.mark.parametrize("folder, probes", [("sf0.1", 3), ("odd", 1)])
def test_cards_under_test(spark, data_root, folder, probes):
    facts = cards.with_card(read_transactions(spark, os.path.join(data_root, folder))).cache()
    by_card = defaultdict(list)
    for r in facts.collect():
        by_card[r.card1].append((r.TransactionDT, r.TransactionAmt, r.isFraud))
    expected = {}
    for card, rows in by_card.items():
        small = [t for t, a, _ in rows if a is not None and 0 < a <= 5]
        near = lambda t: [s for s in small if 1 <= (t - s).total_seconds() <= 86_400]
        hits = [(t, a) for t, a, fraud in rows if fraud == 1 and len(near(t)) >= probes]
        if hits:
            tested = sum(any(1 <= (t - s).total_seconds() <= 86_400 for t, _ in hits) for s in small)
            expected[card] = (len(hits), tested, min(t for t, _ in hits), sum((a or 0 for _, a in hits), Decimal(0)))
    got = {r.card1: tuple(r)[1:] for r in cards.card_testing_cards(facts, min_probes=probes).collect()}
    assert got == expected and (got or folder == "odd")


def test_busy_card_costs_no_more_per_row(spark):
    """Sums over what lies in a span before each row, as running totals instead of one pass per row."""
    rows = spark.range(3000).selectExpr(
        "id as TransactionID", "timestamp_seconds(1512086400 + id * id * 7 div 20) as TransactionDT", "id % 2 as card1",
        "if(id % 5 = 0, null, cast(id % 90 - 9 as decimal(18,2))) as TransactionAmt",
    )
    velocity = cards.card_velocity(rows)
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^,]+),", velocity._jdf.queryExecution().optimizedPlan().toString())
    assert frames and {start for _, start in frames} == {"unboundedpreceding$()"}

    facts = [(r.TransactionID, r.TransactionDT, r.card1, r.TransactionAmt) for r in rows.collect()]
    expected = {}
    for key, time, card, _ in facts:
        past = [((time - t).total_seconds(), a or Decimal(0)) for _, t, c, a in facts[:key] if c == card and t < time]
        counts = [sum(s <= span for s, _ in past) for span in (3600, cards.DAY, cards.WEEK)]
        amounts = [sum((a for s, a in past if s <= span), Decimal(0)) for span in (cards.DAY, cards.WEEK)]
        expected[key] = (*counts, *amounts, min((int(s) for s, _ in past), default=None))
    assert {r.TransactionID: tuple(r)[3:] for r in velocity.collect()} == expected
