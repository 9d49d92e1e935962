"""Correction batches on the real tables equal applying them one by one in Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from cardwatch import catalog
from cardwatch.operators import upsert
from cardwatch.sources.tables import read_updates

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = dt.datetime(2017, 12, 1)
LIMITS = {"ProductCD": 10, "card4": 20, "card6": 20, "P_emaildomain": 100, "R_emaildomain": 100}


def _conformed(r):
    ts = EPOCH + dt.timedelta(seconds=r["TransactionDT"])
    if not (dt.datetime(2017, 12, 1) <= ts < dt.datetime(2018, 7, 1)):
        return None
    text = r["TransactionAmt"]
    text = None if text is None else text.strip()
    cents = None
    if text is not None and re.fullmatch(r"[+-]?(?i:inf|infinity)", text):
        return None
    if text is not None and NUMBER.fullmatch(text):
        try:
            cents = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        if abs(cents) >= Decimal(10) ** 10:
            return None
    values = {c: (r[c] if r[c] is not None else "unknown") for c in LIMITS}
    if any(len(values[c]) > n for c, n in LIMITS.items()):
        return None
    if not (-32768 <= r["isFraud"] <= 32767):
        return None
    return (r["TransactionID"], ts), (cents, values["ProductCD"], values["card4"], values["card6"],
                                      values["P_emaildomain"], values["R_emaildomain"], r["isFraud"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequential_batches(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    facts = catalog.facts_from(spark, base)
    stored = {
        (r.TransactionID, r.TransactionDT): (r.TransactionAmt, r.ProductCD, r.card4, r.card6, r.P_emaildomain,
                                             r.R_emaildomain, r.isFraud)
        for r in facts.collect()
    }
    batches = {}
    for r in pq.read_table(os.path.join(base, "txn_updates.parquet")).to_pylist():
        conformed = _conformed(r)
        if conformed is not None:
            key, values = conformed
            batches.setdefault(r["batch_id"], {}).setdefault(key, []).append((r["received_at"], values))
    changes = []
    for batch in sorted(batches):
        counts = [batch, 0, 0, 0, 0, 0]
        for key, rows in batches[batch].items():
            latest = max(t for t, _ in rows)
            at_latest = {v for t, v in rows if t == latest}
            if len(at_latest) != 1:
                continue
            winner = at_latest.pop()
            counts[1] += 1
            before = stored.get(key)
            if before is None:
                counts[5] += 1
            else:
                counts[2] += 1
                counts[3] += int(winner[6] == 1 and before[6] == 0)
                counts[4] += int(winner[6] == 0 and before[6] == 1)
            stored[key] = winner
        changes.append(tuple(counts))
    updates = read_updates(spark, base)
    got = {
        (r.TransactionID, r.TransactionDT): (r.TransactionAmt, r.ProductCD, r.card4, r.card6, r.P_emaildomain,
                                             r.R_emaildomain, r.isFraud)
        for r in upsert.upsert(facts, updates).collect()
    }
    assert got == stored
    assert [tuple(r) for r in upsert.label_changes_by_batch(facts, updates).collect()] == changes
