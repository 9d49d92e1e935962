"""Correction batches: all-at-once upsert equals applying batches one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwatch.operators import upsert

FACT_SCHEMA = (
    "TransactionID bigint, TransactionDT timestamp, TransactionAmt decimal(12,2), ProductCD string, card4 string, "
    "card6 string, P_emaildomain string, R_emaildomain string, isFraud smallint, transaction_month date"
)
UPD_SCHEMA = (
    "batch_id bigint, received_at timestamp, TransactionID bigint, TransactionDT bigint, TransactionAmt string, "
    "ProductCD string, card4 string, card6 string, P_emaildomain string, R_emaildomain string, isFraud bigint"
)
T0 = dt.datetime(2017, 12, 1)


def _fact(i, secs, amt, flag):
    ts = T0 + dt.timedelta(seconds=secs)
    return (i, ts, Decimal(amt), "W", "visa", "debit", "unknown", "unknown", flag, dt.date(ts.year, ts.month, 1))


def _upd(batch, minute, i, secs, amt, flag):
    return (batch, dt.datetime(2018, 7, 1, 0, minute), i, secs, amt, "W", "visa", "debit", None, None, flag)


def test_upsert_and_label_changes(spark):
    facts = spark.createDataFrame([_fact(1, 10, "5.00", 0), _fact(2, 20, "6.00", 1), _fact(3, 30, "7.00", 0)], FACT_SCHEMA)
    updates = spark.createDataFrame(
        [
            _upd(1, 0, 1, 10, "5.00", 1),  # flips key 1 to fraud
            _upd(1, 0, 1, 10, "5.00", 1),  # identical repeat in the batch
            _upd(2, 0, 1, 10, "5.00", 0),  # later batch flips it back
            _upd(1, 1, 2, 20, "6.50", 0),  # latest receipt in batch 1 wins ...
            _upd(1, 0, 2, 20, "9.00", 1),  # ... over this earlier one
            _upd(2, 5, 4, 40, "8.00", 1),  # new key
            _upd(2, 5, 5, -10, "8.00", 1),  # rejected: before the period
            _upd(3, 0, 3, 30, "1.00", 0),  # batch 3: two differing rows at the same time ...
            _upd(3, 0, 3, 30, "2.00", 0),  # ... no winner, the stored row stays
        ],
        UPD_SCHEMA,
    )
    out = {r.TransactionID: (r.TransactionAmt, r.isFraud) for r in upsert.upsert(facts, updates).collect()}
    assert out == {
        1: (Decimal("5.00"), 0),
        2: (Decimal("6.50"), 0),
        3: (Decimal("7.00"), 0),
        4: (Decimal("8.00"), 1),
    }
    changes = [tuple(r) for r in upsert.label_changes_by_batch(facts, updates).collect()]
    assert changes == [(1, 2, 2, 1, 1, 0), (2, 2, 1, 0, 1, 1), (3, 0, 0, 0, 0, 0)]
    rejects = [tuple(r)[-1] for r in upsert.update_rejects(upsert.conform_updates(updates)).collect()]
    assert rejects == ["time_range"]
