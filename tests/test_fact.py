"""Fact conformance: cents, constraint checks, duplicate keys and rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwatch.operators import fact

SCHEMA = (
    "TransactionID bigint, TransactionDT bigint, TransactionAmt string, ProductCD string, card4 string, "
    "card6 string, P_emaildomain string, R_emaildomain string, isFraud bigint"
)


def test_missing_optional_columns_are_null(spark):
    raw = spark.createDataFrame([(1, 10, "2.50", 0)], "TransactionID bigint, TransactionDT bigint, TransactionAmt string, isFraud bigint")
    row = fact.fact_rows(raw).first()
    assert row["TransactionAmt"] == Decimal("2.50") and row["card4"] is None and row["ProductCD"] is None
