"""Cleaning: required columns, timestamps, amount coercion, categoricals, integers."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwatch.functions.amounts import parse_amount

FEW = "TransactionID bigint, TransactionDT bigint, TransactionAmt string, isFraud bigint"


AMOUNTS = [
    ("12.5", 12.5), (" 12.5 ", 12.5), ("-5.25", -5.25), ("1e3", 1000.0), ("4.5e2", 450.0), (".5", 0.5),
    ("Infinity", float("inf")), ("inf", float("inf")), ("INF", float("inf")),
    ("NaN", None), ("nan", None), ("NA", None), ("N/A", None), ("NULL", None), ("null", None), ("None", None),
    ("", None), ("oops", None), ("1,000", None), ("3,250.00", None), ("12.5d", None), ("1f", None), (None, None),
]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_amount_coercion(spark, text, expected):
    got = spark.createDataFrame([(text,)], "a string").select(parse_amount(F.col("a")).alias("x")).first()["x"]
    assert got == expected
