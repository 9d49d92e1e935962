"""Column names, limits and constants of the transaction data model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Transaction time is an offset in seconds from this instant (2017-12-01T00:00:00Z).
EPOCH_SECONDS = 1512086400
EPOCH = _dt.datetime(2017, 12, 1, tzinfo=_dt.timezone.utc)

# The fact table accepts times in [PERIOD_START, PERIOD_END): December 2017 to June 2018.
PERIOD_START = _dt.datetime(2017, 12, 1, tzinfo=_dt.timezone.utc)
PERIOD_END = _dt.datetime(2018, 7, 1, tzinfo=_dt.timezone.utc)
PERIOD_MONTHS = [_dt.date(2017, 12, 1)] + [_dt.date(2018, m, 1) for m in range(1, 7)]

# Columns a raw transaction frame must have, in the order a failure names them.
REQUIRED_COLUMNS = ["TransactionID", "TransactionDT", "TransactionAmt", "isFraud"]

# Categorical columns whose nulls become UNKNOWN.
CATEGORICAL_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]
UNKNOWN = "unknown"

KEY_COLUMNS = ["TransactionID", "TransactionDT"]

# The nine columns of the fact table, in table order.
FACT_COLUMNS = [
    "TransactionID",
    "TransactionDT",
    "TransactionAmt",
    "ProductCD",
    "card4",
    "card6",
    "P_emaildomain",
    "R_emaildomain",
    "isFraud",
]
MONTH_COLUMN = "transaction_month"

# Maximum character length of each text column of the fact table.
TEXT_LIMITS = {
    "ProductCD": 10,
    "card4": 20,
    "card6": 20,
    "P_emaildomain": 100,
    "R_emaildomain": 100,
}

# Amounts are stored as NUMERIC(12,2): rounded magnitude must stay below 10^10.
AMOUNT_TYPE = T.DecimalType(12, 2)
AMOUNT_LIMIT = 10**10
# isFraud is stored as SMALLINT.
FLAG_MIN, FLAG_MAX = -32768, 32767

# Reasons a row is set aside by the fact load, in the order they are checked.
REJECT_REASONS = ["time_range", "amount_magnitude", "text_length", "flag_range", "duplicate_key"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.LongType(), False),
        T.StructField("TransactionDT", T.TimestampType(), False),
        T.StructField("TransactionAmt", AMOUNT_TYPE, True),
        T.StructField("ProductCD", T.StringType(), True),
        T.StructField("card4", T.StringType(), True),
        T.StructField("card6", T.StringType(), True),
        T.StructField("P_emaildomain", T.StringType(), True),
        T.StructField("R_emaildomain", T.StringType(), True),
        T.StructField("isFraud", T.ShortType(), False),
    ]
)

# Identity record columns carried by the enrichment, in output order.
IDENTITY_COLUMNS = [
    "id_01", "id_02", "id_05", "id_06", "id_11", "id_12", "id_13", "id_15", "id_19", "id_20",
    "id_28", "id_29", "id_30", "id_31", "id_33", "id_35", "id_36", "id_37", "id_38",
    "DeviceType", "DeviceInfo",
]

# Text tokens a CSV drop file uses for a missing value (the pandas defaults).
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns of a CSV drop file read as integers; all others stay text.
CSV_INTEGER_COLUMNS = ["TransactionID", "isFraud", "TransactionDT", "card1", "addr1"]
# Columns produced from CSV drop files, in output order.
CSV_COLUMNS = [
    "TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1",
    "card4", "card6", "addr1", "P_emaildomain", "R_emaildomain",
]

# Fields of an authorisation feed payload.
FEED_FIELDS = [
    "TransactionID", "TransactionDT", "TransactionAmt", "ProductCD", "card4", "card6",
    "P_emaildomain", "R_emaildomain", "isFraud",
]
