"""Aggregate expressions with exact decimal arithmetic and one final rounding.

Rounding is half away from zero (Spark's ``round``), applied once to an exact
decimal value, and only then converted to double for presentation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def round2(c: Column) -> Column:
    """Round an exact value half away from zero to two decimals and return a double."""
    return F.round(c, 2).cast("double")


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """numerator × 100 / denominator in percent, rounded once; null when the denominator is 0.

    Both are whole numbers; labels below 0 can make the numerator negative. Hundredths of a percent come
    from one whole division of the magnitude, half rounding up, that is away from zero.
    """
    hundredths = F.call_function("div", F.abs(numerator) * 20_000 + denominator, F.nullif(denominator * 2, F.lit(0)))
    return F.when(numerator < 0, -hundredths).otherwise(hundredths) / F.lit(100.0)


def exact_mean(amount: Column) -> Column:
    """Mean of non-null decimal amounts, rounded once to two decimals (null if none).

    ``avg`` on decimals rounds its intermediate result; sum / count keeps the exact
    quotient until the single final rounding.
    """
    return round2(F.try_divide(F.sum(amount), F.count(amount).cast("decimal(38,0)")))


def fraud_amount(amount: Column, flag: Column) -> Column:
    """Per-row contribution to the fraud amount: the amount of fraud rows, else 0.

    Fraud rows without amount contribute null, so a sum over only such rows is null.
    """
    return F.when(flag == 1, amount).otherwise(F.lit(Decimal("0")))


def fraud_sum(amount: Column, flag: Column) -> Column:
    """Sum of fraud amounts (0 without fraud, null only if every row is fraud without amount)."""
    return round2(F.sum(fraud_amount(amount, flag)))
