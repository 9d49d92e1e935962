"""Column expressions that read amount text the way the cleaning rules define it.

All parsing stays in Spark's JVM expressions (regular expressions and casts), so it
runs inside whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import AMOUNT_LIMIT, AMOUNT_TYPE

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spelled 'inf' or 'infinity' in any case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)$"

# Exact intermediate type for rounding text to cents (wide enough for any realistic value).
_WIDE_CENTS = T.DecimalType(38, 2)


def trimmed_text(c: Column) -> Column:
    """The value as text with surrounding white space removed."""
    return F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")


def parse_amount(c: Column) -> Column:
    """Amount text -> double.

    A decimal number (sign, point and exponent allowed) becomes its value, 'inf' or
    'infinity' in any case becomes infinity, and anything else (empty text, null
    tokens, 'NaN', words, thousands separators, trailing letters) becomes null.
    Numeric input is passed through, with NaN turned into null.
    """
    t = trimmed_text(c)
    inf = F.when(F.startswith(t, F.lit("-")), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN), inf)
        .otherwise(F.lit(None).cast("double"))
    )


def parse_amount_typed(c: Column, dtype: T.DataType) -> Column:
    """Like :func:`parse_amount` but accepts a column that is already numeric."""
    if isinstance(dtype, T.StringType):
        return parse_amount(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def amount_text(c: Column, dtype: T.DataType) -> Column:
    """Text form used for exact rounding: trimmed text, or the numeric value as text."""
    if isinstance(dtype, T.StringType):
        return trimmed_text(c)
    return c.cast("string")


def cents_wide(text: Column) -> Column:
    """Exact decimal value of valid number text rounded half away from zero to cents.

    Null for text that is not a plain number; also null when the value does not fit
    decimal(38,2), which :func:`magnitude_violation` reports as out of range.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(_WIDE_CENTS))


def magnitude_violation(amount: Column, cents: Column) -> Column:
    """True when an amount cannot be stored as NUMERIC(12,2).

    ``amount`` is the parsed double and ``cents`` the exact rounded value; an infinite
    amount, a value too large for the exact type, or a rounded magnitude of at least
    10^10 all break the column type.
    """
    too_wide = amount.isNotNull() & cents.isNull()
    return F.coalesce(
        too_wide | (F.abs(cents) >= F.lit(AMOUNT_LIMIT).cast(_WIDE_CENTS)),
        F.lit(False),
    )


def to_cents(cents: Column) -> Column:
    """Cast an exact rounded amount to the stored NUMERIC(12,2) type.

    Values out of range give null; such rows fail the magnitude check and are never stored.
    """
    return cents.try_cast(AMOUNT_TYPE)
