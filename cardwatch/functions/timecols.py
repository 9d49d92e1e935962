"""Time expressions; all calendar arithmetic is done in UTC whatever the session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schema import EPOCH_SECONDS, PERIOD_END, PERIOD_START


def offset_to_timestamp(c: Column, epoch_seconds: int = EPOCH_SECONDS) -> Column:
    """Seconds from the epoch (2017-12-01T00:00:00Z by default) -> timestamp.

    Fractions are kept and null stays null; 86400 gives 2017-12-02T00:00:00Z.
    """
    return F.timestamp_seconds(F.lit(epoch_seconds) + c)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month holding the instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_timestamp(value: _dt.datetime | str) -> Column:
    """Literal timestamp for an aware datetime or an ISO text with zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def in_period(ts: Column, start: _dt.datetime = PERIOD_START, end: _dt.datetime = PERIOD_END) -> Column:
    """True when the instant lies in [start, end)."""
    return (ts >= utc_timestamp(start)) & (ts < utc_timestamp(end))


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding the instant (used to split ordered work)."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))
