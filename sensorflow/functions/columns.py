"""Small column expressions used across jobs.

All time arithmetic here is written on epoch seconds, so days and hours are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; never null."""
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else null."""
    return F.when(is_finite(c), c)


def all_finite(cols: Iterable[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_finite(c)
    return out


def float32(c: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it back."""
    return c.cast("float").cast("double")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def whole_seconds(ts: Column) -> Column:
    return floor_seconds(ts, 1)


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of the whole second of ``ts``, in UTC.

    ``date_format`` renders in the session time zone, so jobs pin the session to
    UTC (see :func:`sensorflow.session.use_utc`).
    """
    return F.date_format(whole_seconds(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds as a double, fraction included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
