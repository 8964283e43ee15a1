"""Time and 10-minute slice arithmetic on TIMESTAMP_NTZ / DATE columns.

Observations are filed in slices of a day: slice = floor(whole seconds of day /
600), so a day has 144 slices.  An *absolute slice* numbers slices across days,
(days since 1970-01-01) * 144 + slice, which turns next/previous/shift/range
questions into integer arithmetic.

All differences are taken in exact microseconds with ``timestampdiff`` on
zone-less timestamps, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SECONDS = 600
SLICES_PER_DAY = 86400 // SLICE_SECONDS
MICROS = 1_000_000
DAY_MICROS = 86400 * MICROS


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'YYYY-MM-DD HH:MM:SS' text."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"timestamp_ntz'{value}'")


def date_lit(value) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.expr(f"date'{value}'")


def micros_between(start, end) -> Column:
    """end - start in microseconds (BIGINT)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start, end) -> Column:
    """end - start in seconds with microsecond precision (DOUBLE)."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS))


def add_micros(ts, micros) -> Column:
    m = micros if isinstance(micros, Column) else F.lit(int(micros))
    return F.timestamp_add("MICROSECOND", m.cast("bigint"), col(ts))


def day_start(ts) -> Column:
    """Midnight of the day of ts, as TIMESTAMP_NTZ."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def micros_of_day(ts) -> Column:
    return micros_between(day_start(ts), col(ts))


def whole_seconds_of_day(ts) -> Column:
    t = col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t)).cast("int")


def slice_of_day(ts) -> Column:
    """10-minute slice of day, 0..143, from whole seconds (fractions dropped)."""
    return F.floor(whole_seconds_of_day(ts) / F.lit(SLICE_SECONDS)).cast("int")


def slice_start(date, slice_) -> Column:
    """Start time of a slice: date at midnight + slice * 600 s."""
    return F.timestamp_add("SECOND", (col(slice_) * F.lit(SLICE_SECONDS)).cast("bigint"),
                           col(date).cast("timestamp_ntz"))


def absolute_slice(date, slice_) -> Column:
    """Slices since 1970-01-01 slice 0."""
    days = F.datediff(col(date), F.lit("1970-01-01").cast("date"))
    return days.cast("bigint") * F.lit(SLICES_PER_DAY) + col(slice_).cast("bigint")


def date_of_absolute(abs_slice) -> Column:
    a = col(abs_slice)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(a / F.lit(SLICES_PER_DAY)).cast("int"))


def slice_of_absolute(abs_slice) -> Column:
    return F.pmod(col(abs_slice), F.lit(SLICES_PER_DAY)).cast("int")


def redate(ts, new_date) -> Column:
    """Move ts onto new_date keeping its time of day (microseconds kept)."""
    return add_micros(col(new_date).cast("timestamp_ntz"), micros_of_day(ts))


def floor_div(a: Column, b: int) -> Column:
    """Floor of a / b for BIGINT a and positive int b, exact."""
    return F.floor(a.cast("double") / F.lit(float(b))).cast("bigint")


def ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a.cast("double") / F.lit(float(b))).cast("bigint")


def int_range(lo: Column, hi: Column) -> Column:
    """Array lo..hi inclusive, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
