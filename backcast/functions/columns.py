"""Null, NaN and infinity handling and time arithmetic as Column expressions.

Spark's ``avg`` propagates NaN and ANSI mode raises on ``x / 0``, while the
accuracy metrics need NaN treated as missing and ``x / 0`` as +infinity, so
every operator builds on these helpers rather than on raw arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; everything else is unchanged."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; false otherwise."""
    c = col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with x/0 = +inf for x > 0, -inf for x < 0 and null for 0/0."""
    num, den = col(num), col(den)
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF)))
            .otherwise(num / den))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_since_epoch(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col(ts))


def from_epoch_micros(micros: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(micros).cast("long"), _epoch())


def add_micros(ts: str | Column, micros: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(micros).cast("long"), col(ts))


def diff_micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def floor_to(ts: str | Column, unit_micros: int) -> Column:
    """Truncate a timestamp without zone to a multiple of ``unit_micros`` since epoch."""
    m = micros_since_epoch(ts)
    return from_epoch_micros(F.floor(m / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))


def hour_start(ts: str | Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def clean_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text, the comparison form of free-text catalog fields."""
    return F.lower(F.trim(col(c)))
