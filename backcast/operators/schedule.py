"""Date-based window schedules: cutoffs that move by hours, days, weeks or calendar periods.

A step is a number and a unit, such as ``4h``, ``2W`` or ``1ME``. Weeks end on
Sundays. Steps of weeks, months, quarters and years lead to the next such day
after the start, and on from there: the first ``1ME`` after 15 June is 30 June,
the second 31 July. The time of day stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backcast.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, add_micros, diff_micros

FIXED_UNITS = {"min": MICROS_PER_HOUR // 60, "h": MICROS_PER_HOUR, "D": MICROS_PER_DAY}
#: Months of a calendar unit: months, quarters and years, each by their first day (S) or their last (E).
CALENDAR_UNITS = {"MS": 1, "ME": 1, "QS": 3, "QE": 3, "YS": 12, "YE": 12}
STEP_PATTERN = rf"^([0-9]*)({'|'.join([*FIXED_UNITS, *CALENDAR_UNITS, 'W'])})$"


def is_calendar_step(step: Column) -> Column:
    """Whether a text is a number, 1 if absent, and a known unit."""
    return F.coalesce(step.rlike(STEP_PATTERN), F.lit(False))


def shifted(start: Column, step: Column, times: Column) -> Column:
    """``start`` moved on by a calendar step, the given number of times; 0 times is ``start`` itself."""
    number, unit = (F.regexp_extract(step, STEP_PATTERN, i) for i in (1, 2))
    n, day = times * F.when(number == "", 1).otherwise(number.try_cast("long")), start.cast("date")
    length = F.when(unit.startswith("M"), 1).when(unit.startswith("Q"), 3).otherwise(12)
    first = F.add_months(day, -((F.month(day) - 1) % length))
    first = F.trunc(first, "month")
    last_day = lambda first: F.last_day(F.add_months(first, length - 1))
    ends = unit.endswith("E")
    # Before the end of its period, a date's first step leads to that end.
    moved = F.add_months(first, ((n - F.when(ends & (day < last_day(first)), 1).otherwise(0)) * length).cast("int"))
    date = F.when(unit == "W", F.date_add(F.next_day(day, "Sunday"), ((n - 1) * 7).cast("int"))).when(ends, last_day(moved)).otherwise(moved)
    by_calendar = add_micros(date.cast("timestamp_ntz"), diff_micros(day.cast("timestamp_ntz"), start))
    fixed = F.coalesce(*[F.when(unit == name, F.lit(micros)) for name, micros in FIXED_UNITS.items()])
    return F.when(times == 0, start).when(fixed.isNotNull(), add_micros(start, n * fixed)).otherwise(by_calendar)
