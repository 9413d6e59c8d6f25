"""Time-of-day expressions.

Order and hand-over times are whole seconds since midnight. A delivery row has
no date, so a duration is only known modulo one day: a hand-over after
midnight shows a smaller clock value than its order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A clock reading HH:MM:SS with hours 00-23 and minutes, seconds 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def hour_of_day(t: Column) -> Column:
    """Hour 0-23 of a seconds-since-midnight value, truncated."""
    return F.call_function("div", t.cast("int"), F.lit(3600)).cast("int")


def slot_start(t: Column, hours: int = 2) -> Column:
    """Start hour of the fixed-width slot that holds ``t``."""
    return (F.call_function("div", hour_of_day(t), F.lit(hours)) * F.lit(hours)).cast("int")


def slot_end(t: Column, hours: int = 2) -> Column:
    """End hour of the slot; the last slot of the day ends at 24."""
    return (slot_start(t, hours) + F.lit(hours)).cast("int")


def slot_label(t: Column, hours: int = 2) -> Column:
    """'HH:00 - HH:00' label of the slot, the end wrapping to 00; null for null."""
    start = slot_start(t, hours)
    return F.when(
        t.isNotNull(),
        F.format_string("%02d:00 - %02d:00", start, F.pmod(start + F.lit(hours), F.lit(24))),
    )


def time_difference(start: Column, end: Column) -> Column:
    """Signed seconds from ``start`` to ``end``; negative across midnight."""
    return (end - start).cast("int")


def wrapped_minutes(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end``, adding a day when ``end`` is earlier."""
    return F.pmod(end - start, F.lit(SECONDS_PER_DAY)) / F.lit(60.0)


def parse_clock(text: Column) -> Column:
    """Seconds since midnight of an exact 'HH:MM:SS' string; null if malformed."""
    ok = text.rlike(CLOCK_PATTERN)
    secs = (
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int")
    )
    return F.when(ok, secs)
