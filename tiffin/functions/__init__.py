"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from tiffin.functions.calendar import (
    month_label,
    month_start,
    season,
    trailing_year,
    weekday_label,
    weekday_number,
    year_range,
)
from tiffin.functions.money import int_div, money, money_sum, percent_2dp, to_double
from tiffin.functions.timeofday import (
    SECONDS_PER_DAY,
    hour_of_day,
    parse_clock,
    slot_end,
    slot_label,
    slot_start,
    time_difference,
    wrapped_minutes,
)

__all__ = [
    "SECONDS_PER_DAY",
    "hour_of_day",
    "int_div",
    "money",
    "money_sum",
    "month_label",
    "month_start",
    "parse_clock",
    "percent_2dp",
    "season",
    "slot_end",
    "slot_label",
    "slot_start",
    "time_difference",
    "to_double",
    "trailing_year",
    "weekday_label",
    "weekday_number",
    "wrapped_minutes",
    "year_range",
]
