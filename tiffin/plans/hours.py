"""Opening hours as people write them, and orders placed outside them.

Hours are free text: '11:00-23:00', '11am to 11pm', '24 hours', or a list by
day such as 'Mon-Sat 18:00-02:00; Sun 12:00-15:00'. Each text is read once per
restaurant, into stretches of the week in seconds since Monday 0:00; an order
then only compares its own second of the week with its restaurant's stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import SECONDS_PER_DAY, weekday_number
from tiffin.plans.behaviour import distinct_orders

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
_DAY = "(mon|tue|wed|thu|fri|sat|sun)"
_TIME = "(?:([01][0-9]|2[0-3]):([0-5][0-9])|(1[0-2]|[1-9]) *(am|pm))"
# An optional day or range of days, then two times.
PART_PATTERN = f"^ *(?:{_DAY} *(?:- *{_DAY})? *)?{_TIME} *(?:-|to) *{_TIME} *$"


def _seconds(part: Column, group: int) -> Column:
    """Seconds since midnight of the time whose pattern groups begin at ``group``."""
    found = lambda i: F.regexp_extract(part, PART_PATTERN, group + i)
    clock = found(0).try_cast("int") * 3600 + found(1).try_cast("int") * 60
    return F.coalesce(clock, (found(2).try_cast("int") % 12 + F.when(found(3) == "pm", 12).otherwise(0)) * 3600)


def _day(name: Column) -> Column:
    """Monday is 0; null for an empty name."""
    return F.when(name != "", F.floor(F.instr(F.lit("montuewedthufrisatsun"), name) / 3).cast("int"))


def _stretches(part: Column) -> Column:
    """Where in the week the restaurant is open by one part of its text."""
    first, last = (_day(F.regexp_extract(part, PART_PATTERN, i)) for i in (1, 2))
    last = F.coalesce(last, first, F.lit(6))
    first = F.coalesce(first, F.lit(0))
    opens, closes = _seconds(part, 3), _seconds(part, 7)
    lasting = F.pmod(closes - opens - 1, F.lit(SECONDS_PER_DAY)) + 1  # equal times are a whole day
    days = F.sequence(first, last + F.when(last < first, 7).otherwise(0))
    return F.transform(days, lambda day: F.struct((day % 7 * SECONDS_PER_DAY + opens).alias("opens"), lasting.alias("lasting")))


def weekly_hours(restaurants: DataFrame) -> DataFrame:
    """Each restaurant whose hours can be read: ``restaurant_id``, ``opening_hours`` and its ``open`` stretches of the week."""
    text = F.lower(F.trim("opening_hours"))
    parts = F.split(text, ";")
    always = F.array(F.struct(F.lit(0).alias("opens"), F.lit(SECONDS_PER_WEEK).alias("lasting")))
    never = F.slice(always, 1, 0)
    read = F.when(F.forall(parts, lambda part: part.rlike(PART_PATTERN)), F.flatten(F.transform(parts, _stretches)))
    hours = F.when(text == "24 hours", always).when(text.startswith("closed"), never).otherwise(read)
    return restaurants.select("restaurant_id", "opening_hours", hours.alias("open")).where(F.col("open").isNotNull())


def orders_outside_opening_hours_all_forms(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders placed while their restaurant was closed.

    A stretch includes its first second and not its last, and may pass
    midnight and the end of the week. Restaurants without hours, or with text
    in no known form, are left out, as are orders without date or time.
    """
    o = distinct_orders(orders, "order_date", "order_time", "restaurant_id")
    second = (weekday_number(F.col("order_date")) - 1) * SECONDS_PER_DAY + F.col("order_time")
    placed = o.select("order_id", "restaurant_id", "order_date", "order_time", second.alias("second"))
    is_open = F.exists("open", lambda s: F.pmod(F.col("second") - s["opens"], F.lit(SECONDS_PER_WEEK)) < s["lasting"])
    closed = placed.join(weekly_hours(restaurants), "restaurant_id").where(~is_open)
    return closed.select("order_id", "restaurant_id", "order_date", "order_time", "opening_hours")
