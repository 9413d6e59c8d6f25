"""How many orders are under way in a city at one time, and how long riders wait between them, to plan riders.

An order is an interval from its time to its hand-over. Counting how many
overlap needs no comparison of orders with each other: each adds one when it
starts and takes one off when it ends, and a running sum gives the load. The
sums run per city and day over at most one row per second of the day, so a
city with a third of all orders is no more work for a task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import SECONDS_PER_DAY
from tiffin.plans.behaviour import distinct_orders
from tiffin.schema import DELIVERED


def _under_way(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each delivered order once, with its seconds until the earliest hand-over."""
    o = distinct_orders(orders, "order_date", "order_time", "restaurant_id").select("order_id", "restaurant_id", "order_date", "order_time")
    handed = deliveries.where((F.col("delivery_status") == DELIVERED) & F.col("delivery_time").isNotNull()).select("order_id", "delivery_time")
    # Repeated delivery rows do not change a minimum.
    lasting = F.min(F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY)))
    return o.join(handed, "order_id").groupBy("order_id", "restaurant_id", "order_date", "order_time").agg(lasting.alias("lasting"))


def _changes() -> Column:
    """The day, second, orders placed and change in load at both ends of an order; one that passes midnight goes on at 0:00."""
    change = lambda day, second, placed, load: F.struct(
        day.alias("order_date"), second.cast("int").alias("second"), F.lit(placed).alias("placed"), F.lit(load).alias("load")
    )
    day, after = F.col("order_date"), F.col("order_time") + F.col("lasting") + 1  # the hand-over second still counts
    return F.array(
        change(day, F.col("order_time"), 1, 1),
        F.when(after < SECONDS_PER_DAY, change(day, after, 0, -1)),
        F.when(after > SECONDS_PER_DAY, change(F.date_add(day, 1), F.lit(0), 0, 1)),
        F.when(after > SECONDS_PER_DAY, change(F.date_add(day, 1), after - SECONDS_PER_DAY, 0, -1)),
    )


def city_peak_load(orders: DataFrame, restaurants: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per city and day: its delivered orders, the most under way at once and when that was first reached.

    The load is taken at each moment an order is placed, with that order and
    those of the evening before that are still on their way. Spellings of a
    city that differ in case or outer spaces are one city.
    """
    cities = restaurants.where(F.col("city").isNotNull()).select("restaurant_id", F.lower(F.trim("city")).alias("city"))
    changes = _under_way(orders, deliveries).join(cities, "restaurant_id").select("city", F.explode(_changes()).alias("at")).where("at is not null")
    seconds = changes.groupBy("city", "at.order_date", "at.second").agg(F.sum("at.placed").alias("placed"), F.sum("at.load").alias("load"))
    upto = Window.partitionBy("city", "order_date").orderBy("second")
    peak = F.max(F.struct("load", (-F.col("second")).alias("before")))
    loads = seconds.withColumn("load", F.sum("load").over(upto)).where("placed > 0")
    found = loads.groupBy("city", "order_date").agg(F.sum("placed").alias("orders"), peak.alias("peak"))
    return found.select("city", "order_date", "orders", F.col("peak.load").alias("peak_load"), (-F.col("peak.before")).alias("peak_time"))


def rider_idle_gaps(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per rider and day of hand-over, the hand-overs and the mean and longest time between two of them.

    A hand-over after midnight belongs to the next day. Hand-overs of one
    second are counted first, so a rider's day is at most one row per second
    however many deliveries a shared account has.
    """
    handed = deliveries.where((F.col("delivery_status") == DELIVERED) & F.col("rider_id").isNotNull() & F.col("delivery_time").isNotNull())
    placed = distinct_orders(orders, "order_date", "order_time").select("order_id", "order_date", "order_time")
    pairs = placed.join(handed.select("order_id", "delivery_id", "rider_id", "delivery_time"), "order_id").dropDuplicates(["order_id", "delivery_id"])
    after = F.col("order_time") + F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY))
    day = F.date_add("order_date", F.floor(after / SECONDS_PER_DAY).cast("int"))
    seconds = pairs.groupBy("rider_id", day.alias("day"), F.pmod(after, F.lit(SECONDS_PER_DAY)).alias("second")).agg(F.count("*").alias("n"))
    gap = F.col("second") - F.lag("second").over(Window.partitionBy("rider_id", "day").orderBy("second"))
    per_day = seconds.withColumn("gap", gap).groupBy("rider_id", "day")
    found = per_day.agg(F.sum("n").alias("handovers"), (F.max("second") - F.min("second")).alias("span"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest"))
    several = F.col("handovers") > 1
    return found.select(
        "rider_id",
        "day",
        "handovers",
        F.when(several, F.col("span") / (F.col("handovers") - 1) / 60).alias("mean_gap_minutes"),
        F.when(several, F.col("longest") / F.lit(60.0)).alias("longest_gap_minutes"),
    )


CITY_PEAK_LOAD_SQL = """
WITH lasting AS (
  SELECT o.order_id, lower(trim(r.city, ' ')) AS city, o.order_date, o.order_time,
         min((d.delivery_time - o.order_time + 86400) % 86400) AS seconds
  FROM (SELECT DISTINCT * FROM food_orders) o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
  JOIN deliveries d ON d.order_id = o.order_id AND d.delivery_status = 'Delivered' AND d.delivery_time IS NOT NULL
  WHERE r.city IS NOT NULL AND o.order_date IS NOT NULL AND o.order_time IS NOT NULL GROUP BY 1, 2, 3, 4
), o AS (
  SELECT *, epoch(order_date::TIMESTAMP)::BIGINT + order_time AS placed,
         epoch(order_date::TIMESTAMP)::BIGINT + order_time + seconds AS handed FROM lasting
), loads AS (
  SELECT a.order_id, a.city, a.order_date, a.order_time, count(*) AS load
  FROM o a JOIN o b ON b.city = a.city AND b.order_date BETWEEN a.order_date - 1 AND a.order_date
   AND b.placed <= a.placed AND b.handed >= a.placed GROUP BY 1, 2, 3, 4
)
SELECT city, order_date, count(*) AS orders, max(load) AS peak_load, arg_max(order_time, load * 100000 - order_time) AS peak_time
FROM loads GROUP BY city, order_date
"""

RIDER_IDLE_GAPS_SQL = """
WITH h AS (
  SELECT d.rider_id, o.order_date::TIMESTAMP + to_seconds(o.order_time + (d.delivery_time - o.order_time + 86400) % 86400) AS handed
  FROM (SELECT DISTINCT * FROM deliveries) d JOIN (SELECT DISTINCT * FROM food_orders) o ON o.order_id = d.order_id
  WHERE d.delivery_status = 'Delivered' AND d.rider_id IS NOT NULL AND d.delivery_time IS NOT NULL AND o.order_time IS NOT NULL AND o.order_date IS NOT NULL
), g AS (SELECT rider_id, handed::DATE AS day, epoch(handed - lag(handed) OVER (PARTITION BY rider_id, handed::DATE ORDER BY handed)) / 60 AS gap FROM h)
SELECT rider_id, day, count(*) AS handovers, avg(gap)::DOUBLE AS mean_gap_minutes, max(gap)::DOUBLE AS longest_gap_minutes FROM g GROUP BY 1, 2
"""
