"""How a city's orders and revenue change: between two years, and from one day to the next.

Both reports shrink the orders to counts or sums per restaurant before they
join the restaurants, so a city or an outlet with a third of all orders is
spread over many tasks until only its totals are left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import money_sum, to_double, year_range
from tiffin.plans.behaviour import distinct_orders

WEEKS_BEFORE = 8


def _cities(restaurants: DataFrame) -> DataFrame:
    """Each restaurant's city; spellings that differ in case or outer spaces are one city."""
    return restaurants.select("restaurant_id", F.lower(F.trim("city")).alias("city"))


def city_revenue_change(orders: DataFrame, restaurants: DataFrame, current: int = 2024, previous: int = 2023) -> DataFrame:
    """Per city, the revenue of both years and what customers gained, lost and kept add to the difference.

    ``gained`` is the revenue of customers who did not order there in the
    previous year, ``lost`` minus that of those who no longer do. ``grown``
    and ``shrunk`` sum the rises and falls of the others. Orders without a
    customer count as one customer, restaurants without a city as one city.
    """
    in_year = {"now": year_range(F.col("order_date"), current), "then": year_range(F.col("order_date"), previous)}
    kept = distinct_orders(orders.where(in_year["now"] | in_year["then"]))
    sums = [F.coalesce(money_sum(F.when(chosen, F.col("total_amount"))), F.lit(0)).alias(name) for name, chosen in in_year.items()]
    counts = [F.count_if(chosen).alias(f"{name}_orders") for name, chosen in in_year.items()]
    per_restaurant = kept.groupBy("restaurant_id", "customer_id").agg(*sums, *counts)
    totals = [F.sum(c).alias(c) for c in ("now", "then", "now_orders", "then_orders")]
    customers = per_restaurant.join(_cities(restaurants), "restaurant_id").groupBy("city", "customer_id").agg(*totals)
    now, then = F.col("now"), F.col("then")
    new, gone = F.col("then_orders") == 0, F.col("now_orders") == 0
    total = lambda amount, chosen: to_double(F.sum(F.when(chosen, amount).otherwise(0)))
    return customers.groupBy("city").agg(
        to_double(F.sum("then")).alias("previous_revenue"),
        total(now, new).alias("gained"),
        total(-then, gone).alias("lost"),
        total(now - then, ~new & ~gone & (now > then)).alias("grown"),
        total(now - then, ~new & ~gone & (now < then)).alias("shrunk"),
        to_double(F.sum("now")).alias("current_revenue"),
    )


def _middle(counts: Column) -> Column:
    """Median of the weeks before, those without orders counting 0."""
    every = F.sort_array(F.concat(counts, F.array_repeat(F.lit(0).cast("long"), F.lit(WEEKS_BEFORE) - F.size(counts))))
    return (every[WEEKS_BEFORE // 2 - 1] + every[WEEKS_BEFORE // 2]) / 2


def city_demand_alerts(orders: DataFrame, restaurants: DataFrame, latest: dt.date, limit: float = 4.0) -> DataFrame:
    """Days on which a city had orders or usually has, with an alert where the two differ too much.

    ``usual`` is the median count of the same weekday in the eight weeks
    before. Counts scatter by about the square root of their size, so an
    alert needs a difference of more than ``limit`` such roots. Days run from
    eight weeks after the city's first order to ``latest``.
    """
    placed = distinct_orders(orders, "order_date", "restaurant_id").groupBy("restaurant_id", "order_date").agg(F.count("*").alias("n"))
    days = placed.join(_cities(restaurants).where("city is not null"), "restaurant_id").groupBy("city", "order_date").agg(F.sum("n").alias("n"))
    days = days.withColumn("first", F.min("order_date").over(Window.partitionBy("city")))
    # Each day's count is told to the days that compare with it, so no day looks back.
    told = days.select("city", "first", "n", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE)), lambda w: F.date_add("order_date", 7 * w))).alias("weeks", "day"))
    told = told.where((F.col("day") >= F.date_add("first", 7 * WEEKS_BEFORE)) & (F.col("day") <= F.lit(latest)))
    found = told.groupBy("city", F.col("day").alias("order_date")).agg(
        F.coalesce(F.sum(F.when(F.col("weeks") == 0, F.col("n"))), F.lit(0)).alias("orders"),
        _middle(F.collect_list(F.when(F.col("weeks") > 0, F.col("n")))).alias("usual"),
    )
    apart = F.col("orders") - F.col("usual")
    far = apart * apart > F.lit(float(limit) ** 2) * F.greatest("usual", F.lit(1.0))
    alert = F.when(far, F.when(apart > 0, "high").otherwise("low"))
    return found.where("orders > 0 or usual > 0").select("city", "order_date", "orders", "usual", alert.alias("alert"))


CITY_REVENUE_CHANGE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE year(order_date) IN (2023, 2024)),
c AS (
  SELECT lower(trim(r.city, ' ')) AS city, o.customer_id, bool_or(year(order_date) = 2023) AS was, bool_or(year(order_date) = 2024) AS is_now,
         coalesce(sum(total_amount::DECIMAL(28,2)) FILTER (year(order_date) = 2023), 0) AS a,
         coalesce(sum(total_amount::DECIMAL(28,2)) FILTER (year(order_date) = 2024), 0) AS b
  FROM o JOIN restaurants r ON r.restaurant_id = o.restaurant_id GROUP BY 1, 2
)
SELECT city, sum(a)::DOUBLE AS previous_revenue, coalesce(sum(b) FILTER (NOT was), 0)::DOUBLE AS gained,
       coalesce(-sum(a) FILTER (NOT is_now), 0)::DOUBLE AS lost,
       coalesce(sum(b - a) FILTER (was AND is_now AND b > a), 0)::DOUBLE AS grown,
       coalesce(sum(b - a) FILTER (was AND is_now AND b < a), 0)::DOUBLE AS shrunk, sum(b)::DOUBLE AS current_revenue
FROM c GROUP BY city
"""

CITY_DEMAND_ALERTS_SQL = """
WITH o AS (
  SELECT lower(trim(r.city, ' ')) AS city, o.order_date AS day FROM (SELECT DISTINCT * FROM food_orders) o
  JOIN restaurants r ON r.restaurant_id = o.restaurant_id WHERE r.city IS NOT NULL AND o.order_date IS NOT NULL
), n AS (SELECT city, day, count(*) AS n FROM o GROUP BY 1, 2),
days AS (
  SELECT city, unnest(generate_series(min(day) + INTERVAL 56 DAY, (SELECT max(order_date) FROM food_orders)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM n GROUP BY city
), past AS (
  SELECT d.city, d.day, median(coalesce(n.n, 0)) AS usual FROM days d CROSS JOIN range(1, 9) w(k)
  LEFT JOIN n ON n.city = d.city AND n.day = d.day - (7 * w.k)::INTEGER GROUP BY 1, 2
)
SELECT p.city, p.day AS order_date, coalesce(n.n, 0) AS orders, p.usual::DOUBLE AS usual,
       CASE WHEN abs(coalesce(n.n, 0) - usual) > 4 * sqrt(greatest(usual, 1)) THEN CASE WHEN coalesce(n.n, 0) > usual THEN 'high' ELSE 'low' END END AS alert
FROM past p LEFT JOIN n ON n.city = p.city AND n.day = p.day WHERE coalesce(n.n, 0) > 0 OR usual > 0
"""
