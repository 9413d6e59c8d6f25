"""Demand and sales reports: time slots, monthly trend, seasons, city revenue.

Each is a grouped count or sum over orders. The group keys are small (twelve
slots, months, cities, dish-season pairs), so Spark's partial aggregation
reduces every task's output to a handful of rows before the shuffle, and the
windows that follow run over those few aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import hour_of_day, money_sum, season, slot_end, slot_label, slot_start, to_double, year_range
from tiffin.operators.topk import rows_at_extreme


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders ``n`` per hour of the day, ``order_time`` being the full hour.

    Both slot reports take it as ``hourly`` when it is already at hand.
    """
    full_hour = (hour_of_day(F.col("order_time")) * 3600).alias("order_time")
    return orders.groupBy(full_hour).agg(F.count(F.lit(1)).alias("n"))


def _order_count(hourly: DataFrame | None) -> Column:
    return F.count(F.lit(1)) if hourly is None else F.sum("n")


def time_slots_labelled(orders: DataFrame, hourly: DataFrame | None = None) -> DataFrame:
    """Orders per two-hour slot of the day, labelled '00:00 - 02:00' to '22:00 - 00:00'.

    A null time is its own (null) slot. Every stored row counts. Busiest first.
    """
    return (
        (hourly or orders)
        .groupBy(slot_label(F.col("order_time")).alias("time_slot"))
        .agg(_order_count(hourly).alias("order_count"))
        .orderBy(F.col("order_count").desc())
    )


def time_slots_numeric(orders: DataFrame, hours: int = 2, hourly: DataFrame | None = None) -> DataFrame:
    """Orders per fixed-width slot with numeric start and end hours; the last ends at 24."""
    t = F.col("order_time")
    return (
        (hourly or orders)
        .groupBy(slot_start(t, hours).alias("start_time"), slot_end(t, hours).alias("end_time"))
        .agg(_order_count(hourly).alias("total_orders"))
        .orderBy(F.col("total_orders").desc())
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per restaurant id and month.

    The monthly trend and both city rankings take it as ``monthly`` when it is already at hand.
    """
    d = F.col("order_date")
    by_month = orders.groupBy("restaurant_id", F.year(d).alias("year"), F.month(d).alias("month"))
    return by_month.agg(money_sum("total_amount").alias("revenue"))


def monthly_sales_trend(orders: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Monthly sales beside the previous month that has orders.

    Null dates form one group after every month. The window spans the
    aggregated months only, one row per calendar month.
    """
    if monthly is None:
        d = F.col("order_date")
        sales = orders.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(money_sum("total_amount").alias("s"))
    else:
        sales = monthly.groupBy("year", "month").agg(F.sum("revenue").alias("s"))
    w = Window.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    return sales.select(
        "year",
        "month",
        to_double(F.col("s")).alias("total_sale"),
        to_double(F.lag("s").over(w)).alias("prev_month_sale"),
    )


def season_counts(orders: DataFrame) -> DataFrame:
    """Orders per dish and season; both season reports take it as ``seasons`` when it is already at hand."""
    return orders.groupBy("order_item", season(F.col("order_date")).alias("seasons")).agg(F.count(F.lit(1)).alias("total_orders"))


def seasonal_item_demand(orders: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Orders per dish and season; null dates count as Winter."""
    counts = seasons or season_counts(orders)
    return counts.orderBy(F.col("order_item").asc_nulls_last(), F.col("total_orders").desc())


def item_peak_season(orders: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Each dish's busiest season, ties kept; raw counts, so Winter's seven months weigh more."""
    return rows_at_extreme(seasonal_item_demand(orders, seasons), ["order_item"], "total_orders", largest=True)


def _city_revenue(orders: DataFrame, restaurants: DataFrame, per: DataFrame | None = None) -> DataFrame:
    per = per or orders.groupBy("restaurant_id").agg(money_sum("total_amount").alias("revenue"))
    by_city = (
        per.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
        .groupBy("city")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # One row per city, so one task can rank them all.
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first()))
    return by_city.select("city", to_double(F.col("revenue")).alias("total_revenue"), rank.alias("city_rank"))


def city_revenue_rank(orders: DataFrame, restaurants: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Cities ranked by all-time revenue, null revenue first, ties sharing a rank."""
    return _city_revenue(orders, restaurants, monthly)


def city_revenue_rank_for_year(
    orders: DataFrame, restaurants: DataFrame, year: int = 2023, monthly: DataFrame | None = None
) -> DataFrame:
    """``city_revenue_rank`` over the orders dated in one calendar year."""
    per = None if monthly is None else monthly.where(F.col("year") == year)
    return _city_revenue(orders.where(year_range(F.col("order_date"), year)), restaurants, per)


TIME_SLOTS_LABELLED_SQL = """
SELECT CASE WHEN order_time IS NULL THEN NULL ELSE
         lpad(CAST(2 * ((order_time // 3600) // 2) AS VARCHAR), 2, '0') || ':00 - ' ||
         lpad(CAST((2 * ((order_time // 3600) // 2) + 2) % 24 AS VARCHAR), 2, '0') || ':00' END AS time_slot,
       count(*) AS order_count
FROM food_orders GROUP BY 1
"""

TIME_SLOTS_NUMERIC_SQL = """
SELECT (2 * ((order_time // 3600) // 2))::INTEGER AS start_time,
       (2 * ((order_time // 3600) // 2) + 2)::INTEGER AS end_time,
       count(*) AS total_orders
FROM food_orders GROUP BY 1, 2
"""

MONTHLY_SALES_TREND_SQL = """
WITH m AS (
  SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
         sum(total_amount::DECIMAL(18,2)) AS s
  FROM food_orders GROUP BY 1, 2
)
SELECT year, month, s::DOUBLE AS total_sale,
       (lag(s) OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST))::DOUBLE AS prev_month_sale
FROM m
"""

SEASONAL_ITEM_DEMAND_SQL = """
SELECT order_item,
       CASE WHEN month(order_date) BETWEEN 4 AND 6 THEN 'Spring'
            WHEN month(order_date) BETWEEN 7 AND 8 THEN 'Summer'
            ELSE 'Winter' END AS seasons,
       count(*) AS total_orders
FROM food_orders GROUP BY 1, 2
"""

ITEM_PEAK_SEASON_SQL = f"""
SELECT order_item, seasons, total_orders FROM (
  SELECT *, rank() OVER (PARTITION BY order_item ORDER BY total_orders DESC) AS rk
  FROM ({SEASONAL_ITEM_DEMAND_SQL}) s
) t WHERE rk = 1
"""

CITY_REVENUE_RANK_SQL = """
SELECT city, sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY sum(o.total_amount::DECIMAL(18,2)) DESC NULLS FIRST)::INTEGER AS city_rank
FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
GROUP BY city
"""

CITY_REVENUE_RANK_FOR_YEAR_SQL = """
SELECT city, sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY sum(o.total_amount::DECIMAL(18,2)) DESC NULLS FIRST)::INTEGER AS city_rank
FROM food_orders o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
WHERE year(o.order_date) = 2023
GROUP BY city
"""
