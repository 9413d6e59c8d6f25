"""The business report suite: every report run with one set of parameters,
each result stored as a table named after the report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lineage import materialize
from tiffin.plans import customers as cu
from tiffin.plans import restaurants as re_
from tiffin.plans import riders as ri
from tiffin.plans import sales as sa
from tiffin.plans.params import busiest_customer_name
from tiffin.sources.catalog import TableStore
from tiffin.sources.tables import Tables


def suite_reports(t: Tables, as_of: dt.date | str, name: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The 31 reports as thunks, with ``as_of`` and every other parameter at its default.

    ``name`` (the customer of the dish reports) defaults to the customer name
    with the most orders in the year before ``as_of``.

    What several reports start from is computed once and written before the
    thunks run: the joins of orders and deliveries, and the totals per
    customer, restaurant, dish, rider and hour.
    """
    o, c, r, d = t.orders, t.customers, t.restaurants, t.deliveries
    who = name if name is not None else busiest_customer_name(o, c, as_of)
    totals, named = cu.customer_totals(o, c)
    dishes = materialize(cu.dish_counts(o, c, who, as_of), "dish-counts")
    # Gained and churned customers depend on the years with orders only, not on the single orders.
    years = materialize(o.select("customer_id", F.trunc("order_date", "year").alias("order_date")).distinct(), "customer-years")
    hourly = materialize(sa.orders_by_hour(o), "orders-by-hour")
    seasons = materialize(sa.season_counts(o), "season-counts")
    monthly = materialize(sa.monthly_revenue(o), "monthly-revenue")
    revenue = materialize(re_.revenue_by_name(o, r, as_of), "revenue-by-name")
    counted = materialize(re_.orders_with_deliveries(o, d), "orders-with-deliveries")
    missing = materialize(counted.where("k is null").select("order_id", "restaurant_id"), "undelivered-orders")
    months = materialize(re_.delivered_pairs_by_month(o, d, counted), "delivered-months")
    attempts = materialize(ri.delivery_attempts(o, d), "delivery-attempts")
    pairs = ri.delivered_pairs(o, d, attempts)
    means = materialize(ri.rider_average_delivery_time(o, d, pairs), "rider-means")
    return {
        "customer_dishes": lambda: cu.customer_dishes(o, c, who, as_of, dishes=dishes),
        "time_slots_labelled": lambda: sa.time_slots_labelled(o, hourly=hourly),
        "time_slots_numeric": lambda: sa.time_slots_numeric(o, hourly=hourly),
        "average_order_value": lambda: cu.average_order_value(o, c, named=named),
        "high_value_customers": lambda: cu.high_value_customers(o, c, named=named),
        "undelivered_orders": lambda: re_.undelivered_orders(o, r, d, missing=missing),
        "undelivered_orders_not_in": lambda: re_.undelivered_orders_not_in(o, r, d, missing=missing),
        "top_restaurant_per_city": lambda: re_.top_restaurant_per_city(o, r, as_of, revenue=revenue),
        "top_dish_per_city": lambda: re_.top_dish_per_city(o, r),
        "customers_gained": lambda: cu.customers_gained(years),
        "cancellation_rate_yoy": lambda: re_.cancellation_rate_yoy(o, d, counted=counted),
        "delivery_durations": lambda: ri.delivery_durations(o, d, pairs=pairs),
        "restaurant_growth": lambda: re_.restaurant_growth(o, d, months=months),
        "customer_segments": lambda: cu.customer_segments(o, totals=totals),
        "rider_earnings": lambda: ri.rider_earnings(o, d, attempts=attempts),
        "rider_ratings": lambda: ri.rider_ratings(o, d, pairs=pairs),
        "restaurant_peak_day": lambda: re_.restaurant_peak_day(o, r),
        "customer_lifetime_value": lambda: cu.customer_lifetime_value(o, c, named=named),
        "monthly_sales_trend": lambda: sa.monthly_sales_trend(o, monthly=monthly),
        "rider_efficiency": lambda: ri.rider_efficiency(o, d, means=means),
        "seasonal_item_demand": lambda: sa.seasonal_item_demand(o, seasons=seasons),
        "city_revenue_rank": lambda: sa.city_revenue_rank(o, r, monthly=monthly),
        "customer_top_dishes": lambda: cu.customer_top_dishes(o, c, who, as_of, dishes=dishes),
        "high_value_customers_by_id": lambda: cu.high_value_customers_by_id(o, c, named=named),
        "restaurant_revenue_ranking": lambda: re_.restaurant_revenue_ranking(o, r, as_of, revenue=revenue),
        "customers_churned": lambda: cu.customers_churned(years),
        "rider_average_delivery_time": lambda: means,
        "restaurant_growth_chronological": lambda: re_.restaurant_growth_chronological(o, d, months=months),
        "fastest_slowest_riders": lambda: ri.fastest_slowest_riders(o, d, means=means),
        "item_peak_season": lambda: sa.item_peak_season(o, seasons=seasons),
        "city_revenue_rank_for_year": lambda: sa.city_revenue_rank_for_year(o, r, monthly=monthly),
    }


def report_suite(
    t: Tables, store: TableStore, as_of: dt.date | str, name: str | None = None, parallel: int = 4
) -> DataFrame:
    """Run every report, store each as a table named after it, return ``report_name, row_count``.

    Each stored table replaces the earlier output of the same name. Counts
    are read from the stored tables. Reports are independent, so up to
    ``parallel`` of them are submitted at once; Spark runs their jobs side by
    side and keeps the executors busy while any one report finishes.
    """
    reports = suite_reports(t, as_of, name)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        stored = dict(zip(reports, pool.map(lambda item: store.write(item[0], item[1]()), reports.items())))
    # Each report begins at zero, so that one without rows is counted too.
    rows = store.spark.range(1).select(F.explode(F.lit(list(reports))).alias("report_name"), F.lit(0).alias("n"))
    for report, table in stored.items():
        rows = rows.unionByName(table.select(F.lit(report).alias("report_name"), F.lit(1).alias("n")))
    return rows.groupBy("report_name").agg(F.sum("n").alias("row_count"))


def _suite_sql() -> str:
    """Row count of each report's SQL statement, one row per report."""
    statements = {
        "customer_dishes": cu.CUSTOMER_DISHES_SQL,
        "time_slots_labelled": sa.TIME_SLOTS_LABELLED_SQL,
        "time_slots_numeric": sa.TIME_SLOTS_NUMERIC_SQL,
        "average_order_value": cu.AVERAGE_ORDER_VALUE_SQL,
        "high_value_customers": cu.HIGH_VALUE_CUSTOMERS_SQL,
        "undelivered_orders": re_.UNDELIVERED_ORDERS_SQL,
        "undelivered_orders_not_in": re_.UNDELIVERED_ORDERS_NOT_IN_SQL,
        "top_restaurant_per_city": re_.TOP_RESTAURANT_PER_CITY_SQL,
        "top_dish_per_city": re_.TOP_DISH_PER_CITY_SQL,
        "customers_gained": cu.CUSTOMERS_GAINED_SQL,
        "cancellation_rate_yoy": re_.CANCELLATION_RATE_YOY_SQL,
        "delivery_durations": ri.DELIVERY_DURATIONS_SQL,
        "restaurant_growth": re_.RESTAURANT_GROWTH_SQL,
        "customer_segments": cu.CUSTOMER_SEGMENTS_SQL,
        "rider_earnings": ri.RIDER_EARNINGS_SQL,
        "rider_ratings": ri.RIDER_RATINGS_SQL,
        "restaurant_peak_day": re_.RESTAURANT_PEAK_DAY_SQL,
        "customer_lifetime_value": cu.CUSTOMER_LIFETIME_VALUE_SQL,
        "monthly_sales_trend": sa.MONTHLY_SALES_TREND_SQL,
        "rider_efficiency": ri.RIDER_EFFICIENCY_SQL,
        "seasonal_item_demand": sa.SEASONAL_ITEM_DEMAND_SQL,
        "city_revenue_rank": sa.CITY_REVENUE_RANK_SQL,
        "customer_top_dishes": cu.CUSTOMER_TOP_DISHES_SQL,
        "high_value_customers_by_id": cu.HIGH_VALUE_CUSTOMERS_BY_ID_SQL,
        "restaurant_revenue_ranking": re_.RESTAURANT_REVENUE_RANKING_SQL,
        "customers_churned": cu.CUSTOMERS_CHURNED_SQL,
        "rider_average_delivery_time": ri.RIDER_AVERAGE_DELIVERY_TIME_SQL,
        "restaurant_growth_chronological": re_.RESTAURANT_GROWTH_CHRONOLOGICAL_SQL,
        "fastest_slowest_riders": ri.FASTEST_SLOWEST_RIDERS_SQL,
        "item_peak_season": sa.ITEM_PEAK_SEASON_SQL,
        "city_revenue_rank_for_year": sa.CITY_REVENUE_RANK_FOR_YEAR_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql}) AS r" for name, sql in statements.items()
    )


# The suite's answer in SQL: with ``as_of`` the latest order date and the
# busiest customer's name, as the suite job runs it.
REPORT_SUITE_SQL = _suite_sql()
