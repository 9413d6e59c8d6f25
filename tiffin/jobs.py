"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the stored tables under ``base``, picks its parameters (the
report defaults, or values derived from the data such as the latest order
date) and returns the report's DataFrame without collecting it.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
import uuid
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import quality
from tiffin.plans import affinity as af
from tiffin.plans import audits as au
from tiffin.plans import behaviour as be
from tiffin.plans import capacity as ca
from tiffin.plans import cities as ci
from tiffin.plans import customers as cu
from tiffin.plans import estimates as es
from tiffin.plans import facts as fa
from tiffin.plans import hours as ho
from tiffin.plans import models as md
from tiffin.plans import operations as op
from tiffin.plans import restaurants as re_
from tiffin.plans import riders as ri
from tiffin.plans import sales as sa
from tiffin.plans import segments as sg
from tiffin.plans import spend as sp
from tiffin.plans import suite as su
from tiffin.plans.params import busiest_customer_name, latest_order_date
from tiffin.schema import TYPED_TABLES
from tiffin.sources import feed, history, revenue, sharing, validated
from tiffin.sources.catalog import TableStore, default_root, import_tables, reset_tables
from tiffin.sources.tables import Tables, scan_table


def _as_of(t: Tables):
    return latest_order_date(t.orders)


# Customers


def customer_dishes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    as_of = _as_of(t)
    return cu.customer_dishes(t.orders, t.customers, busiest_customer_name(t.orders, t.customers, as_of), as_of)


def customer_top_dishes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    as_of = _as_of(t)
    return cu.customer_top_dishes(t.orders, t.customers, busiest_customer_name(t.orders, t.customers, as_of), as_of)


def average_order_value_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.average_order_value(t.orders, t.customers)


def high_value_customers_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.high_value_customers(t.orders, t.customers)


def high_value_customers_by_id_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.high_value_customers_by_id(t.orders, t.customers)


def customer_lifetime_value_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cu.customer_lifetime_value(t.orders, t.customers)


def customers_gained_job(spark: SparkSession, base: str) -> DataFrame:
    return cu.customers_gained(Tables(spark, base).orders)


def customers_churned_job(spark: SparkSession, base: str) -> DataFrame:
    return cu.customers_churned(Tables(spark, base).orders)


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return cu.customer_segments(Tables(spark, base).orders)


# Restaurants


def undelivered_orders_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.undelivered_orders(t.orders, t.restaurants, t.deliveries)


def undelivered_orders_not_in_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.undelivered_orders_not_in(t.orders, t.restaurants, t.deliveries)


def top_restaurant_per_city_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.top_restaurant_per_city(t.orders, t.restaurants, _as_of(t))


def restaurant_revenue_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.restaurant_revenue_ranking(t.orders, t.restaurants, _as_of(t))


def top_dish_per_city_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.top_dish_per_city(t.orders, t.restaurants)


def cancellation_rate_yoy_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.cancellation_rate_yoy(t.orders, t.deliveries)


def restaurant_growth_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.restaurant_growth(t.orders, t.deliveries)


def restaurant_growth_chronological_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.restaurant_growth_chronological(t.orders, t.deliveries)


def restaurant_peak_day_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return re_.restaurant_peak_day(t.orders, t.restaurants)


# Riders


def delivery_durations_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.delivery_durations(t.orders, t.deliveries)


def rider_average_delivery_time_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.rider_average_delivery_time(t.orders, t.deliveries)


def rider_efficiency_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.rider_efficiency(t.orders, t.deliveries)


def fastest_slowest_riders_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.fastest_slowest_riders(t.orders, t.deliveries)


def rider_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.rider_ratings(t.orders, t.deliveries)


def rider_earnings_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ri.rider_earnings(t.orders, t.deliveries)


# Sales and demand


def time_slots_labelled_job(spark: SparkSession, base: str) -> DataFrame:
    return sa.time_slots_labelled(Tables(spark, base).orders)


def time_slots_numeric_job(spark: SparkSession, base: str) -> DataFrame:
    return sa.time_slots_numeric(Tables(spark, base).orders)


def monthly_sales_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return sa.monthly_sales_trend(Tables(spark, base).orders)


def seasonal_item_demand_job(spark: SparkSession, base: str) -> DataFrame:
    return sa.seasonal_item_demand(Tables(spark, base).orders)


def item_peak_season_job(spark: SparkSession, base: str) -> DataFrame:
    return sa.item_peak_season(Tables(spark, base).orders)


def city_revenue_rank_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sa.city_revenue_rank(t.orders, t.restaurants)


def city_revenue_rank_for_year_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sa.city_revenue_rank_for_year(t.orders, t.restaurants)


# Loading, audits and the order feed


def _run_store(spark: SparkSession) -> TableStore:
    """A table store of its own for one job run, under the session's warehouse."""
    root = f"{default_root(spark, 'food_delivery')}/runs/{uuid.uuid4().hex}"
    return TableStore(spark, "food_delivery", root)


# Orders in one bucket file of the imported fact tables, about 200 MB.
ROWS_PER_BUCKET = 5_000_000


def _orders_in(spark: SparkSession, t: Tables, store: TableStore | None) -> tuple[TableStore, DataFrame]:
    """The store to work on and its orders: what it holds already, else the source table.

    Without a store, the run gets a database of its own and leaves all others alone.
    """
    if store is None:
        database = f"food_delivery_run_{uuid.uuid4().hex}"
        store = TableStore(spark, database)
    store.ensure_database()
    return store, store.read("food_orders") if store.exists("food_orders") else t.orders


def _typed_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in TYPED_TABLES}


def scan_table_job(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "food_orders")


def import_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the five tables; orders and deliveries bucketed on ``order_id``."""
    # Parquet keeps row counts, so this reads no data.
    buckets = max(8, -(-Tables(spark, base).orders.count() // ROWS_PER_BUCKET))
    return import_tables(spark, base, _run_store(spark), order_buckets=buckets)


def null_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_audit(Tables(spark, base).restaurants, au.RESTAURANT_AUDIT_COLUMNS)


def clean_nulls_job(spark: SparkSession, base: str) -> DataFrame:
    return quality.clean_nulls(Tables(spark, base).orders, au.ORDER_REQUIRED, au.ORDER_DEFAULTS)


def primary_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return au.audit_primary_keys(_typed_tables(Tables(spark, base)))


def foreign_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return au.audit_foreign_keys(_typed_tables(Tables(spark, base)))


def length_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return au.audit_lengths(_typed_tables(Tables(spark, base)))


def status_value_audit_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return au.audit_status_values(t.orders, t.deliveries)


def repeated_delivery_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return au.repeated_delivery_orders(Tables(spark, base).deliveries)


def deduplicate_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Store distinct copies of orders and deliveries as ``*_clean`` and report the counts."""
    t = Tables(spark, base)
    store = _run_store(spark)
    parts = []
    for name in ("food_orders", "deliveries"):
        clean = store.write(f"{name}_clean", quality.distinct_rows(t[name]))
        parts.append(au.dedup_summary(name, t[name], clean))
    return parts[0].unionByName(parts[1])


def ingest_order_feed_job(spark: SparkSession, base: str) -> DataFrame:
    """Type the feed, store rejected lines as ``order_feed_quarantine``, return the valid lines."""
    typed = feed.type_feed(Tables(spark, base).feed)
    _run_store(spark).write("order_feed_quarantine", feed.quarantined_lines(typed))
    return feed.valid_lines(typed)


def merge_order_feed_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the valid feed into the store's orders and put the result in their place."""
    t = Tables(spark, base)
    store, orders = _orders_in(spark, t, store)
    store.write("order_feed_quarantine", feed.quarantined_lines(feed.type_feed(t.feed)))
    return store.write("food_orders", feed.merge_order_feed(orders, t.feed))


def append_partial_orders_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Append the feed's id-only lines to the store's orders, after loading them if need be; return the table."""
    t = Tables(spark, base)
    store, orders = _orders_in(spark, t, store)
    stored = orders if store.exists("food_orders") else store.write("food_orders", orders)
    return store.append("food_orders", feed.partial_order_rows(stored, t.feed))


def reset_tables_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Empty the five stored tables for a fresh load, and report what is there now.

    Without a store, the tables are first imported into a database of this run.
    """
    if store is None:
        store = TableStore(spark, f"food_delivery_run_{uuid.uuid4().hex}")
        import_tables(spark, base, store)
    reset_tables(store)
    stored = [spark.table(store.qualified(name)) for name in TYPED_TABLES]
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), F.count("*").alias("row_count"))
        for name, df in zip(TYPED_TABLES, stored)
    ]
    return reduce(DataFrame.unionByName, counts)


def load_valid_tables_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Load the five tables with their constraints enforced; return the rejected rows' keys and reasons."""
    return validated.load_valid_tables(_typed_tables(Tables(spark, base)), store or _run_store(spark))


def order_version_history_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Add the feed to the store's order history, which begins with its orders; return the history."""
    t = Tables(spark, base)
    store, orders = _orders_in(spark, t, store)
    return history.take_in_versions(store, orders, t.feed)


def monthly_revenue_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return history.monthly_revenue_restatement(history.order_versions(t.orders, t.feed))


def order_fact_table_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Store one wide row per order as ``order_facts``, in place of an earlier one."""
    t = Tables(spark, base)
    return (store or _run_store(spark)).write("order_facts", fa.order_facts(t.orders, t.customers, t.restaurants, t.deliveries))


def refresh_daily_revenue_job(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Bring the store's ``daily_revenue`` up to date with the feed; return the days that changed."""
    t = Tables(spark, base)
    store, orders = _orders_in(spark, t, store)
    return revenue.refresh_daily_revenue(store, orders, t.feed)


@cache
def _pseudonym_secret() -> str:
    """The environment variable ``PSEUDONYM_SECRET``, else a secret that only this process knows."""
    return os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)


def share_without_personal_data_job(spark: SparkSession, base: str, secret: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Store copies of the five tables without names or real person ids; return that of the orders."""
    store = store or TableStore(spark, f"food_delivery_shared_{uuid.uuid4().hex}")
    return sharing.share_without_personal_data(_typed_tables(Tables(spark, base)), store, secret or _pseudonym_secret())["food_orders"]


def feed_arrival_lag_job(spark: SparkSession, base: str) -> DataFrame:
    return feed.feed_arrival_lag(Tables(spark, base).feed)


# Behaviour over time


def customer_first_last_orders_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return be.customer_first_last_orders(t.orders, t.customers)


def customer_order_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return be.customer_order_gaps(Tables(spark, base).orders)


def customer_retention_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    return be.customer_retention_cohorts(Tables(spark, base).orders)


def new_vs_returning_monthly_job(spark: SparkSession, base: str) -> DataFrame:
    return be.new_vs_returning_monthly(Tables(spark, base).orders)


def customer_rfm_scores_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return be.customer_rfm_scores(t.orders, _as_of(t))


# Operations


def repeat_customer_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return op.repeat_customer_rate(Tables(spark, base).orders)


def rider_daily_workload_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.rider_daily_workload(t.orders, t.deliveries)


def restaurant_rolling_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return op.restaurant_rolling_revenue(Tables(spark, base).orders)


def weekday_hour_heatmap_job(spark: SparkSession, base: str) -> DataFrame:
    return op.weekday_hour_heatmap(Tables(spark, base).orders)


def restaurant_delivery_sla_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.restaurant_delivery_sla(t.orders, t.deliveries)


def rider_cohort_speed_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.rider_cohort_speed(t.riders, t.orders, t.deliveries)


def cancellation_rate_monthly_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.cancellation_rate_monthly(t.orders, t.deliveries)


def restaurant_menu_breadth_job(spark: SparkSession, base: str) -> DataFrame:
    return op.restaurant_menu_breadth(Tables(spark, base).orders)


def revenue_rollup_city_restaurant_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.revenue_rollup_city_restaurant(t.orders, t.restaurants)


def orders_outside_opening_hours_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.orders_outside_opening_hours(t.orders, t.restaurants)


def orders_outside_opening_hours_all_forms_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ho.orders_outside_opening_hours_all_forms(t.orders, t.restaurants)


def city_peak_load_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ca.city_peak_load(t.orders, t.restaurants, t.deliveries)


def rider_idle_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ca.rider_idle_gaps(t.orders, t.deliveries)


def city_revenue_change_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ci.city_revenue_change(t.orders, t.restaurants)


def city_demand_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ci.city_demand_alerts(t.orders, t.restaurants, _as_of(t))


def order_status_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return op.order_status_breakdown(t.orders, t.deliveries)


def customer_favourite_restaurant_job(spark: SparkSession, base: str) -> DataFrame:
    return op.customer_favourite_restaurant(Tables(spark, base).orders)


def dish_pair_affinity_job(spark: SparkSession, base: str) -> DataFrame:
    return af.dish_pair_affinity(Tables(spark, base).orders)


# Samples and estimates


def sample_orders_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return es.sample_orders_by_city(t.orders, t.restaurants)


def approx_delivery_minutes_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return es.approx_delivery_minutes_quantiles(t.orders, t.deliveries)


def approx_distinct_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return es.approx_distinct_customers(Tables(spark, base).orders)


def approx_city_order_value_median_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return es.approx_city_order_value_median(t.orders, t.restaurants)


# Models and the report suite


def customer_kmeans_segments_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sg.customer_kmeans_segments(t.orders, _as_of(t))


def churn_prediction_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores at 90 days before the latest order, so the outcome can be compared."""
    t = Tables(spark, base)
    return md.churn_prediction(t.orders, _as_of(t) - dt.timedelta(days=90))


def customer_spend_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts from 90 days before the latest order, so they can be compared with what was spent."""
    t = Tables(spark, base)
    return sp.customer_spend_forecast(t.orders, _as_of(t) - dt.timedelta(days=90))


def delivery_time_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Trained on deliveries up to 90 days before the latest order; predicts the rest."""
    t = Tables(spark, base)
    return md.delivery_time_model(t.orders, t.deliveries, t.restaurants, t.riders, _as_of(t) - dt.timedelta(days=90))


def demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts the 28 days after the latest order date."""
    t = Tables(spark, base)
    return md.demand_forecast(t.orders, t.restaurants, _as_of(t))


def dish_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    return md.dish_recommendations(Tables(spark, base).orders)


def report_suite_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return su.report_suite(t, _run_store(spark), _as_of(t))
