"""The order feed jobs, the report suite and the estimates with a stated tolerance."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same_bag, spark_rows
from tiffin import jobs
from tiffin.functions import SECONDS_PER_DAY
from tiffin.plans import estimates as es
from tiffin.plans.suite import report_suite
from tiffin.sources import feed
from tiffin.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_feed_lines_are_either_valid_or_quarantined(t):
    valid, rejected = feed.ingest_order_feed(t.feed)
    total = t.feed.count()
    assert valid.count() + rejected.count() == total
    assert valid.join(rejected, "feed_line").count() == 0
    assert rejected.where("failed_column is null").count() == 0


def test_feed_rules_on_made_up_lines(spark):
    # Made-up feed lines, one per rule, for the test.
    rows = [
        (1, "2024-01-01 10:00:00", " 42 ", "7", "3", " Dosa ", "2024-02-29", "09:05:00", "Completed", "1250.50"),
        (2, "2024-01-01 10:00:00", "ORD-43", "7", "3", "Dosa", "2024-01-01", "09:05:00", "Completed", "1"),
        (3, "2024-01-01 10:00:00", "44", "x7", "3", "Dosa", "2024-01-01", "09:05:00", "Completed", "1"),
        (4, "2024-01-01 10:00:00", "45", "7", "3", "Dosa", "2023-02-29", "09:05:00", "Completed", "1"),
        (5, "2024-01-01 10:00:00", "46", "7", "3", "Dosa", "2024-01-01", "24:00:00", "Completed", "1"),
        (6, "2024-01-01 10:00:00", "47", "7", "3", "Dosa", "2024-01-01", "7:5", "Completed", "1"),
        (7, "2024-01-01 10:00:00", "48", "7", "3", "Dosa", "2024-01-01", "09:05:00", "Completed", "1,250.00"),
        (8, "2024-01-01 10:00:00", "49", "7", "3", "Dosa", "2024-01-01", "09:05:00", "Completed", "1e3"),
        (9, "2024-01-01 10:00:00", "", "7", "3", "", "", "", "", ""),
        (10, "2024-01-01 10:00:00", "50", "7", "3", "", None, " ", None, ""),
        (11, "2024-01-01 10:00:00", "99999999999999999999", "7", "3", "Dosa", "2024-01-01", "09:05:00", "x", "-3"),
    ]
    df = spark.createDataFrame(
        rows,
        "feed_line long, received_at string, order_id string, customer_id string, restaurant_id string, "
        "order_item string, order_date string, order_time string, order_status string, total_amount string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    typed = {r["feed_line"]: r for r in feed.type_feed(df).collect()}
    assert typed[1]["failed_column"] is None and typed[1]["order_id"] == 42 and typed[1]["order_item"] == "Dosa"
    assert typed[1]["order_time"] == 9 * 3600 + 300 and typed[1]["total_amount"] == 1250.5
    assert [typed[i]["failed_column"] for i in range(2, 12)] == [
        "order_id", "customer_id", "order_date", "order_time", "order_time", "total_amount", "total_amount",
        "order_id", None, "order_id",
    ]
    assert typed[10]["order_item"] is None and typed[10]["order_time"] is None


def test_merge_is_idempotent_and_keeps_one_row_per_order(t):
    merged = feed.merge_order_feed(t.orders, t.feed)
    assert merged.select("order_id").distinct().count() == merged.count()
    again = feed.merge_order_feed(merged, t.feed)
    assert_same_bag(spark_rows(again)[1], spark_rows(merged)[1])


def test_partial_lines_append_only_new_orders(t):
    rows = feed.partial_order_rows(t.orders, t.feed)
    assert rows.join(t.orders.select("order_id"), "order_id", "left_semi").count() == 0
    assert rows.where("order_item is not null or order_date is not null or total_amount is not null").count() == 0
    total = feed.append_partial_orders(t.orders, t.feed).count()
    assert total == t.orders.count() + rows.count()


def _rank_ok(values: list[float], v: float, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= (q - eps) * n and lt <= (q + eps) * n


def test_approx_delivery_quantiles_within_rank_error(t):
    got = es.approx_delivery_minutes_quantiles(t.orders, t.deliveries).collect()
    d = t.deliveries.where("delivery_status = 'Delivered' and rider_id is not null").dropDuplicates(["delivery_id"])
    o = t.orders.dropDuplicates(["order_id"])
    m = F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY)) / 60.0
    values = (
        d.join(o, "order_id").select("rider_id", m.alias("m")).where("m is not null")
        .groupBy("rider_id").agg(F.collect_list("m").alias("ms")).collect()
    )
    exact = {r["rider_id"]: r["ms"] for r in values}
    assert {r["rider_id"] for r in got} == set(exact)
    for r in got:
        ms = exact[r["rider_id"]]
        assert r["n"] == len(ms)
        assert _rank_ok(ms, r["p50"], 0.5) and _rank_ok(ms, r["p90"], 0.9)


def test_approx_city_median_within_rank_error(t):
    got = es.approx_city_order_value_median(t.orders, t.restaurants).collect()
    o = t.orders.dropDuplicates(["order_id"]).where("total_amount is not null")
    rows = o.join(t.restaurants, "restaurant_id").groupBy("city").agg(F.collect_list("total_amount").alias("v")).collect()
    exact = {r["city"]: r["v"] for r in rows}
    assert {r["city"] for r in got} == set(exact)
    for r in got:
        assert r["n"] == len(exact[r["city"]]) and _rank_ok(exact[r["city"]], r["median"], 0.5)


@pytest.mark.parametrize("method", ["exact", "sketch"])
def test_approx_distinct_customers_within_tolerance(t, method):
    got = es.approx_distinct_customers(t.orders, method=method)
    o = t.orders.where("restaurant_id is not null and customer_id is not null and order_date is not null")
    exact = o.groupBy("restaurant_id", F.trunc("order_date", "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact")
    )
    j = got.join(exact, ["restaurant_id", "month"], "full_outer")
    assert j.where("customers is null or exact is null").count() == 0
    bad = j.where(
        "NOT ((exact < 40 AND abs(customers - exact) <= 2) OR abs(customers - exact) <= 0.05 * exact)"
    )
    assert bad.count() == 0


def test_sample_is_reproducible_and_within_bounds(t):
    f = 0.05
    a = es.sample_orders_by_city(t.orders, t.restaurants, fraction=f, seed=7)
    b = es.sample_orders_by_city(t.orders.repartition(5), t.restaurants, fraction=f, seed=7)
    rows_a = spark_rows(a)[1]
    assert_same_bag(rows_a, spark_rows(b)[1])
    assert a.select("order_id").distinct().count() == a.count()
    real = t.orders.dropDuplicates(["order_id"]).join(t.restaurants.select("restaurant_id", "city"), "restaurant_id")
    kept = real.select(*a.columns).join(a.select("order_id"), "order_id", "left_semi")
    assert_same_bag(rows_a, spark_rows(kept.select(*a.columns))[1])
    n_city = {r["city"]: r["count"] for r in real.groupBy("city").count().collect()}
    k_city = {r["city"]: r["count"] for r in a.groupBy("city").count().collect()}
    for city, n in n_city.items():
        k = k_city.get(city, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
