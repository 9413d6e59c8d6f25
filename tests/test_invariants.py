"""Audits on seeded faults, and invariants that hold between reports on real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same_bag, spark_rows
from tiffin.plans import audits as au
from tiffin.plans import customers as cu
from tiffin.plans import riders as ri
from tiffin.plans import sales as sa
from tiffin.schema import CUSTOMERS, DELIVERIES, FOOD_ORDERS, RESTAURANTS, RIDERS
from tiffin.sources.tables import Tables


@pytest.fixture(scope="module")
def seeded(spark):
    # Made-up rows with one planted fault of each kind.
    d = dt.date(2024, 1, 1)
    customers = spark.createDataFrame(
        [(1, "Ira", d), (2, "A name far longer than twenty-five", d), (2, "Twin", d), (None, "Ghost", d),
         (3, "Padded" + " " * 30, d)],
        CUSTOMERS,
    )
    restaurants = spark.createDataFrame([(10, "Spice", "Pune", "10:00-22:00")], RESTAURANTS)
    riders = spark.createDataFrame([(100, "Eli", d)], RIDERS)
    orders = spark.createDataFrame(
        [(1, 1, 10, "Dosa", d, 0, "Completed", 1.0), (1, 1, 10, "Dosa", d, 0, "Completed", 1.0),
         (2, 99, 10, "Idli", d, 0, "Completed", 1.0), (3, None, 77, "Vada", d, 0, "Completed", 1.0)],
        FOOD_ORDERS,
    )
    deliveries = spark.createDataFrame(
        [(5, 1, "Delivered", 10, 100), (6, 42, "Delivered", 10, 101), (7, None, "Delivered", 10, None)],
        DELIVERIES,
    )
    return {"customers": customers, "restaurants": restaurants, "riders": riders,
            "food_orders": orders, "deliveries": deliveries}


def test_seeded_key_faults_are_found(seeded):
    pk = {tuple(r) for r in au.audit_primary_keys(seeded).collect()}
    assert pk == {("customers", 2, 2), ("customers", None, 1), ("food_orders", 1, 2)}
    fk = sorted(tuple(r) for r in au.audit_foreign_keys(seeded).collect())
    assert fk == [
        ("deliveries", "order_id", 6, 42),
        ("deliveries", "rider_id", 6, 101),
        ("food_orders", "customer_id", 2, 99),
        ("food_orders", "restaurant_id", 3, 77),
    ]
    lengths = [tuple(r) for r in au.audit_lengths(seeded).collect()]
    assert lengths == [("customers", 2, "customer_name", 34)]


def test_clean_tables_pass(spark, seeded):
    clean = dict(seeded)
    clean["customers"] = seeded["customers"].where("customer_id in (1, 3)")
    clean["food_orders"] = seeded["food_orders"].where("order_id = 1").limit(1)
    clean["deliveries"] = seeded["deliveries"].where("delivery_id = 5")
    assert au.audit_primary_keys(clean).count() == 0
    assert au.audit_foreign_keys(clean).count() == 0
    assert au.audit_lengths(clean).count() == 0


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_slot_forms_agree_and_cover_every_row(t):
    n = t.orders.count()
    labelled = {r["time_slot"]: r["order_count"] for r in sa.time_slots_labelled(t.orders).collect()}
    numeric = {r["start_time"]: r["total_orders"] for r in sa.time_slots_numeric(t.orders).collect()}
    assert sum(labelled.values()) == n == sum(numeric.values())
    for start, count in numeric.items():
        key = None if start is None else f"{start:02d}:00 - {(start + 2) % 24:02d}:00"
        assert labelled[key] == count


def test_seasons_and_segments_add_up(t):
    assert sa.seasonal_item_demand(t.orders).agg(F.sum("total_orders")).first()[0] == t.orders.count()
    seg = cu.customer_segments(t.orders).agg(F.sum("total_orders"), F.sum("total_revenue")).first()
    total = t.orders.agg(F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("double")).first()[0]
    assert seg[0] == t.orders.count()
    assert seg[1] == pytest.approx(total, rel=1e-12)


def test_ratings_cover_every_duration_row(t):
    rated = ri.rider_ratings(t.orders, t.deliveries).agg(F.sum("total_stars")).first()[0]
    assert rated == ri.delivery_durations(t.orders, t.deliveries).count()


@pytest.mark.parametrize(
    "report",
    [
        lambda t: cu.customer_lifetime_value(t.orders, t.customers),
        lambda t: sa.city_revenue_rank(t.orders, t.restaurants),
        lambda t: ri.rider_average_delivery_time(t.orders, t.deliveries),
    ],
)
def test_results_do_not_depend_on_partitioning(t, report):
    class Shuffled:
        orders = t.orders.repartition(7, "order_id")
        customers = t.customers.repartition(3)
        restaurants = t.restaurants.repartition(5)
        deliveries = t.deliveries.repartition(11)

    assert_same_bag(spark_rows(report(Shuffled))[1], spark_rows(report(t))[1], rel=0.0)
