"""Reports on a nine-order business built by hand: namesakes, ties, nulls, midnight.

The expected rows were worked out by hand from the report definitions. All
names, places and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiffin.operators.quality import null_audit
from tiffin.plans import customers as cu
from tiffin.plans import riders as ri
from tiffin.plans import sales as sa
from tiffin.schema import CUSTOMERS, DELIVERIES, FOOD_ORDERS, RESTAURANTS


def _t(s):
    if s is None:
        return None
    h, m, x = (int(p) for p in s.split(":"))
    return h * 3600 + m * 60 + x


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(1, "Asha", _d("2023-01-01")), (2, "Ben", _d("2023-01-02")), (3, "Asha", _d("2023-01-03")),
         (4, "Cleo", _d("2023-01-04")), (5, "Dev", None)],
        CUSTOMERS,
    )
    restaurants = spark.createDataFrame(
        [(10, "Spice", "Pune", "10:00-22:00"), (11, "Wok", "Pune", None), (12, "Spice", "Delhi", "11:00-23:00"),
         (13, "Grill", None, None)],
        RESTAURANTS,
    )
    orders = spark.createDataFrame(
        [
            (1, 1, 10, "Dosa", _d("2023-12-04"), _t("00:00:00"), "Completed", 100.0),
            (2, 1, 10, "Dosa", _d("2024-01-01"), _t("01:59:59"), "Completed", 200.0),
            (3, 1, 10, "Idli", _d("2024-01-03"), _t("02:00:00"), "Completed", 400.0),
            (4, 3, 11, "Noodles", _d("2024-04-01"), _t("23:50:00"), "Completed", 600.0),
            (5, 3, 12, "Dosa", _d("2024-08-31"), _t("12:00:00"), "Completed", 400.0),
            (6, 2, 10, "Idli", _d("2023-06-30"), _t("12:30:00"), "Cancelled", 50.0),
            (7, 2, 12, "Idli", _d("2025-07-01"), _t("13:00:00"), "Completed", 150.0),
            (8, 4, 13, "Kebab", _d("2025-09-01"), _t("19:00:00"), "Completed", 1000.0),
            (9, 4, None, None, None, None, None, None),
        ],
        FOOD_ORDERS,
    )
    deliveries = spark.createDataFrame(
        [
            (1, 1, "Delivered", _t("00:14:59"), 100),
            (2, 2, "Delivered", _t("02:14:59"), 100),
            (3, 3, "Delivered", _t("02:20:01"), 100),
            (4, 4, "Delivered", _t("00:10:00"), 101),
            (5, 5, "Delivered", _t("12:00:00"), 101),
            (6, 7, "Not Delivered", None, 101),
            (7, 8, "Delivered", None, 101),
        ],
        DELIVERIES,
    )
    return {"o": orders, "c": customers, "r": restaurants, "d": deliveries}


AS_OF = "2024-12-31"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def close(rows, want):
    assert len(rows) == len(want), rows
    for a, b in zip(sorted(rows, key=repr), sorted(want, key=repr)):
        for x, y in zip(a, b):
            if isinstance(y, float):
                assert x == pytest.approx(y), (a, b)
            else:
                assert x == y, (a, b)


def test_null_audit_counts_rows_not_cells(shop):
    assert bag(null_audit(shop["r"], ["restaurant_name", "city", "opening_hours"])) == [(2,)]


def test_customer_dishes_keeps_namesakes_apart(shop):
    got = bag(cu.customer_dishes(shop["o"], shop["c"], "Asha", AS_OF))
    assert got == sorted([("Asha", "Dosa", 1), ("Asha", "Idli", 1), ("Asha", "Dosa", 1), ("Asha", "Noodles", 1)], key=repr)


def test_time_slots(shop):
    labelled = bag(sa.time_slots_labelled(shop["o"]))
    assert labelled == sorted(
        [("12:00 - 14:00", 3), ("00:00 - 02:00", 2), ("02:00 - 04:00", 1), ("18:00 - 20:00", 1),
         ("22:00 - 00:00", 1), (None, 1)],
        key=repr,
    )
    numeric = bag(sa.time_slots_numeric(shop["o"]))
    assert numeric == sorted([(12, 14, 3), (0, 2, 2), (2, 4, 1), (18, 20, 1), (22, 24, 1), (None, None, 1)], key=repr)


def test_order_value_and_spend_by_name(shop):
    close(bag(cu.average_order_value(shop["o"], shop["c"])), [("Asha", 340.0)])
    close(bag(cu.high_value_customers(shop["o"], shop["c"])), [("Asha", 1700.0)])


def test_customers_gained_and_churned(spark, shop):
    assert bag(cu.customers_gained(shop["o"], present=2025, absent=2024)) == [(2,), (4,)]
    extra = spark.createDataFrame([(10, None, 10, "Dosa", _d("2024-02-02"), 0, "Completed", 1.0)], FOOD_ORDERS)
    assert cu.customers_gained(shop["o"].unionByName(extra), present=2025, absent=2024).count() == 0
    assert bag(cu.customers_churned(shop["o"].unionByName(extra), year=2025)) == [(1,), (3,)]


def test_delivery_durations_wrap_midnight(shop):
    close(
        bag(ri.delivery_durations(shop["o"], shop["d"])),
        [
            (1, 0, 899, 100, 899, 899 / 60),
            (2, 7199, 8099, 100, 900, 15.0),
            (3, 7200, 8401, 100, 1201, 1201 / 60),
            (4, 85800, 600, 101, -85200, 20.0),
            (5, 43200, 43200, 101, 0, 0.0),
            (8, 68400, None, 101, None, None),
        ],
    )


def test_segments_skip_null_amounts(shop):
    close(bag(cu.customer_segments(shop["o"])), [("Gold", 7, 2700.0), ("Silver", 2, 200.0)])


def test_rider_earnings_and_ratings(shop):
    close(
        bag(ri.rider_earnings(shop["o"], shop["d"])),
        [(100, "01-24", 600.0, 48.0), (100, "12-23", 100.0, 8.0), (101, "04-24", 600.0, 48.0),
         (101, "07-25", 150.0, 12.0), (101, "08-24", 400.0, 32.0), (101, "09-25", 1000.0, 80.0)],
    )
    assert bag(ri.rider_ratings(shop["o"], shop["d"])) == sorted(
        [(100, "5-star", 1), (100, "4-star", 1), (100, "3-star", 1), (101, "5-star", 1), (101, "4-star", 1),
         (101, "3-star", 1)],
        key=repr,
    )


def test_lifetime_value_and_monthly_trend(shop):
    close(
        bag(cu.customer_lifetime_value(shop["o"], shop["c"])),
        [(1, "Asha", 700.0), (2, "Ben", 200.0), (3, "Asha", 1000.0), (4, "Cleo", 1000.0)],
    )
    rows = sa.monthly_sales_trend(shop["o"]).collect()
    close(
        [tuple(r) for r in rows],
        [(2023, 6, 50.0, None), (2023, 12, 100.0, 50.0), (2024, 1, 600.0, 100.0), (2024, 4, 600.0, 600.0),
         (2024, 8, 400.0, 600.0), (2025, 7, 150.0, 400.0), (2025, 9, 1000.0, 150.0), (None, None, None, 1000.0)],
    )


def test_rider_efficiency(spark, shop):
    close(bag(ri.rider_efficiency(shop["o"], shop["d"])), [(10.0, 50 / 3)])
    empty = shop["d"].where("false")
    assert bag(ri.rider_efficiency(shop["o"], empty)) == [(None, None)]


def test_seasons_and_city_rank(spark, shop):
    assert bag(sa.seasonal_item_demand(shop["o"])) == sorted(
        [("Dosa", "Winter", 2), ("Dosa", "Summer", 1), ("Idli", "Winter", 1), ("Idli", "Spring", 1),
         ("Idli", "Summer", 1), ("Kebab", "Winter", 1), ("Noodles", "Spring", 1), (None, "Winter", 1)],
        key=repr,
    )
    close(bag(sa.city_revenue_rank(shop["o"], shop["r"])), [("Pune", 1350.0, 1), (None, 1000.0, 2), ("Delhi", 550.0, 3)])
    nulled = shop["o"].withColumn(
        "total_amount", F.when(F.col("order_id") == 8, None).otherwise(F.col("total_amount"))
    )
    first = [r for r in sa.city_revenue_rank(nulled, shop["r"]).collect() if r["city_rank"] == 1]
    assert [(r["city"], r["total_revenue"]) for r in first] == [(None, None)]
