"""Load of a city, opening hours, order facts and expected spend."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiffin import jobs
from tiffin.plans.capacity import city_peak_load
from tiffin.plans.facts import order_facts
from tiffin.plans.hours import orders_outside_opening_hours_all_forms
from tiffin.plans.spend import customer_spend_forecast
from tiffin.schema import CUSTOMERS, DELIVERIES, FOOD_ORDERS, RESTAURANTS
from tiffin.sources.tables import Tables

MONDAY = dt.date(2024, 1, 1)


def clock(text):
    hours, minutes = text.split(":")
    return int(hours) * 3600 + int(minutes) * 60


def test_load_counts_orders_under_way_past_midnight(spark):
    # (order, day, placed, handed over), invented; 4 is handed over at the second 5 is placed, 6 has a failed and a slow attempt.
    rows = [(1, 0, "23:50", "00:20"), (2, 0, "23:55", "00:05"), (3, 1, "00:05", "00:30"), (4, 1, "12:00", "12:30"), (5, 1, "12:30", "13:00"), (6, 1, "12:10", "12:20")]
    orders = [(i, None, 7, None, MONDAY + dt.timedelta(day), clock(placed), None, None) for i, day, placed, _ in rows]
    deliveries = [(i, i, "Delivered", clock(handed), None) for i, _, _, handed in rows] + [(90, 6, "Delivered", clock("14:00"), None), (91, 5, "Not Delivered", 0, None)]
    restaurants = [(7, None, " Pune ", None), (8, None, None, None)]
    orders += [orders[0], (99, None, 8, None, MONDAY, 5, None, None)]
    found = city_peak_load(spark.createDataFrame(orders, FOOD_ORDERS), spark.createDataFrame(restaurants, RESTAURANTS), spark.createDataFrame(deliveries + deliveries[:3], DELIVERIES))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("pune", MONDAY, 2, 2, clock("23:55")),
        ("pune", MONDAY + dt.timedelta(1), 4, 3, clock("00:05")),
    ]


@pytest.mark.parametrize(
    "hours,closed",
    [
        ("11:00-23:00", "Mon 10:59, Mon 23:00, Sun 00:00"),
        (" 11AM to 11pm ", "Mon 10:59, Mon 23:00, Sun 00:00"),
        ("12am-12pm", "Mon 23:00, Wed 12:00"),
        ("18:00 - 02:00", "Mon 02:00, Mon 10:59, Wed 12:00"),
        ("24 Hours", ""),
        ("09:00-09:00", ""),
        ("Closed for repairs", "Mon 00:00, Mon 02:00, Mon 10:59, Mon 23:00, Wed 12:00, Sat 23:30, Sun 00:00, Sun 01:59, Sun 23:00"),
        ("Sat-Mon 22:00-02:00", "Mon 02:00, Mon 10:59, Wed 12:00"),
        ("Mon-Fri11:00-23:00;Sun 22:00-02:00", "Mon 02:00, Mon 10:59, Mon 23:00, Sat 23:30, Sun 00:00, Sun 01:59"),
        ("call us", ""),
        ("11:00-24:00", ""),
        ("11:00-23:00;", ""),
        (None, ""),
    ],
)
def test_orders_while_closed(spark, hours, closed):
    days = "Mon Tue Wed Thu Fri Sat Sun".split()
    moments = ["Mon 00:00", "Mon 02:00", "Mon 10:59", "Mon 23:00", "Wed 12:00", "Sat 23:30", "Sun 00:00", "Sun 01:59", "Sun 23:00"]
    orders = [(i, None, 7, None, MONDAY + dt.timedelta(days.index(m[:3])), clock(m[4:]), None, None) for i, m in enumerate(moments)]
    orders += [orders[2], (98, None, 7, None, None, 5, None, None), (99, None, 7, None, MONDAY, None, None, None)]
    found = orders_outside_opening_hours_all_forms(spark.createDataFrame(orders, FOOD_ORDERS), spark.createDataFrame([(7, None, None, hours)], RESTAURANTS))
    late = {"11:00-23:00": ["Mon 00:00", "Mon 02:00", "Sat 23:30", "Sun 01:59", "Sun 23:00"], "12am-12pm": ["Sat 23:30", "Sun 23:00"]}
    late |= {" 11AM to 11pm ": late["11:00-23:00"]}
    expected = set(filter(None, closed.split(", "))) | set(late.get(hours, []))
    assert {moments[r.order_id] for r in found.collect()} == expected


def test_facts_keep_every_order_once(spark):
    orders = [(1, 5, 7, " Dosa ", MONDAY, clock("23:50"), "completed ", 9.0)] * 2 + [(2, 6, 8, "  ", None, None, None, None)]
    deliveries = [(32, 1, " DELIVERED", clock("00:20"), 4), (31, 1, "Delivered", clock("00:05"), None), (30, 1, "Not Delivered", None, 3), (31, 1, "Delivered", clock("00:05"), None), (40, None, "Delivered", 1, 1)]
    found = order_facts(spark.createDataFrame(orders, FOOD_ORDERS), spark.createDataFrame([(5, " Ann", None)], CUSTOMERS), spark.createDataFrame([(7, "Hut", "PUNE ", None)], RESTAURANTS), spark.createDataFrame(deliveries, DELIVERIES))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 5, " Ann", 7, "Hut", "pune", "dosa", "completed", MONDAY, clock("23:50"), 9.0, 3, True, None, 15.0),
        (2, 6, None, 8, None, None, None, None, None, None, None, 0, False, None, None),
    ]


def test_spend_forecast_finds_the_best_customers(spark, sf001):
    orders = Tables(spark, sf001).orders
    forecast = jobs.customer_spend_forecast_job(spark, sf001).toPandas().set_index("customer_id")["expected_spend"]
    last = orders.agg(F.max("order_date")).first()[0]
    as_of = last - dt.timedelta(90)
    later = orders.dropDuplicates(["order_id"]).where((F.col("order_date") > F.lit(as_of)) & F.col("customer_id").isNotNull())
    actual = later.groupBy("customer_id").agg(F.sum("total_amount").alias("spent")).toPandas().set_index("customer_id")["spent"]
    actual = actual.reindex(forecast.index).fillna(0)
    top = forecast.rank(method="first", ascending=False) <= len(forecast) / 5
    assert forecast.notna().all() and (forecast >= 0).all()
    assert actual[top].mean() >= 2 * actual[~top].mean()
    assert 0.5 * actual.sum() <= forecast.sum() <= 2 * actual.sum()
    unseen = customer_spend_forecast(orders.where(F.col("order_date") <= F.lit(as_of)), as_of).toPandas().set_index("customer_id")["expected_spend"]
    assert ((unseen - forecast).abs() <= 1e-9 * forecast.abs() + 1e-9).all()
