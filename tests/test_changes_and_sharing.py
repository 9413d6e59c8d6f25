"""City changes and alerts, idle riders, revenue that follows the feed, late deliveries and shared copies."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.duck import assert_same_bag, duck_rows, spark_rows
from tests.test_streaming import drop_last_commit, release, split_into_files
from tiffin import jobs
from tiffin.plans.capacity import rider_idle_gaps
from tiffin.plans.cities import city_demand_alerts, city_revenue_change
from tiffin.schema import DELIVERIES, FOOD_ORDERS, RESTAURANTS, TYPED_TABLES
from tiffin.sources import revenue
from tiffin.sources.catalog import TableStore
from tiffin.sources.feed import merge_order_feed
from tiffin.sources.sharing import share_without_personal_data
from tiffin.sources.tables import Tables
from tiffin.streaming import jobs as streams

MONDAY = dt.date(2024, 1, 1)


def made_up_orders(spark, rows):
    """Orders from (customer, restaurant, date, amount), the first of them stored twice."""
    orders = [(i, c, r, None, day, 43200, None, amount) for i, (c, r, day, amount) in enumerate(rows)]
    return spark.createDataFrame(orders + orders[:1], FOOD_ORDERS)


def test_revenue_change_by_customers_gained_lost_and_kept(spark):
    then, now = dt.date(2023, 5, 1), dt.date(2024, 5, 1)
    rows = [(1, 7, then, 10.0), (1, 8, now, 25.0), (2, 7, then, 30.0), (2, 7, now, 12.5), (3, 7, then, 4.0), (None, 8, now, 7.25), (4, 7, now, None), (5, 9, now, 1.0), (6, 99, now, 5.0)]
    places = spark.createDataFrame([(7, None, "Pune ", None), (8, None, "PUNE", None), (9, None, None, None)], RESTAURANTS)
    found = city_revenue_change(made_up_orders(spark, rows), places)
    assert {tuple(r) for r in found.collect()} == {("pune", 44.0, 7.25, -4.0, 15.0, -17.5, 44.75), (None, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0)}


def test_alerts_need_a_difference_beyond_the_limit(spark):
    # Four orders every Monday; then twelve (exactly four roots more), thirteen, none at all.
    counts = {**{week: 4 for week in range(8)}, 8: 12, 9: 13, 11: 4}
    rows = [(1, 7, MONDAY + dt.timedelta(7 * week), 1.0) for week, n in counts.items() for _ in range(n)]
    rows.append((1, 7, MONDAY + dt.timedelta(7 * 8 + 1), 1.0))
    places = spark.createDataFrame([(7, None, "Pune", None)], RESTAURANTS)
    found = city_demand_alerts(made_up_orders(spark, rows), places, MONDAY + dt.timedelta(7 * 11), limit=4).collect()
    weeks = {(r.order_date - MONDAY).days / 7: (r.orders, r.usual, r.alert) for r in found}
    assert weeks == {8: (12, 4.0, None), 8 + 1 / 7: (1, 0.0, None), 9: (13, 4.0, "high"), 10: (0, 4.0, None), 11: (4, 4.0, None)}
    strict = city_demand_alerts(made_up_orders(spark, rows), places, MONDAY + dt.timedelta(7 * 11), limit=1.5).collect()
    assert {(r.order_date - MONDAY).days / 7 for r in strict if r.alert == "low"} == {10}


def test_idle_gaps_split_at_midnight_of_the_hand_over(spark):
    hour = 3600
    # (order placed, handed over) of one rider: two together, one later, one after midnight.
    times = [(10 * hour, 11 * hour), (10 * hour, 11 * hour), (12 * hour, 14 * hour), (23 * hour, hour)]
    orders = [(i, None, 7, None, MONDAY, placed, None, None) for i, (placed, _) in enumerate(times)]
    deliveries = [(i, i, "Delivered", handed, 5) for i, (_, handed) in enumerate(times)] + [(90, 0, "Delivered", 0, None), (91, 0, "Not Delivered", 0, 5)]
    found = rider_idle_gaps(spark.createDataFrame(orders * 2, FOOD_ORDERS), spark.createDataFrame(deliveries * 2, DELIVERIES))
    assert {tuple(r) for r in found.collect()} == {(5, MONDAY, 3, 90.0, 180.0), (5, MONDAY + dt.timedelta(1), 1, None, None)}


def test_daily_revenue_ends_the_same_however_the_feed_is_cut(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    whole, pieces = (TableStore(spark, f"revenue_{name}", f"{scratch_dir}/{name}") for name in ("whole", "pieces"))
    changed = revenue.refresh_daily_revenue(whole, t.orders, t.feed)
    assert changed.count() > 0
    assert revenue.refresh_daily_revenue(whole, whole.read("food_orders"), t.feed).count() == 0
    middle = sorted(r[0] for r in t.feed.select("received_at").collect())[t.feed.count() // 2]
    for piece in (t.feed.where(t.feed.received_at < middle), t.feed.where(t.feed.received_at >= middle)):
        orders = pieces.read("food_orders") if pieces.exists("food_orders") else t.orders
        revenue.refresh_daily_revenue(pieces, orders, piece)
    assert_same_bag(spark_rows(pieces.read("daily_revenue"))[1], spark_rows(whole.read("daily_revenue"))[1])


def test_merging_the_feed_sorts_no_orders_before_they_are_shuffled(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = merge_order_feed(t.orders, t.feed)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "food_orders" in line)
    shuffle = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
    assert not [line for line in plan[shuffle:scan] if "Sort" in line or "Aggregate" in line]


@pytest.mark.parametrize("first", ["food_orders", "deliveries"])
def test_late_deliveries_match_whichever_side_comes_first(spark, sf0001, scratch_dir, first):
    sink, state = f"{scratch_dir}/sink", f"{scratch_dir}/state"
    second = "deliveries" if first == "food_orders" else "food_orders"
    folder, early = split_into_files(sf0001, first, 3)
    other, late = split_into_files(sf0001, second, 3)
    release(folder, early[:2] + late[:1])
    streams.run_late_deliveries(spark, folder, sink, state, files_per_batch=1)
    drop_last_commit(state)
    release(folder, early[2:] + late[1:])
    streams.run_late_deliveries(spark, folder, sink, state, files_per_batch=2)
    found = spark_rows(streams.late_deliveries_result(spark, sink))[1]
    assert_same_bag(found, duck_rows(sf0001, streams.STREAM_LATE_DELIVERIES_SQL)[1])


def test_late_deliveries_wait_in_files_and_copies_report_nothing_again(spark, scratch_dir):
    folder, sink, state = (f"{scratch_dir}/{name}" for name in ("tables", "sink", "state"))
    order, delivery = (1, None, 7, None, MONDAY, 36000, None, None), (5, 1, "Delivered", 39600, None)
    for batch in range(3):  # the order comes first, its delivery next, then copies of both
        spark.createDataFrame([order] if batch != 1 else [], FOOD_ORDERS).write.parquet(f"{folder}/food_orders-{batch}.parquet")
        spark.createDataFrame([delivery] if batch else [], DELIVERIES).write.parquet(f"{folder}/deliveries-{batch}.parquet")
        streams.run_late_deliveries(spark, folder, sink, state)
        found = [tuple(r) for r in streams.late_deliveries_result(spark, sink).collect()]
        assert found == ([(5, 1, 7, None, 60.0)] if batch else [])
    assert not os.path.exists(f"{state}/state")


def test_shared_copies_join_as_before_and_name_nobody(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    tables = {name: t[name] for name in TYPED_TABLES}
    share = lambda secret, name: share_without_personal_data(tables, TableStore(spark, f"shared_{name}", f"{scratch_dir}/{name}"), secret)
    copies = share("made up for this test", "a")
    counts = lambda found, key: sorted(r[1] for r in found.groupBy(key).count().collect())
    for name, copy in copies.items():
        assert copy.count() == tables[name].count()
        assert not {"customer_name", "rider_name"} & set(copy.columns)
        for key in {"customer_id", "rider_id"} & set(copy.columns):
            assert dict(copy.dtypes)[key] == "string" and counts(copy, key) == counts(tables[name], key)
            assert copy.where(f"{key} is null").count() == tables[name].where(f"{key} is null").count()
    joined = lambda found: found["food_orders"].join(found["customers"], "customer_id").count()
    assert joined(copies) == joined(tables)
    ids = lambda found: {r[0] for r in found["food_orders"].select("customer_id").distinct().collect()} - {None}
    assert ids(share("made up for this test", "b")) == ids(copies)
    assert not ids(share("another one", "c")) & ids(copies)
    for folder, _, files in os.walk(scratch_dir):
        assert not any(b"made up for this test" in open(os.path.join(folder, f), "rb").read() for f in files)


def test_a_session_shares_with_one_secret(spark, odd):
    first, again = (jobs.share_without_personal_data_job(spark, odd) for _ in range(2))
    assert first.columns == FOOD_ORDERS.fieldNames()
    assert_same_bag(spark_rows(first)[1], spark_rows(again)[1])
