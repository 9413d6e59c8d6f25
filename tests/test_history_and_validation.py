"""Order history, restated months and enforced constraints on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

from tests.duck import assert_same_bag, spark_rows
from tiffin.operators.lineage import checkpoint_folder
from tiffin.schema import FOOD_ORDERS, ORDER_FEED, TYPED_TABLES
from tiffin.sources.catalog import TableStore
from tiffin.sources.history import monthly_revenue_restatement, order_versions, take_in_versions
from tiffin.sources.tables import Tables
from tiffin.sources.validated import load_valid_tables

JAN, FEB = dt.date(2024, 1, 20), dt.date(2024, 2, 3)


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def line(number, received, order, amount, date="2024-01-20", status="Completed"):
    return (number, received, str(order), "5", "7", "Dosa", date, "10:00:00", status, amount)


def orders(spark, *rows):
    return spark.createDataFrame([(i, 5, 7, "Dosa", date, 36000, "Completed", amount) for i, date, amount in rows], FOOD_ORDERS)


# Made-up feed: order 1 is corrected twice, re-sent, and moved to February; order 2 is new and arrives late; order 9 is malformed.
FEED = [
    line(10, at(1, 21), 1, "100.00"),
    line(11, at(1, 22), 1, "120.00"),
    line(12, at(1, 22), 1, "130.00"),
    line(13, at(1, 23), 1, "130.00"),
    line(14, at(2, 5), 1, "130.00", "2024-02-03"),
    line(15, at(2, 1), 2, "40.00"),
    line(16, at(1, 25), 9, "Rs 300"),
]


def test_versions_and_their_spans(spark):
    known = orders(spark, (1, JAN, 100.0), (1, JAN, 100.0), (3, FEB, None))
    found = order_versions(known, spark.createDataFrame(FEED, ORDER_FEED)).orderBy("order_id", "version").collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    spans = [(r.order_id, r.version, r.total_amount, r.feed_line) for r in found]
    assert spans == [(1, 1, 100.0, None), (1, 2, 120.0, 11), (1, 3, 130.0, 12), (1, 4, 130.0, 14), (2, 1, 40.0, 15), (3, 1, None, None)]
    assert [r.valid_to for r in found[:4]] == [r.valid_from for r in found[1:4]] + [None]
    assert found[0].valid_from is None and utc(found[4].valid_from) is not None


def test_feed_taken_in_again_adds_nothing(spark, scratch_dir):
    store = TableStore(spark, "history_test", scratch_dir)
    known, feed = orders(spark, (1, JAN, 90.0)), spark.createDataFrame(FEED, ORDER_FEED)
    whole = spark_rows(order_versions(known, feed).drop("feed_line"))[1]
    first_days = feed.where("feed_line < 13 or feed_line = 16")
    assert take_in_versions(store, known, first_days).count() == 4
    for _ in range(2):
        assert_same_bag(spark_rows(take_in_versions(store, known, feed))[1], whole)


def test_months_are_restated(spark):
    versions = order_versions(orders(spark, (1, JAN, 100.0), (3, FEB, None), (4, None, 5.0)), spark.createDataFrame(FEED, ORDER_FEED))
    rows = {r.month.month: tuple(r)[1:] for r in monthly_revenue_restatement(versions).collect()}
    # January closed with order 1 at 130; since then it moved to February, and order 2 came in at the very instant of closing.
    assert rows == {1: (1, 130.0, 1, 40.0), 2: (2, 130.0, 2, 130.0)}


def test_rejected_parents_reject_their_children(spark, scratch_dir):
    rows = {
        "customers": [(1, "Ann", None), (2, "x" * 26, None), (3, "y" * 25 + "   ", None)],
        "restaurants": [(1, "Hut", "Pune", None), (2, "Hut", "z" * 16, "h" * 56), (1, "Hut", "Pune", None)],
        "riders": [(1, None, None)],
        "food_orders": [
            (10, 1, 1, "Dosa", JAN, 1, "Completed", 1.0),
            (10, 1, 1, "Dosa", JAN, 1, "Completed", 1.0),
            (11, 2, 2, "Dosa", JAN, 1, "Completed", 1.0),
            (12, 3, 2, "Dosa", JAN, 1, "s" * 26, 1.0),
            (13, None, None, None, None, None, None, None),
        ],
        "deliveries": [(20, 10, "Delivered", 5, 1), (21, 11, "Delivered", 5, 9), (22, 10, "Delivered", 5, 9), (23, None, None, None, None)],
    }
    sources = {name: spark.createDataFrame(rows[name], schema) for name, schema in TYPED_TABLES.items()}
    store = TableStore(spark, "valid_test", scratch_dir)
    found = sorted(tuple(r) for r in load_valid_tables(sources, store).collect())
    assert found == [
        ("customers", 2, "length", "customer_name"),
        ("deliveries", 21, "reference", "order_id"),
        ("deliveries", 22, "reference", "rider_id"),
        ("food_orders", 10, "key", "order_id"),
        ("food_orders", 11, "reference", "customer_id"),
        ("food_orders", 12, "length", "order_status"),
        ("restaurants", 1, "key", "restaurant_id"),
        ("restaurants", 2, "length", "city"),
    ]
    for name, df in sources.items():
        both = store.read(name).unionByName(store.read(f"{name}_rejected").select(*df.columns))
        assert_same_bag(spark_rows(both)[1], spark_rows(df)[1])


def test_loading_sets_each_row_aside_once(spark, sf0001, scratch_dir):
    sources = {name: Tables(spark, sf0001)[name] for name in TYPED_TABLES}
    folder = checkpoint_folder(spark)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    load_valid_tables(sources, TableStore(spark, "set_aside_once", scratch_dir))
    aside = sum(spark.read.parquet(f"{folder}/{new}").count() for new in set(os.listdir(folder)) - before)
    assert aside < 1.5 * sum(df.count() for df in sources.values())
