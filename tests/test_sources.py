"""Loading, storing and replacing tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same_bag, spark_rows
from tiffin.schema import TYPED_TABLES
from tiffin.plans import riders as ri
from tiffin.sources.catalog import (
    StoredTables,
    TableStore,
    append_partial_rows,
    create_tables,
    import_tables,
    reset_tables,
)
from tiffin.sources.csvfiles import read_csv_table
from tiffin.sources.tables import SchemaMismatch, Tables, scan_table


def fresh_store(spark, name="food_delivery_test"):
    return TableStore(spark, name, tempfile.mkdtemp(prefix="tiffin-store-"))


def test_import_counts_match_sources_and_repeat(spark, sf0001):
    store = fresh_store(spark)
    first = dict(import_tables(spark, sf0001, store).collect())
    t = Tables(spark, sf0001)
    assert first == {name: t[name].count() for name in TYPED_TABLES}
    second = dict(import_tables(spark, sf0001, store).collect())
    assert second == first
    stored = spark.table(store.qualified("food_orders"))
    assert_same_bag(spark_rows(stored)[1], spark_rows(t.orders)[1])


def test_import_fails_on_a_schema_mismatch_before_writing(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tiffin-bad-")
    for name in TYPED_TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "riders":
            df = df.withColumn("rider_id", F.col("rider_id").cast("string"))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    store = fresh_store(spark, "food_delivery_bad")
    with pytest.raises(SchemaMismatch):
        import_tables(spark, folder, store)
    assert os.listdir(store.root) == []


def test_scan_table_is_whole_and_unchanged(spark, sf0001):
    got = scan_table(spark, sf0001, "deliveries")
    raw = spark.read.parquet(os.path.join(sf0001, "deliveries.parquet"))
    assert got.schema == raw.schema and got.count() == raw.count()
    with pytest.raises(KeyError):
        scan_table(spark, sf0001, "menus")


def test_store_replaces_and_appends(spark):
    store = fresh_store(spark)
    create_tables(store)
    assert spark.table(store.qualified("customers")).count() == 0
    rows = spark.createDataFrame([(1, 7, 3)], "order_id long, customer_id long, restaurant_id long")
    out = append_partial_rows(store, "food_orders", rows)
    assert [tuple(r) for r in out.collect()] == [(1, 7, 3, None, None, None, None, None)]
    assert out.schema == TYPED_TABLES["food_orders"]
    old = store.read("food_orders")
    store.write("food_orders", old.where("order_id = -1"))
    assert store.read("food_orders").count() == 0
    assert old.count() == 1  # a reader of the previous version keeps its rows
    reset_tables(store)
    reset_tables(store)
    assert spark.table(store.qualified("food_orders")).count() == 0
    with pytest.raises(SchemaMismatch):
        append_partial_rows(store, "food_orders", spark.createDataFrame([(1, "x")], "order_id long, colour string"))


def test_read_csv_table_types_times_and_fails_fast(spark):
    folder = tempfile.mkdtemp(prefix="tiffin-csv-")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as f:
        # Made-up delivery rows for the test.
        f.write("delivery_id,order_id,delivery_status,delivery_time,rider_id\n")
        f.write("1,10,Delivered,00:14:59,100\n2,11,Not Delivered,,101\n")
    rows = read_csv_table(spark, good, "deliveries").collect()
    assert [tuple(r) for r in rows] == [(1, 10, "Delivered", 899, 100), (2, 11, "Not Delivered", None, 101)]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as f:
        f.write("delivery_id,order_id,delivery_status,delivery_time,rider_id\n1,10,Delivered,25:10:00,100\n")
    with pytest.raises(Exception, match="HH:MM:SS"):
        read_csv_table(spark, bad, "deliveries").collect()


def test_bucketed_facts_join_without_a_shuffle(spark, sf0001):
    store = fresh_store(spark, "food_delivery_bucketed")
    import_tables(spark, sf0001, store, order_buckets=4).collect()
    stored = StoredTables(store)
    plain = Tables(spark, sf0001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ri.delivery_durations(stored.orders, stored.deliveries)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(order_id" not in plan
        want = ri.delivery_durations(plain.orders, plain.deliveries)
        assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    extra = spark.createDataFrame([(1, 2, 3)], "order_id long, customer_id long, restaurant_id long")
    before = stored.orders.count()
    assert append_partial_rows(store, "food_orders", extra).count() == before + 1


def test_publishing_reads_the_schema_of_the_files_once(spark, scratch_dir):
    store = TableStore(spark, "publish_test", scratch_dir)
    rows = spark.createDataFrame([(1, None, "a"), (None, 2.5, None)], "`order id` long, amount double, `ti``ck` string")
    location = store.stage("made_up", rows)
    spark.sparkContext.setJobGroup("publishing", "publishing")
    published = store.publish("made_up", location)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("publishing")) == 1
    table = spark.table(store.qualified("made_up"))
    assert table.schema == published.schema == rows.schema
    assert sorted(map(str, table.collect())) == sorted(map(str, rows.collect()))
