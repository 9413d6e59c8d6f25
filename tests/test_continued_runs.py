"""Jobs that go on from earlier runs: streams with kept state, and the stored orders table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tiffin import jobs
from tiffin.operators.quality import clean_nulls
from tiffin.schema import ORDER_FEED, TYPED_TABLES
from tiffin.sources.catalog import TableStore
from tiffin.streaming import jobs as streams


def feed_line(number: int, order: str, amount: str | None) -> tuple:
    """An invented feed line; without an amount it carries the three ids alone."""
    at = dt.datetime(2025, 12, 31, 12, 0, number)
    rest = ("Soup", "2025-12-31", "12:00:00", "Completed", amount) if amount else (None,) * 5
    return (number, at, order, "1", "2", *rest)


def write_feed(spark, folder: str, lines: list[tuple]) -> None:
    spark.createDataFrame(lines, ORDER_FEED).write.mode("append").parquet(f"{folder}/order_feed.parquet")


def test_streams_read_folders_of_part_files_and_resume(spark, sf0001, scratch_dir):
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet")
    target = os.path.join(scratch_dir, "food_orders.parquet")
    first = orders.where("order_id % 2 = 0")
    first.repartition(3).write.parquet(target)
    state = os.path.join(scratch_dir, "state")
    total = lambda df: df.agg(F.sum("order_count")).first()[0]
    assert total(streams.stream_time_slot_counts_job(spark, scratch_dir, state)) == first.count()
    orders.where("order_id % 2 <> 0").repartition(2).write.mode("append").parquet(target)
    again = streams.stream_time_slot_counts_job(spark, scratch_dir, state)
    assert set(map(tuple, again.collect())) == set(map(tuple, jobs.time_slots_labelled_job(spark, sf0001).select(*again.columns).collect()))


def test_huge_amount_is_summed_by_stream_and_report(spark, scratch_dir):
    write_feed(spark, scratch_dir, [feed_line(1, "1", "100000000000000000000.00"), feed_line(2, "2", "12.50")])
    assert streams.stream_restaurant_daily_revenue_job(spark, scratch_dir).first()["revenue"] == 1e20
    spark.createDataFrame([], TYPED_TABLES["food_orders"]).write.parquet(f"{scratch_dir}/food_orders.parquet")
    merged = jobs.merge_order_feed_job(spark, scratch_dir)
    merged.write.mode("append").parquet(f"{scratch_dir}/food_orders.parquet")
    assert jobs.monthly_sales_trend_job(spark, scratch_dir).count() == 1


def test_merges_and_appends_build_on_the_stored_table(spark, sf0001, scratch_dir):
    store = TableStore(spark, "continued_runs", f"{scratch_dir}/store")
    known = jobs.merge_order_feed_job(spark, sf0001, store).select("order_id")
    before = {r[0] for r in known.collect()}
    other, third = (os.path.join(scratch_dir, name) for name in ("other", "third"))
    write_feed(spark, other, [feed_line(1, "900000000001", None), feed_line(2, "900000000002", "5.00")])
    write_feed(spark, third, [feed_line(1, "900000000003", "7.00")])
    for folder in (other, third):
        spark.createDataFrame([], TYPED_TABLES["food_orders"]).write.parquet(f"{folder}/food_orders.parquet")
    jobs.append_partial_orders_job(spark, other, store)
    jobs.merge_order_feed_job(spark, third, store)
    stored = {r[0] for r in spark.table("continued_runs.food_orders").select("order_id").collect()}
    assert stored == before | {900000000001, 900000000003}


def test_reset_leaves_empty_tables_and_can_be_repeated(spark, sf0001, scratch_dir):
    expected = {(name, len(schema.fields), 0) for name, schema in TYPED_TABLES.items()}
    assert {tuple(r) for r in jobs.reset_tables_job(spark, sf0001).collect()} == expected
    store = TableStore(spark, "reset_twice", f"{scratch_dir}/store")
    for _ in range(2):
        assert {tuple(r) for r in jobs.reset_tables_job(spark, sf0001, store).collect()} == expected


def test_not_a_number_is_not_null(spark):
    rows = spark.createDataFrame([(1, float("nan")), (2, None)], "id int, amount double")
    assert [r.id for r in clean_nulls(rows, ["amount"], {}).collect()] == [1]


def test_every_restaurant_with_orders_gets_a_forecast(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/food_orders.parquet").where("restaurant_id is not null and order_date is not null")
    known = spark.read.parquet(f"{sf0001}/restaurants.parquet").join(orders, "restaurant_id", "left_semi").count()
    counts = jobs.demand_forecast_job(spark, sf0001).groupBy("restaurant_id").count()
    assert counts.count() == known and counts.where("count <> 28").count() == 0


def test_no_recommended_dish_was_ordered_in_another_spelling(spark, sf0001):
    plain = F.lower(F.trim("order_item")).alias("order_item")
    had = spark.read.parquet(f"{sf0001}/food_orders.parquet").select("customer_id", plain)
    advised = jobs.dish_recommendations_job(spark, sf0001).select("customer_id", plain)
    assert advised.count() > 0 and advised.join(had, ["customer_id", "order_item"], "left_semi").count() == 0
