"""Streams survive stops, restarts and replayed batches without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same_bag, spark_rows
from tiffin.plans.sales import time_slots_labelled
from tiffin.sources.feed import ingest_order_feed, latest_versions
from tiffin.sources.tables import Tables
from tiffin.streaming import jobs as sj


def split_into_files(src_folder: str, table: str, parts: int, order_by: str | None = None) -> tuple[str, list[str]]:
    """Copy one table into ``parts`` files in a new folder; return the folder and file names in order."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    if order_by:
        data = data.sort_by(order_by)
    folder = tempfile.mkdtemp(prefix="tiffin-stream-src-")
    staged = tempfile.mkdtemp(prefix="tiffin-stream-staged-")
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), os.path.join(staged, name))
        names.append(name)
    return folder, [os.path.join(staged, n) for n in names]


def release(folder: str, files: list[str]) -> None:
    """Make staged files visible to the stream source by moving them into its folder."""
    for f in files:
        os.replace(f, os.path.join(folder, os.path.basename(f)))


def drop_last_commit(checkpoint: str) -> None:
    """Forget the newest batch commit, as if the job died right after writing its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max((int(n) for n in os.listdir(commits) if n.isdigit()), default=None)
    if last is not None:
        os.remove(os.path.join(commits, str(last)))
        crc = os.path.join(commits, f".{last}.crc")
        if os.path.exists(crc):
            os.remove(crc)


@pytest.fixture()
def dirs():
    return tempfile.mkdtemp(prefix="tiffin-sink-"), tempfile.mkdtemp(prefix="tiffin-ckpt-")


def test_time_slot_counts_resume(spark, sf0001, dirs):
    sink, ckpt = dirs
    folder, files = split_into_files(sf0001, "food_orders", 6)
    release(folder, files[:3])
    sj.run_time_slot_counts(spark, folder, sink, ckpt, files_per_batch=1)
    drop_last_commit(ckpt)
    release(folder, files[3:])
    sj.run_time_slot_counts(spark, folder, sink, ckpt, files_per_batch=2)
    got = sj.time_slot_counts_result(spark, sink)
    want = time_slots_labelled(Tables(spark, sf0001).orders)
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])


def test_delivery_status_counts_each_delivery_once(spark, sf0001, dirs):
    sink, ckpt = dirs
    # Sorting by hand-over time spreads the copies of one delivery over different files.
    folder, files = split_into_files(sf0001, "deliveries", 5, order_by="delivery_time")
    release(folder, files[:2])
    sj.run_delivery_status_counts(spark, folder, sink, ckpt, files_per_batch=1)
    release(folder, files[2:])
    sj.run_delivery_status_counts(spark, folder, sink, ckpt, files_per_batch=1)
    got = sj.delivery_status_counts_result(spark, sink)
    d = Tables(spark, sf0001).deliveries
    want = d.groupBy("delivery_status").agg(F.countDistinct("delivery_id").alias("n"))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    assert d.count() > d.select("delivery_id").distinct().count()


def test_order_feed_ingest_restart_exactly_once(spark, sf0001, dirs):
    sink, ckpt = dirs
    quarantine = tempfile.mkdtemp(prefix="tiffin-quarantine-")
    folder, files = split_into_files(sf0001, "order_feed", 4, order_by="feed_line")
    release(folder, files[:2])
    sj.run_order_feed_ingest(spark, folder, sink, quarantine, ckpt, files_per_batch=1)
    drop_last_commit(ckpt)
    release(folder, files[2:])
    sj.run_order_feed_ingest(spark, folder, sink, quarantine, ckpt, files_per_batch=1)
    valid, rejected = ingest_order_feed(Tables(spark, sf0001).feed)
    got_valid = sj.order_feed_sink_result(spark, sink)
    got_rejected = sj.quarantine_sink_result(spark, quarantine)
    assert_same_bag(spark_rows(got_valid)[1], spark_rows(valid)[1])
    assert_same_bag(spark_rows(got_rejected)[1], spark_rows(rejected)[1])
    assert got_valid.select("feed_line").distinct().count() == got_valid.count()


def test_daily_revenue_applies_corrections_across_batches(spark, sf0001, dirs):
    sink, ckpt = dirs
    folder, files = split_into_files(sf0001, "order_feed", 5, order_by="feed_line")
    release(folder, files[:2])
    sj.run_restaurant_daily_revenue(spark, folder, sink, ckpt, files_per_batch=1)
    release(folder, files[2:])
    sj.run_restaurant_daily_revenue(spark, folder, sink, ckpt, files_per_batch=1)
    got = sj.restaurant_daily_revenue_result(spark, sink)
    valid, _ = ingest_order_feed(Tables(spark, sf0001).feed)
    current = latest_versions(valid).where(F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull())
    want = current.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("total_amount").cast("decimal(18,2)")), F.lit(0)).cast("double").alias("revenue"),
    )
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])


def test_landing_folder_with_any_file_names(spark, sf0001, dirs):
    sink, ckpt = dirs
    folder, files = split_into_files(sf0001, "food_orders", 3)
    for i, f in enumerate(files):
        os.replace(f, os.path.join(folder, f"part-{i:05d}.parquet"))
    sj.run_time_slot_counts(spark, folder, sink, ckpt, files_per_batch=1, all_files=True)
    got = sj.time_slot_counts_result(spark, sink)
    want = time_slots_labelled(Tables(spark, sf0001).orders)
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
