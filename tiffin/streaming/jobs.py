"""Streaming versions of the order, delivery and feed jobs.

Each ``*_stream`` function builds the streaming DataFrame; each ``run_*``
function runs it over everything available now with a given checkpoint and
sink, which is how a scheduled job (or a restart after a stop) uses it.
``*_result`` functions read the sink's current answer.

State lives in Spark's state store under the checkpoint folder: running
counts per slot and status, the ids of deliveries already counted, and the
current version of every order seen in the feed. All of it is kept by
built-in streaming operators in the JVM and keyed, so it is spread over the
shuffle partitions rather than held by one task. Late deliveries keep what has
arrived in files instead, since that is every order and delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import slot_label, wrapped_minutes
from tiffin.functions.money import money
from tiffin.schema import DELIVERED, DELIVERIES, FOOD_ORDERS, ORDER_FEED
from tiffin.sources.feed import VALID_FEED_SQL, ORDER_COLUMNS, quarantined_lines, type_feed, valid_lines
from tiffin.streaming.sinks import (
    batch_writer,
    current_values,
    read_batches,
    run_to_end,
    stream_state,
    table_stream,
)

# Time slots


def slot_counts_stream(orders: DataFrame) -> DataFrame:
    """Running order counts per two-hour slot label (update mode emits changed slots)."""
    return orders.groupBy(slot_label(F.col("order_time")).alias("time_slot")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def run_time_slot_counts(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    all_files: bool = False,
) -> None:
    orders = table_stream(spark, folder, "food_orders", FOOD_ORDERS, files_per_batch, all_files)
    counts = slot_counts_stream(orders)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def time_slot_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    changes = read_batches(spark, sink, _with_batch("time_slot string, order_count long"))
    return current_values(changes, ["time_slot"], ["order_count"])


# Delivery statuses


def delivery_status_counts_stream(deliveries: DataFrame) -> DataFrame:
    """Distinct deliveries per stored status value.

    ``dropDuplicates`` keeps every delivery id seen so far in the state
    store, so a copy arriving in a later batch is not counted again. The
    feed has no event time to bound that state with a watermark; use a
    disk-backed state store (RocksDB) for large histories.
    """
    return (
        deliveries.dropDuplicates(["delivery_id"])
        .groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_delivery_status_counts(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    all_files: bool = False,
) -> None:
    deliveries = table_stream(spark, folder, "deliveries", DELIVERIES, files_per_batch, all_files)
    counts = delivery_status_counts_stream(deliveries)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def delivery_status_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    changes = read_batches(spark, sink, _with_batch("delivery_status string, n long"))
    return current_values(changes, ["delivery_status"], ["n"])


# Order feed ingestion


def run_order_feed_ingest(
    spark: SparkSession,
    folder: str,
    valid_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    all_files: bool = False,
) -> None:
    """Type the feed stream; append valid rows to one sink and rejected lines to another.

    Each batch is typed once and written to both sinks under its batch id,
    so a replay after a stop rewrites the same two folders.
    """
    typed = type_feed(table_stream(spark, folder, "order_feed", ORDER_FEED, files_per_batch, all_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid_lines(batch).write.mode("overwrite").parquet(f"{valid_sink}/batch_id={batch_id}")
            quarantined_lines(batch).write.mode("overwrite").parquet(f"{quarantine_sink}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(typed.writeStream.foreachBatch(write), checkpoint)


def order_feed_sink_result(spark: SparkSession, valid_sink: str) -> DataFrame:
    schema = _with_batch(
        "feed_line long, received_at timestamp, order_id long, customer_id long, restaurant_id long, "
        "order_item string, order_date date, order_time int, order_status string, total_amount double"
    )
    return read_batches(spark, valid_sink, schema).drop("batch_id")


def quarantine_sink_result(spark: SparkSession, quarantine_sink: str) -> DataFrame:
    cols = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    schema = _with_batch(f"feed_line long, received_at timestamp, {cols}, failed_column string")
    return read_batches(spark, quarantine_sink, schema).drop("batch_id")


# Restaurant daily revenue from the feed, with corrections


def current_versions_stream(feed: DataFrame) -> DataFrame:
    """The current version of every order seen in the feed, as running state.

    A streaming ``max_by`` over (``received_at``, ``feed_line``) keeps one
    row of state per order in Spark's state store; in update mode each
    micro-batch emits the orders whose current version changed. Late lines
    are applied whenever they arrive, and an older line arriving after a
    newer one changes nothing.
    """
    valid = valid_lines(type_feed(feed)).select(
        "order_id",
        "received_at",
        "feed_line",
        "restaurant_id",
        "order_date",
        money("total_amount").alias("amount"),
    )
    return valid.groupBy("order_id").agg(
        F.max_by(F.struct("restaurant_id", "order_date", "amount"), F.struct("received_at", "feed_line")).alias("v")
    ).select("order_id", "v.restaurant_id", "v.order_date", "v.amount")


def run_restaurant_daily_revenue(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    all_files: bool = False,
) -> None:
    """Keep each order's current version and log every change to the sink."""
    feed = table_stream(spark, folder, "order_feed", ORDER_FEED, files_per_batch, all_files)
    versions = current_versions_stream(feed)
    run_to_end(versions.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def restaurant_daily_revenue_result(spark: SparkSession, sink: str) -> DataFrame:
    """Orders and revenue per restaurant and day over the current versions of all orders.

    A correction moves its order's whole contribution: only the latest
    logged version of each order counts. Amounts are summed exactly.
    """
    changes = read_batches(
        spark, sink, _with_batch("order_id long, restaurant_id long, order_date date, amount decimal(28,2)")
    )
    current = current_values(changes, ["order_id"], ["restaurant_id", "order_date", "amount"])
    return (
        current.where(F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("restaurant_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
        .select("restaurant_id", "order_date", "orders", "revenue")
    )


# Late deliveries from two streams


_ARRIVED = "order_id long, delivery_id long, party_id long, seconds int, batch_id long, side string"


def arrivals_stream(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with a time and completed deliveries in one stream, so that a batch holds what is new of both.

    ``party_id`` is an order's restaurant or a delivery's rider.
    """
    placed = orders.where("order_time is not null").select(
        "order_id",
        F.lit(None).cast("long").alias("delivery_id"),
        F.col("restaurant_id").alias("party_id"),
        F.col("order_time").alias("seconds"),
        F.lit("order").alias("side"),
    )
    handed = deliveries.where((F.col("delivery_status") == DELIVERED) & F.col("order_id").isNotNull() & F.col("delivery_time").isNotNull())
    return placed.unionByName(
        handed.select("order_id", "delivery_id", F.col("rider_id").alias("party_id"), F.col("delivery_time").alias("seconds"), F.lit("delivery").alias("side"))
    )


def late_deliveries(arrived: DataFrame, batch_id: int, limit_minutes: float = 20) -> DataFrame:
    """Deliveries that took more than ``limit_minutes`` and whose second half, delivery or order, came in batch ``batch_id``.

    ``arrived`` holds the arrivals of this and all earlier batches. Copies of
    a row count from the first one on, so a later copy reports nothing again.
    """
    if batch_id > 0:
        # Only orders with something new can be completed by this batch.
        new = arrived.where(F.col("batch_id") == batch_id).select("order_id").distinct()
        arrived = arrived.join(new, "order_id", "left_semi")
    placed = arrived.where("side = 'order'").groupBy("order_id").agg(
        F.first("party_id").alias("restaurant_id"), F.first("seconds").alias("order_time"), F.min("batch_id").alias("placed_in")
    )
    handed = arrived.where("side = 'delivery'").select(
        "order_id", "delivery_id", F.col("party_id").alias("rider_id"), F.col("seconds").alias("delivery_time"), F.col("batch_id").alias("handed_in")
    )
    both = handed.join(placed, "order_id").withColumn("minutes", wrapped_minutes(F.col("order_time"), F.col("delivery_time")))
    # Copies of a delivery have the same order, so they are already in one task.
    late = both.where(F.col("minutes") > limit_minutes).groupBy("order_id", "delivery_id").agg(
        *[F.first(c).alias(c) for c in ("restaurant_id", "rider_id", "minutes", "placed_in")], F.min("handed_in").alias("handed_in")
    )
    complete = late.where(F.greatest("placed_in", "handed_in") == batch_id)
    return complete.select("delivery_id", "order_id", "restaurant_id", "rider_id", "minutes")


def run_late_deliveries(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    limit_minutes: float = 20,
) -> None:
    """Report each late delivery as soon as both it and its order have arrived.

    Either side may come first and wait for the other for any time. What has
    arrived is kept in files beside the checkpoint and joined batch by batch,
    because a state store of all orders and deliveries outgrows memory. A
    batch reads all earlier arrivals, so few large batches cost least.
    """
    orders = table_stream(spark, folder, "food_orders", FOOD_ORDERS, files_per_batch)
    deliveries = table_stream(spark, folder, "deliveries", DELIVERIES, files_per_batch)
    arrived, report = f"{checkpoint}-arrived", batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.partitionBy("side").mode("overwrite").parquet(f"{arrived}/batch_id={batch_id}")
        report(late_deliveries(spark.read.schema(_ARRIVED).parquet(arrived), batch_id, limit_minutes), batch_id)

    run_to_end(arrivals_stream(orders, deliveries).writeStream.foreachBatch(write), checkpoint)


def late_deliveries_result(spark: SparkSession, sink: str) -> DataFrame:
    schema = _with_batch("delivery_id long, order_id long, restaurant_id long, rider_id long, minutes double")
    return read_batches(spark, sink, schema).drop("batch_id")


def _with_batch(ddl: str) -> str:
    return ddl + ", batch_id long"


# Jobs over a folder of tables: each runs its stream over all files it has not
# read yet and returns the sink's answer. ``state`` names the folder that keeps
# sink and checkpoint between calls; without one, a call starts afresh.


def stream_time_slot_counts_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    sink, checkpoint = stream_state(spark, "time-slot-counts", state)
    run_time_slot_counts(spark, base, sink, checkpoint)
    return time_slot_counts_result(spark, sink)


def stream_delivery_status_counts_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    sink, checkpoint = stream_state(spark, "delivery-status", state)
    run_delivery_status_counts(spark, base, sink, checkpoint)
    return delivery_status_counts_result(spark, sink)


def stream_order_feed_restart_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    sink, checkpoint = stream_state(spark, "order-feed", state)
    run_order_feed_ingest(spark, base, sink, f"{sink}-quarantine", checkpoint)
    return order_feed_sink_result(spark, sink)


def stream_restaurant_daily_revenue_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    sink, checkpoint = stream_state(spark, "daily-revenue", state)
    run_restaurant_daily_revenue(spark, base, sink, checkpoint)
    return restaurant_daily_revenue_result(spark, sink)


def stream_late_deliveries_job(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    sink, checkpoint = stream_state(spark, "late-deliveries", state)
    run_late_deliveries(spark, base, sink, checkpoint)
    return late_deliveries_result(spark, sink)


# What each stream's final answer must equal, in SQL over the whole tables.
STREAM_TIME_SLOT_COUNTS_SQL = """
SELECT CASE WHEN order_time IS NULL THEN NULL ELSE
         lpad(CAST(2 * ((order_time // 3600) // 2) AS VARCHAR), 2, '0') || ':00 - ' ||
         lpad(CAST((2 * ((order_time // 3600) // 2) + 2) % 24 AS VARCHAR), 2, '0') || ':00' END AS time_slot,
       count(*) AS order_count
FROM food_orders GROUP BY 1
"""

STREAM_DELIVERY_STATUS_COUNTS_SQL = """
SELECT delivery_status, count(DISTINCT delivery_id) AS n FROM deliveries GROUP BY delivery_status
"""

STREAM_ORDER_FEED_RESTART_SQL = VALID_FEED_SQL

STREAM_RESTAURANT_DAILY_REVENUE_SQL = f"""
WITH valid AS ({VALID_FEED_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, feed_line DESC) AS rn FROM valid
  ) x WHERE rn = 1
)
SELECT restaurant_id, order_date, count(*) AS orders,
       coalesce(sum(total_amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM latest WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_LATE_DELIVERIES_SQL = """
SELECT d.delivery_id, d.order_id, o.restaurant_id, d.rider_id, ((d.delivery_time - o.order_time + 86400) % 86400) / 60.0::DOUBLE AS minutes
FROM (SELECT DISTINCT * FROM deliveries) d JOIN (SELECT DISTINCT * FROM food_orders) o ON o.order_id = d.order_id
WHERE d.delivery_status = 'Delivered' AND (d.delivery_time - o.order_time + 86400) % 86400 > 1200
"""
