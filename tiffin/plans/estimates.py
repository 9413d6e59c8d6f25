"""Samples and approximate statistics.

Quantiles use ``percentile_approx``, a Greenwald-Khanna summary with rank
error ``1 / accuracy`` that merges partial summaries map-side, so a rider
with a third of the deliveries costs one summary per task instead of one
task sorting all of that rider's values.

Distinct customers per restaurant and month are counted exactly by default.
Spark's HyperLogLog++ keeps a dense register array per group (about 13 KB at
1% error) however few customers the group has; with one group per
restaurant and month, most of them small, those buffers outweigh the data.
Counting distinct (restaurant, month, customer) triples in two aggregation
steps shuffles at most one row per triple and per task, and is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import SECONDS_PER_DAY, month_start
from tiffin.plans.behaviour import distinct_orders
from tiffin.schema import DELIVERED

# percentile_approx accuracy: the rank error is at most 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

_TWO_POW_63 = float(2**63)


def keep_with_probability(key: F.Column, fraction: float, seed: int) -> F.Column:
    """True for a pseudo-random ``fraction`` of keys, decided by a seeded hash.

    The decision depends only on the key and the seed, not on partitioning
    or row order, so a rerun (or a retried task) keeps exactly the same rows.
    """
    h = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return (h.cast("double") / F.lit(_TWO_POW_63)) < F.lit(float(fraction))


def sample_orders_by_city(
    orders: DataFrame, restaurants: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each order kept independently with probability ``fraction``, with its city.

    The sample is taken before de-duplication and the restaurant join, so
    only sampled orders are shuffled.
    """
    sampled = orders.where(keep_with_probability(F.col("order_id"), fraction, seed)).dropDuplicates(["order_id"])
    return sampled.join(restaurants.select("restaurant_id", "city"), "restaurant_id").select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "city",
        "order_item",
        "order_date",
        "order_time",
        "order_status",
        "total_amount",
    )


def approx_delivery_minutes_quantiles(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per rider: value count, approximate median and 90th percentile of delivery minutes."""
    d = (
        deliveries.where((F.col("delivery_status") == F.lit(DELIVERED)) & F.col("rider_id").isNotNull())
        .dropDuplicates(["delivery_id"])
        .select("order_id", "delivery_time", "rider_id")
    )
    o = distinct_orders(orders).select("order_id", "order_time")
    minutes = F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY)) / F.lit(60.0)
    pairs = d.join(o, "order_id").select("rider_id", minutes.alias("m")).where(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        pairs.groupBy("rider_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("rider_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_customers(orders: DataFrame, method: str = "exact") -> DataFrame:
    """Per restaurant and month: the number of distinct customers.

    ``method`` "exact" counts distinct triples in two aggregation steps (see
    the module notes); "sketch" uses HyperLogLog++ with ``DISTINCT_RSD``
    relative error, which pays off only for few, large groups.
    """
    o = orders.where(
        F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("restaurant_id", month_start(F.col("order_date")).alias("month"), "customer_id")
    if method == "sketch":
        return o.groupBy("restaurant_id", "month").agg(
            F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("customers")
        )
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    return (
        o.groupBy("restaurant_id", "month", "customer_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("restaurant_id", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def approx_city_order_value_median(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city: the count of order amounts and their approximate median."""
    o = distinct_orders(orders).select("restaurant_id", "total_amount").where(F.col("total_amount").isNotNull())
    j = o.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", 0.5, QUANTILE_ACCURACY).alias("median"),
    )


# The exact distinct counts, in SQL over the whole table.
APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS customers
FROM food_orders
WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""
