"""Rider reports: delivery durations, earnings, ratings and speed.

A delivery row carries a time of day but no date, so a duration is the
hand-over time minus the order time modulo one day. Durations come from
joining delivered rows to order rows on ``order_id``; both facts are
shuffled on that near-unique key. Per-rider means are kept as exact
(seconds, count) pairs until the final division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import SECONDS_PER_DAY, money_sum, month_label, time_difference, to_double
from tiffin.operators.lineage import materialize
from tiffin.schema import DELIVERED


def delivery_attempts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every (order row, delivery row) pair, whatever its status; ``delivered`` marks the 'Delivered' ones.

    ``delivered_pairs`` and ``rider_earnings`` take it as ``attempts`` when it is already at hand.
    """
    o = orders.select("order_id", "order_date", "order_time", "total_amount")
    d = deliveries.where(F.col("order_id").isNotNull()).select(
        "order_id", "delivery_time", "rider_id", (F.col("delivery_status") == F.lit(DELIVERED)).alias("delivered")
    )
    return o.join(d, "order_id")


def delivered_pairs(orders: DataFrame, deliveries: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Every (order row, 'Delivered' row) pair with both times and the rider.

    The reports on durations, ratings and speed all start from it. They take
    it as ``pairs`` when it is already at hand, which spares them the join.
    """
    return (
        (attempts or delivery_attempts(orders, deliveries))
        .where("delivered")
        .select("order_id", "order_time", "delivery_time", "rider_id")
    )


def _wrapped_seconds() -> F.Column:
    return F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY))


def delivery_durations(orders: DataFrame, deliveries: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per (order row, 'Delivered' row) pair with its durations.

    ``time_difference`` is the signed seconds, negative across midnight;
    ``time_difference_insec`` is the elapsed time wrapped to one day and, as
    the established report has it, in **minutes** despite its name.
    """
    return (pairs or delivered_pairs(orders, deliveries)).select(
        "order_id",
        "order_time",
        "delivery_time",
        "rider_id",
        time_difference(F.col("order_time"), F.col("delivery_time")).alias("time_difference"),
        (_wrapped_seconds() / F.lit(60.0)).alias("time_difference_insec"),
    )


def _rider_seconds(pairs: DataFrame) -> DataFrame:
    """Per rider (null is one rider): pair count, wrapped-second sum and count."""
    return (
        pairs.withColumn("secs", _wrapped_seconds())
        .groupBy("rider_id")
        .agg(F.sum("secs").alias("secs"), F.count("secs").alias("n"))
    )


def _mean_minutes(secs: F.Column, n: F.Column) -> F.Column:
    return F.when(n > 0, secs.cast("double") / (n * F.lit(60)).cast("double"))


def rider_average_delivery_time(orders: DataFrame, deliveries: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Each rider's mean wrapped minutes over delivered pairs; null if none has a time."""
    per = _rider_seconds(pairs or delivered_pairs(orders, deliveries))
    return per.select("rider_id", _mean_minutes(F.col("secs"), F.col("n")).alias("avg_time"))


def rider_efficiency(orders: DataFrame, deliveries: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """One row: the lowest and highest per-rider mean minutes, without rider ids.

    ``means`` is ``rider_average_delivery_time`` when it is already at hand.
    """
    means = means or rider_average_delivery_time(orders, deliveries)
    return means.agg(F.min("avg_time").alias("min"), F.max("avg_time").alias("max"))


def fastest_slowest_riders(orders: DataFrame, deliveries: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """The riders at the lowest and highest mean, tagged 'fastest' or 'slowest', ties kept.

    The per-rider means are written once, or given as ``means``; the two
    extremes are one aggregate row over them, brought to the driver as two
    numbers and applied as literal filters.
    """
    means = means or materialize(rider_average_delivery_time(orders, deliveries), "rider-means")
    ext = means.agg(F.min("avg_time").alias("lo"), F.max("avg_time").alias("hi")).first()
    if ext["lo"] is None:
        return means.where(F.lit(False)).select("rider_id", "avg_time", F.lit("fastest").alias("extreme"))
    fastest = means.where(F.col("avg_time") == F.lit(ext["lo"])).withColumn("extreme", F.lit("fastest"))
    slowest = means.where(F.col("avg_time") == F.lit(ext["hi"])).withColumn("extreme", F.lit("slowest"))
    return fastest.unionByName(slowest)


def rider_ratings(
    orders: DataFrame, deliveries: DataFrame, fast: float = 15, slow: float = 20, pairs: DataFrame | None = None
) -> DataFrame:
    """Delivered pairs per rider and star tier.

    Under ``fast`` minutes is '5-star', ``fast`` to ``slow`` inclusive is
    '4-star', anything else '3-star', a missing time included. Tiers are
    decided on whole seconds, so the boundaries are exact.
    """
    secs = _wrapped_seconds()
    stars = (
        F.when(secs < F.lit(fast * 60), F.lit("5-star"))
        .when(secs.between(F.lit(fast * 60), F.lit(slow * 60)), F.lit("4-star"))
        .otherwise(F.lit("3-star"))
    )
    return (
        (pairs or delivered_pairs(orders, deliveries))
        .groupBy("rider_id", stars.alias("stars"))
        .agg(F.count(F.lit(1)).alias("total_stars"))
        .orderBy(F.col("rider_id").asc_nulls_last(), F.col("total_stars").desc())
    )


def rider_earnings(
    orders: DataFrame, deliveries: DataFrame, rate: float = 0.08, attempts: DataFrame | None = None
) -> DataFrame:
    """Revenue handled and commission per rider and 'MM-yy' month.

    Every delivery row counts whatever its status, so failed and repeated
    attempts earn too; the commission is unrounded.
    """
    per = (
        (attempts or delivery_attempts(orders, deliveries))
        .groupBy("rider_id", F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(money_sum("total_amount").alias("revenue"), F.min("order_date").alias("any_date"))
        .withColumn("month", month_label(F.col("any_date")))
        .groupBy("rider_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue = to_double(F.col("revenue"))
    return per.select("rider_id", "month", revenue.alias("revenue"), (revenue * F.lit(float(rate))).alias("rider_earning"))


_PAIRS_SQL = """
SELECT o.order_id, o.order_time, d.delivery_time, d.rider_id
FROM food_orders o JOIN deliveries d ON d.order_id = o.order_id
WHERE d.delivery_status = 'Delivered'
"""

DELIVERY_DURATIONS_SQL = f"""
SELECT order_id, order_time, delivery_time, rider_id,
       (delivery_time - order_time)::INTEGER AS time_difference,
       ((delivery_time - order_time + 86400) % 86400) / 60.0 AS time_difference_insec
FROM ({_PAIRS_SQL}) p
"""

RIDER_AVERAGE_DELIVERY_TIME_SQL = f"""
SELECT rider_id,
       CASE WHEN count(s) > 0 THEN sum(s)::DOUBLE / (60 * count(s))::DOUBLE END AS avg_time
FROM (SELECT rider_id, (delivery_time - order_time + 86400) % 86400 AS s FROM ({_PAIRS_SQL}) p) t
GROUP BY rider_id
"""

RIDER_EFFICIENCY_SQL = f"""
SELECT min(avg_time) AS min, max(avg_time) AS max FROM ({RIDER_AVERAGE_DELIVERY_TIME_SQL}) m
"""

FASTEST_SLOWEST_RIDERS_SQL = f"""
WITH m AS ({RIDER_AVERAGE_DELIVERY_TIME_SQL})
SELECT rider_id, avg_time, 'fastest' AS extreme FROM m WHERE avg_time = (SELECT min(avg_time) FROM m)
UNION ALL
SELECT rider_id, avg_time, 'slowest' AS extreme FROM m WHERE avg_time = (SELECT max(avg_time) FROM m)
"""

RIDER_RATINGS_SQL = f"""
SELECT rider_id,
       CASE WHEN s < 900 THEN '5-star' WHEN s BETWEEN 900 AND 1200 THEN '4-star' ELSE '3-star' END AS stars,
       count(*) AS total_stars
FROM (SELECT rider_id, (delivery_time - order_time + 86400) % 86400 AS s FROM ({_PAIRS_SQL}) p) t
GROUP BY 1, 2
"""

RIDER_EARNINGS_SQL = """
SELECT d.rider_id, strftime(o.order_date, '%m-%y') AS month,
       sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS revenue,
       sum(o.total_amount::DECIMAL(18,2))::DOUBLE * 0.08::DOUBLE AS rider_earning
FROM food_orders o JOIN deliveries d ON d.order_id = o.order_id
GROUP BY 1, 2
"""
