"""One clean, wide row per order, as the base for further analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.timeofday import wrapped_minutes


def tidy(text: Column | str) -> Column:
    """Lower-case text without outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def _outcomes(deliveries: DataFrame) -> DataFrame:
    """Per order: its delivery attempts, and the first of them that was delivered."""
    success = tidy("delivery_status") == "delivered"
    first = F.min(F.when(success, F.struct("delivery_id", "rider_id", "delivery_time")))
    attempts = deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id", "delivery_id").agg(first.alias("first"))
    # Copies of a delivery are one attempt by now.
    return attempts.groupBy("order_id").agg(F.count("*").alias("attempts"), F.min("first").alias("first"))


def order_facts(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every order once, with its customer, restaurant and delivery outcome.

    No order is lost, whatever else is missing. Deliveries shrink to one row
    per order before they are joined, so attempts never multiply orders. Of
    several successful deliveries the one with the smallest id counts. A
    customer or restaurant with a large share of the orders makes one join
    partition large, which adaptive execution splits.
    """
    places = restaurants.select("restaurant_id", "restaurant_name", tidy("city").alias("city"))
    wide = (
        orders.dropDuplicates(["order_id"])
        .join(_outcomes(deliveries), "order_id", "left")
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
        .join(places, "restaurant_id", "left")
    )
    return wide.select(
        "order_id",
        "customer_id",
        "customer_name",
        "restaurant_id",
        "restaurant_name",
        "city",
        tidy("order_item").alias("dish"),
        tidy("order_status").alias("status"),
        "order_date",
        "order_time",
        "total_amount",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("first").isNotNull().alias("delivered"),
        F.col("first.rider_id").alias("rider_id"),
        wrapped_minutes(F.col("order_time"), F.col("first.delivery_time")).alias("delivery_minutes"),
    )


ORDER_FACT_TABLE_SQL = """
WITH d AS (SELECT DISTINCT *, lower(trim(delivery_status, ' ')) = 'delivered' AS ok FROM deliveries WHERE order_id IS NOT NULL),
first AS (SELECT * FROM d WHERE ok QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id) = 1),
tries AS (SELECT order_id, count(DISTINCT delivery_id) AS attempts FROM d GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_name, o.restaurant_id, r.restaurant_name,
       nullif(lower(trim(r.city, ' ')), '') AS city, nullif(lower(trim(o.order_item, ' ')), '') AS dish,
       nullif(lower(trim(o.order_status, ' ')), '') AS status, o.order_date, o.order_time, o.total_amount,
       coalesce(t.attempts, 0) AS attempts, f.order_id IS NOT NULL AS delivered, f.rider_id,
       ((f.delivery_time - o.order_time + 86400) % 86400) / 60.0::DOUBLE AS delivery_minutes
FROM (SELECT DISTINCT * FROM food_orders) o LEFT JOIN tries t USING (order_id) LEFT JOIN first f ON f.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id
"""
