"""Integrity audits of the five typed tables, bound to their declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators import quality
from tiffin.schema import (
    DELIVERED,
    DELIVERY_STATUSES,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    ORDER_STATUSES,
    PRIMARY_KEYS,
)

# Columns whose nulls the restaurant audit counts.
RESTAURANT_AUDIT_COLUMNS = ("restaurant_name", "city", "opening_hours")

# Default cleaning of orders: ids required, unknown text and zero amount filled in.
ORDER_REQUIRED = ("customer_id", "restaurant_id")
ORDER_DEFAULTS = {"order_item": "Unknown", "order_status": "Unknown", "total_amount": 0}


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return quality.primary_key_violations(tables, {n: PRIMARY_KEYS[n] for n in tables})


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return quality.foreign_key_violations(tables, FOREIGN_KEYS, PRIMARY_KEYS)


def audit_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    return quality.length_violations(tables, LENGTH_LIMITS, PRIMARY_KEYS)


def audit_status_values(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    return quality.status_value_audit(
        [
            ("food_orders", "order_status", orders, ORDER_STATUSES),
            ("deliveries", "delivery_status", deliveries, DELIVERY_STATUSES),
        ]
    )


def repeated_delivery_orders(deliveries: DataFrame) -> DataFrame:
    return quality.repeated_delivery_orders(deliveries, DELIVERED)


def dedup_summary(name: str, stored: DataFrame, clean: DataFrame) -> DataFrame:
    """``table_name, rows_in, rows_out, rows_removed`` from two one-row counts joined on the name."""
    rows_in = stored.groupBy().agg(F.count(F.lit(1)).alias("rows_in")).withColumn("table_name", F.lit(name))
    rows_out = clean.groupBy().agg(F.count(F.lit(1)).alias("rows_out")).withColumn("table_name", F.lit(name))
    return rows_in.join(rows_out, "table_name").select(
        "table_name", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")
    )


NULL_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE restaurant_name IS NULL OR city IS NULL OR opening_hours IS NULL) AS count
FROM restaurants
"""

CLEAN_NULLS_SQL = """
SELECT order_id, customer_id, restaurant_id, coalesce(order_item, 'Unknown') AS order_item,
       order_date, order_time, coalesce(order_status, 'Unknown') AS order_status,
       coalesce(total_amount, 0)::DOUBLE AS total_amount
FROM food_orders WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k}::BIGINT AS key_value, count(*) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in [
        ("customers", "customer_id"),
        ("restaurants", "restaurant_id"),
        ("riders", "rider_id"),
        ("food_orders", "order_id"),
        ("deliveries", "delivery_id"),
    ]
)

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'food_orders' AS child_table, 'customer_id' AS fk_column, o.order_id AS child_key, o.customer_id AS fk_value
FROM food_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'food_orders', 'restaurant_id', o.order_id, o.restaurant_id
FROM food_orders o WHERE o.restaurant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
UNION ALL
SELECT 'deliveries', 'order_id', d.delivery_id, d.order_id
FROM deliveries d WHERE d.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM food_orders o WHERE o.order_id = d.order_id)
UNION ALL
SELECT 'deliveries', 'rider_id', d.delivery_id, d.rider_id
FROM deliveries d WHERE d.rider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = d.rider_id)
"""

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k}::BIGINT AS key_value, '{c}' AS column_name, "
    f"length(rtrim({c}))::INTEGER AS length FROM {t} WHERE length(rtrim({c})) > {n}"
    for t, k, c, n in [
        ("customers", "customer_id", "customer_name", 25),
        ("restaurants", "restaurant_id", "restaurant_name", 55),
        ("restaurants", "restaurant_id", "city", 15),
        ("restaurants", "restaurant_id", "opening_hours", 55),
        ("riders", "rider_id", "rider_name", 55),
        ("food_orders", "order_id", "order_item", 55),
        ("food_orders", "order_id", "order_status", 25),
        ("deliveries", "delivery_id", "delivery_status", 35),
    ]
)

STATUS_VALUE_AUDIT_SQL = """
SELECT 'food_orders' AS table_name, 'order_status' AS column_name, order_status AS value, count(*) AS n_rows,
       coalesce(order_status IN ('Completed', 'Cancelled', 'Not Fulfilled', 'Pending'), false) AS is_canonical
FROM food_orders GROUP BY order_status
UNION ALL
SELECT 'deliveries', 'delivery_status', delivery_status, count(*),
       coalesce(delivery_status IN ('Delivered', 'Not Delivered'), false)
FROM deliveries GROUP BY delivery_status
"""

DEDUPLICATE_TABLES_SQL = """
SELECT 'food_orders' AS table_name, (SELECT count(*) FROM food_orders) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders)) AS rows_out,
       (SELECT count(*) FROM food_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders)) AS rows_removed
UNION ALL
SELECT 'deliveries', (SELECT count(*) FROM deliveries),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)),
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
"""

REPEATED_DELIVERY_ORDERS_SQL = """
SELECT order_id, count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT delivery_id) FILTER (WHERE delivery_status = 'Delivered') AS n_delivered
FROM deliveries WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT delivery_id) >= 2
"""

SCAN_TABLE_SQL = "SELECT * FROM food_orders"

IMPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["customers", "restaurants", "riders", "food_orders", "deliveries"]
)
