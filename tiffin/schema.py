"""Declared schemas of the food-delivery tables.

Every table has one primary key; every other column is nullable. Ids are
64-bit, times of day are whole seconds since midnight (0 to 86399) held as
``int``, and money is ``double`` with two decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("reg_date", DateType()),
)

RESTAURANTS = _struct(
    ("restaurant_id", LongType()),
    ("restaurant_name", StringType()),
    ("city", StringType()),
    ("opening_hours", StringType()),
)

RIDERS = _struct(
    ("rider_id", LongType()),
    ("rider_name", StringType()),
    ("sign_up", DateType()),
)

FOOD_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("restaurant_id", LongType()),
    ("order_item", StringType()),
    ("order_date", DateType()),
    ("order_time", IntegerType()),
    ("order_status", StringType()),
    ("total_amount", DoubleType()),
)

DELIVERIES = _struct(
    ("delivery_id", LongType()),
    ("order_id", LongType()),
    ("delivery_status", StringType()),
    ("delivery_time", IntegerType()),
    ("rider_id", LongType()),
)

# Raw order lines as restaurant tablets send them: every order field is text.
ORDER_FEED = _struct(
    ("feed_line", LongType()),
    ("received_at", TimestampType()),
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("restaurant_id", StringType()),
    ("order_item", StringType()),
    ("order_date", StringType()),
    ("order_time", StringType()),
    ("order_status", StringType()),
    ("total_amount", StringType()),
)

# The five typed tables, in load order.
TYPED_TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "riders": RIDERS,
    "food_orders": FOOD_ORDERS,
    "deliveries": DELIVERIES,
}

ALL_TABLES: dict[str, StructType] = {**TYPED_TABLES, "order_feed": ORDER_FEED}

PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "riders": "rider_id",
    "food_orders": "order_id",
    "deliveries": "delivery_id",
    "order_feed": "feed_line",
}

# (child table, child column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("food_orders", "customer_id", "customers", "customer_id"),
    ("food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("deliveries", "order_id", "food_orders", "order_id"),
    ("deliveries", "rider_id", "riders", "rider_id"),
]

# Declared VARCHAR lengths, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"customer_name": 25},
    "restaurants": {"restaurant_name": 55, "city": 15, "opening_hours": 55},
    "riders": {"rider_name": 55},
    "food_orders": {"order_item": 55, "order_status": 25},
    "deliveries": {"delivery_status": 35},
}

# The exact status spellings the business uses.
ORDER_STATUSES = ("Completed", "Cancelled", "Not Fulfilled", "Pending")
DELIVERY_STATUSES = ("Delivered", "Not Delivered")
DELIVERED = "Delivered"
