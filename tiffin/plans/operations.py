"""Operational reports on restaurants, riders and demand.

All of them start from each order and each delivery counted once, group by
small keys (restaurant, rider, day, month, hour) and let Spark combine the
groups map-side. Windows only ever run over one restaurant's active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import (
    SECONDS_PER_DAY,
    hour_of_day,
    money_sum,
    month_start,
    percent_2dp,
    to_double,
    weekday_number,
)
from tiffin.plans.behaviour import distinct_orders
from tiffin.operators.topk import rows_at_extreme
from tiffin.schema import DELIVERED, ORDER_STATUSES



def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def _distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["delivery_id"])


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per restaurant: its distinct customers and how many ordered there twice or more."""
    o = distinct_orders(orders, "restaurant_id", "customer_id")
    per = o.groupBy("restaurant_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def rider_daily_workload(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per rider and order date: attempts, successful deliveries and value delivered."""
    d = _distinct_deliveries(deliveries.where(F.col("rider_id").isNotNull())).select(
        "delivery_id", "order_id", "rider_id", "delivery_status"
    )
    o = distinct_orders(orders, "order_date").select("order_id", "order_date", "total_amount")
    ok = F.col("delivery_status") == F.lit(DELIVERED)
    return (
        d.join(o, "order_id")
        .groupBy("rider_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("delivered"),
            F.coalesce(money_sum(F.when(ok, F.col("total_amount"))), _zero()).alias("revenue"),
        )
        .withColumn("revenue", to_double(F.col("revenue")))
    )


def restaurant_rolling_revenue(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per restaurant and active day: the day's revenue and trailing ``days``-day totals.

    Days without orders count as zero inside the trailing range. The window
    is a range over day numbers within one restaurant's active days.
    """
    o = distinct_orders(orders, "restaurant_id", "order_date")
    daily = o.groupBy("restaurant_id", "order_date").agg(
        F.coalesce(money_sum("total_amount"), _zero()).alias("rev"), F.count(F.lit(1)).alias("n")
    )
    w = (
        Window.partitionBy("restaurant_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "restaurant_id",
        "order_date",
        to_double(F.col("rev")).alias("day_revenue"),
        to_double(F.sum("rev").over(w)).alias("revenue_7d"),
        F.sum("n").over(w).alias("orders_7d"),
    )


def weekday_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday) and hour of day."""
    o = distinct_orders(orders, "order_date", "order_time")
    return (
        o.groupBy(weekday_number(F.col("order_date")).alias("weekday"), hour_of_day(F.col("order_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(money_sum("total_amount"), _zero()).alias("revenue"))
        .withColumn("revenue", to_double(F.col("revenue")))
    )


def _delivered_once(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct 'Delivered' rows joined to distinct orders, with wrapped seconds."""
    d = _distinct_deliveries(deliveries.where(F.col("delivery_status") == F.lit(DELIVERED))).select(
        "delivery_id", "order_id", "delivery_time", "rider_id"
    )
    o = distinct_orders(orders).select("order_id", "restaurant_id", "order_date", "order_time")
    return d.join(o, "order_id").withColumn(
        "secs", F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY))
    )


def restaurant_delivery_sla(orders: DataFrame, deliveries: DataFrame, limit_minutes: int = 30) -> DataFrame:
    """Per restaurant and month: delivered orders and the share handed over within the limit."""
    pairs = _delivered_once(orders, deliveries).where(
        F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull() & F.col("secs").isNotNull()
    )
    return (
        pairs.groupBy("restaurant_id", month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(F.col("secs") <= F.lit(limit_minutes * 60)).alias("within_limit"),
        )
        .withColumn("sla_share", F.col("within_limit") / F.col("delivered"))
    )


def rider_cohort_speed(riders: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery minutes of riders grouped by sign-up month (null sign-up is a group)."""
    pairs = _delivered_once(orders, deliveries).where(F.col("secs").isNotNull())
    per_rider = pairs.groupBy("rider_id").agg(F.count(F.lit(1)).alias("n"), F.sum("secs").alias("secs"))
    joined = per_rider.join(riders.select("rider_id", "sign_up"), "rider_id")
    return joined.groupBy(month_start(F.col("sign_up")).alias("signup_month")).agg(
        F.count(F.lit(1)).alias("riders"),
        F.sum("n").alias("deliveries"),
        (F.sum("secs").cast("double") / (F.sum("n") * F.lit(60)).cast("double")).alias("avg_minutes"),
    )


def cancellation_rate_monthly(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per restaurant and month: orders, orders with no delivery row, and their percent."""
    o = distinct_orders(orders, "restaurant_id", "order_date").select("order_id", "restaurant_id", "order_date")
    seen = deliveries.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("seen", F.lit(True))
    j = o.join(seen, "order_id", "left")
    per = j.groupBy("restaurant_id", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("seen").isNull()).alias("not_delivered")
    )
    return per.withColumn("cancel_ratio", percent_2dp(F.col("not_delivered"), F.col("orders")))


def restaurant_menu_breadth(orders: DataFrame) -> DataFrame:
    """Per restaurant: orders, distinct dishes and the most-ordered dish (ties to the smallest text)."""
    o = distinct_orders(orders, "restaurant_id")
    per = o.groupBy("restaurant_id", "order_item").agg(F.count(F.lit(1)).alias("n"))
    key = F.when(F.col("order_item").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("order_item").alias("item")))
    return per.groupBy("restaurant_id").agg(
        F.sum("n").alias("orders"),
        F.count("order_item").alias("distinct_items"),
        F.min_by(F.col("order_item"), key).alias("top_item"),
    )


def revenue_rollup_city_restaurant(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders and revenue by year, city and restaurant with city, year and grand subtotals.

    Orders are first reduced to one row per restaurant and year, so the
    rollup expands only those rows. ``level`` tells subtotal rows from
    groups whose own key is null.
    """
    o = distinct_orders(orders).select("order_id", "restaurant_id", "order_date", "total_amount")
    per = o.groupBy("restaurant_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(money_sum("total_amount"), _zero()).alias("rev")
    )
    j = per.join(restaurants.select("restaurant_id", "city"), "restaurant_id")
    rolled = j.rollup("year", "city", "restaurant_id").agg(
        F.sum("n").alias("orders"), F.sum("rev").alias("revenue"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "restaurant")
        .when(F.col("gid") == 1, "city")
        .when(F.col("gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        "city",
        "restaurant_id",
        "orders",
        to_double(F.col("revenue")).alias("revenue"),
    )


# A simple opening-hours text: 'HH:MM-HH:MM', spaces allowed around the dash.
SIMPLE_HOURS_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]) *- *([01][0-9]|2[0-3]):([0-5][0-9])$"


def orders_outside_opening_hours(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders placed while their restaurant was closed, for simple opening hours.

    Open from the first time (inclusive) to the second (exclusive), past
    midnight when the second is earlier, always when they are equal.
    """
    h = F.trim(F.col("opening_hours"))
    simple = restaurants.where(h.rlike(SIMPLE_HOURS_PATTERN)).select(
        "restaurant_id",
        "opening_hours",
        (
            F.regexp_extract(h, SIMPLE_HOURS_PATTERN, 1).cast("int") * 3600
            + F.regexp_extract(h, SIMPLE_HOURS_PATTERN, 2).cast("int") * 60
        ).alias("open_s"),
        (
            F.regexp_extract(h, SIMPLE_HOURS_PATTERN, 3).cast("int") * 3600
            + F.regexp_extract(h, SIMPLE_HOURS_PATTERN, 4).cast("int") * 60
        ).alias("close_s"),
    )
    o = distinct_orders(orders, "order_time").select("order_id", "restaurant_id", "order_time")
    t, op, cl = F.col("order_time"), F.col("open_s"), F.col("close_s")
    is_open = (
        F.when(op == cl, F.lit(True))
        .when(op < cl, (t >= op) & (t < cl))
        .otherwise((t >= op) | (t < cl))
    )
    return o.join(simple, "restaurant_id").where(~is_open).select("order_id", "restaurant_id", "order_time", "opening_hours")


_DO_SQL = "(SELECT DISTINCT ON (order_id) * FROM food_orders)"
_DD_SQL = "(SELECT DISTINCT ON (delivery_id) * FROM deliveries)"

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH per AS (
  SELECT restaurant_id, customer_id, count(*) AS n FROM {_DO_SQL} o
  WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM per GROUP BY restaurant_id
"""

RIDER_DAILY_WORKLOAD_SQL = f"""
SELECT d.rider_id, o.order_date, count(*) AS attempts,
       count(*) FILTER (WHERE d.delivery_status = 'Delivered') AS delivered,
       coalesce(sum(o.total_amount::DECIMAL(18,2)) FILTER (WHERE d.delivery_status = 'Delivered'), 0)::DOUBLE AS revenue
FROM {_DD_SQL} d JOIN {_DO_SQL} o ON o.order_id = d.order_id
WHERE d.rider_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

RESTAURANT_ROLLING_REVENUE_SQL = f"""
WITH daily AS (
  SELECT restaurant_id, order_date, coalesce(sum(total_amount::DECIMAL(18,2)), 0) AS rev, count(*) AS n
  FROM {_DO_SQL} o WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, order_date, rev::DOUBLE AS day_revenue,
       (sum(rev) OVER w)::DOUBLE AS revenue_7d, (sum(n) OVER w)::BIGINT AS orders_7d
FROM daily
WINDOW w AS (PARTITION BY restaurant_id ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT isodow(order_date)::INTEGER AS weekday, (order_time // 3600)::INTEGER AS hour, count(*) AS orders,
       coalesce(sum(total_amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM {_DO_SQL} o WHERE order_date IS NOT NULL AND order_time IS NOT NULL GROUP BY 1, 2
"""

_DELIVERED_ONCE_SQL = f"""
SELECT d.rider_id, o.restaurant_id, o.order_date,
       (d.delivery_time - o.order_time + 86400) % 86400 AS secs
FROM {_DD_SQL} d JOIN {_DO_SQL} o ON o.order_id = d.order_id
WHERE d.delivery_status = 'Delivered'
"""

RESTAURANT_DELIVERY_SLA_SQL = f"""
SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month, count(*) AS delivered,
       count(*) FILTER (WHERE secs <= 1800) AS within_limit,
       count(*) FILTER (WHERE secs <= 1800) / count(*) AS sla_share
FROM ({_DELIVERED_ONCE_SQL}) p
WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL AND secs IS NOT NULL
GROUP BY 1, 2
"""

RIDER_COHORT_SPEED_SQL = f"""
SELECT date_trunc('month', r.sign_up)::DATE AS signup_month, count(DISTINCT p.rider_id) AS riders,
       count(*) AS deliveries, sum(p.secs)::DOUBLE / (60 * count(*))::DOUBLE AS avg_minutes
FROM ({_DELIVERED_ONCE_SQL}) p JOIN riders r ON r.rider_id = p.rider_id
WHERE p.secs IS NOT NULL
GROUP BY 1
"""

CANCELLATION_RATE_MONTHLY_SQL = f"""
WITH o AS (
  SELECT order_id, restaurant_id, order_date FROM {_DO_SQL} x
  WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
), per AS (
  SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = o.order_id)) AS not_delivered
  FROM o GROUP BY 1, 2
)
SELECT restaurant_id, month, orders, not_delivered,
       ((20000 * not_delivered + orders) // (2 * orders)) / 100.0 AS cancel_ratio
FROM per
"""

RESTAURANT_MENU_BREADTH_SQL = f"""
WITH per AS (
  SELECT restaurant_id, order_item, count(*) AS n FROM {_DO_SQL} o
  WHERE restaurant_id IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT restaurant_id, order_item AS top_item FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY n DESC, order_item) AS rn
    FROM per WHERE order_item IS NOT NULL
  ) x WHERE rn = 1
)
SELECT per.restaurant_id, sum(n)::BIGINT AS orders, count(per.order_item) AS distinct_items, any_value(top.top_item) AS top_item
FROM per LEFT JOIN top ON top.restaurant_id = per.restaurant_id
GROUP BY per.restaurant_id
"""

REVENUE_ROLLUP_CITY_RESTAURANT_SQL = f"""
WITH j AS (
  SELECT year(o.order_date)::INTEGER AS year, r.city, o.restaurant_id, o.total_amount::DECIMAL(18,2) AS amt
  FROM {_DO_SQL} o JOIN restaurants r ON r.restaurant_id = o.restaurant_id
)
SELECT CASE grouping(year, city, restaurant_id) WHEN 0 THEN 'restaurant' WHEN 1 THEN 'city'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, city, restaurant_id, count(*) AS orders, coalesce(sum(amt), 0)::DOUBLE AS revenue
FROM j GROUP BY ROLLUP (year, city, restaurant_id)
"""

ORDERS_OUTSIDE_OPENING_HOURS_SQL = f"""
WITH r AS (
  SELECT restaurant_id, opening_hours,
         regexp_extract(trim(opening_hours), '{SIMPLE_HOURS_PATTERN}', 1)::INTEGER * 3600
           + regexp_extract(trim(opening_hours), '{SIMPLE_HOURS_PATTERN}', 2)::INTEGER * 60 AS op,
         regexp_extract(trim(opening_hours), '{SIMPLE_HOURS_PATTERN}', 3)::INTEGER * 3600
           + regexp_extract(trim(opening_hours), '{SIMPLE_HOURS_PATTERN}', 4)::INTEGER * 60 AS cl
  FROM restaurants WHERE regexp_matches(trim(opening_hours), '{SIMPLE_HOURS_PATTERN}')
)
SELECT o.order_id, o.restaurant_id, o.order_time, r.opening_hours
FROM {_DO_SQL} o JOIN r ON r.restaurant_id = o.restaurant_id
WHERE o.order_time IS NOT NULL AND NOT (
  CASE WHEN op = cl THEN true WHEN op < cl THEN o.order_time >= op AND o.order_time < cl
       ELSE o.order_time >= op OR o.order_time < cl END)
"""


def status_category(status: F.Column) -> F.Column:
    """A stored order status mapped to its canonical spelling, ignoring case and
    surrounding spaces; anything else is 'Other' and a null is 'Missing'."""
    key = F.lower(F.trim(status))
    out = F.when(status.isNull(), F.lit("Missing"))
    for canonical in ORDER_STATUSES:
        out = out.when(key == F.lit(canonical.lower()), F.lit(canonical))
    return out.otherwise(F.lit("Other"))


def order_status_breakdown(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per restaurant, month and normalised order status: orders, and how many have a delivery row.

    Each order counts once. Set beside each other, the order status and the
    presence of a delivery record show where the two notions of a failed
    order disagree (for example 'Completed' orders never dispatched).
    """
    o = distinct_orders(orders, "restaurant_id", "order_date").select(
        "order_id", "restaurant_id", "order_date", "order_status"
    )
    seen = deliveries.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("seen", F.lit(True))
    return (
        o.join(seen, "order_id", "left")
        .groupBy(
            "restaurant_id",
            month_start(F.col("order_date")).alias("month"),
            status_category(F.col("order_status")).alias("status"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("seen").isNotNull()).alias("with_delivery"))
    )


def customer_favourite_restaurant(orders: DataFrame) -> DataFrame:
    """Each customer's most-ordered restaurant with its order count, ties kept.

    Orders count once each; orders without a customer or restaurant are
    left out. Counts per (customer, restaurant) are an aggregate, and the
    per-customer maximum another, so a customer with a huge share of all
    orders is never gathered into one task.
    """
    o = distinct_orders(orders, "customer_id", "restaurant_id")
    per = o.groupBy("customer_id", "restaurant_id").agg(F.count(F.lit(1)).alias("orders"))
    return rows_at_extreme(per, ["customer_id"], "orders", largest=True)


ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH o AS (
  SELECT order_id, restaurant_id, order_date, order_status FROM {_DO_SQL} x
  WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month,
       CASE WHEN order_status IS NULL THEN 'Missing'
            WHEN lower(trim(order_status)) = 'completed' THEN 'Completed'
            WHEN lower(trim(order_status)) = 'cancelled' THEN 'Cancelled'
            WHEN lower(trim(order_status)) = 'not fulfilled' THEN 'Not Fulfilled'
            WHEN lower(trim(order_status)) = 'pending' THEN 'Pending'
            ELSE 'Other' END AS status,
       count(*) AS orders,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM deliveries d WHERE d.order_id = o.order_id)) AS with_delivery
FROM o GROUP BY 1, 2, 3
"""

CUSTOMER_FAVOURITE_RESTAURANT_SQL = f"""
WITH per AS (
  SELECT customer_id, restaurant_id, count(*) AS orders FROM {_DO_SQL} x
  WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, restaurant_id, orders FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY orders DESC) AS rk FROM per
) t WHERE rk = 1
"""
