"""A stored table of daily restaurant revenue that follows corrections to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import money_sum, to_double
from tiffin.operators.lineage import materialize
from tiffin.plans.behaviour import distinct_orders
from tiffin.sources.catalog import TableStore
from tiffin.sources.feed import MERGE_ORDER_FEED_SQL, merge_order_feed, quarantined_lines, type_feed

KEYS = ["restaurant_id", "order_date"]


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant and day, for rows that hold each order once; an order without an amount adds 0."""
    return orders.dropna(subset=KEYS).groupBy(*KEYS).agg(F.count("*").alias("orders"), to_double(F.coalesce(money_sum("total_amount"), F.lit(0))).alias("revenue"))


def refresh_daily_revenue(store: TableStore, orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Take the feed into the store's orders, bring ``daily_revenue`` up to date and return the days that changed.

    The new days are compared with the stored ones rather than derived from
    the feed, so a run that failed half-way is made good by the next one, and
    a feed taken in twice changes nothing.
    """
    before = store.read("daily_revenue") if store.exists("daily_revenue") else store.write("daily_revenue", daily_revenue(distinct_orders(orders, *KEYS)))
    store.write("order_feed_quarantine", quarantined_lines(type_feed(feed)))
    after = materialize(daily_revenue(store.write("food_orders", merge_order_feed(orders, feed))), "daily-revenue")
    either = before.withColumnsRenamed({"orders": "orders_before", "revenue": "revenue_before"}).join(
        after.withColumnsRenamed({"orders": "orders_after", "revenue": "revenue_after"}), KEYS, "full"
    )
    both = either.fillna(0, ["orders_before", "revenue_before", "orders_after", "revenue_after"])
    changed = materialize(both.where("orders_before <> orders_after or revenue_before <> revenue_after"), "changed-days")
    store.write("daily_revenue", after)
    return changed


REFRESH_DAILY_REVENUE_SQL = f"""
WITH merged AS ({MERGE_ORDER_FEED_SQL}),
a AS (
  SELECT restaurant_id, order_date, count(*) AS n, coalesce(sum(total_amount::DECIMAL(28,2)), 0)::DOUBLE AS revenue
  FROM (SELECT DISTINCT * FROM food_orders) o WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT restaurant_id, order_date, count(*) AS n, coalesce(sum(total_amount::DECIMAL(28,2)), 0)::DOUBLE AS revenue
  FROM merged WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, order_date, coalesce(a.n, 0) AS orders_before, coalesce(a.revenue, 0) AS revenue_before,
       coalesce(b.n, 0) AS orders_after, coalesce(b.revenue, 0) AS revenue_after
FROM a FULL JOIN b USING (restaurant_id, order_date)
WHERE a.n IS DISTINCT FROM b.n OR a.revenue IS DISTINCT FROM b.revenue
"""
