"""Every version of each order, and what was known of the orders at any time.

The stored orders table shows each order as it is now. The history adds when
each version arrived and when the next one replaced it, so a figure that was
reported last month can be computed again as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import money_sum
from tiffin.sources.catalog import TableStore
from tiffin.sources.feed import ORDER_COLUMNS, VALID_FEED_SQL, ingest_order_feed

HISTORY = "order_history"
HISTORY_COLUMNS = ["order_id", "version", "valid_from", "valid_to", *ORDER_COLUMNS[1:]]


def order_versions(known: DataFrame, feed: DataFrame) -> DataFrame:
    """The versions of every order in ``known`` and in the valid lines of ``feed``.

    ``known`` holds order rows, either plain ones, known from the start, or
    versions from an earlier call with ``valid_from`` and ``feed_line``.
    Versions follow each other by arrival, ties by feed line. A row equal to
    the version just before it adds none, which also drops repeated rows and
    lines that were sent, or taken in, again. Feeds must be taken in by arrival.

    An order has few versions, so each is numbered in one task with its
    neighbours; nothing is joined.
    """
    start = {"valid_from": F.lit(None).cast("timestamp"), "feed_line": F.lit(None).cast("long")}
    columns = [*ORDER_COLUMNS, *start]
    known = known.withColumns({name: empty for name, empty in start.items() if name not in known.columns})
    lines, _ = ingest_order_feed(feed)
    rows = known.select(*columns).unionByName(lines.withColumnRenamed("received_at", "valid_from").select(*columns))
    arrival = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("feed_line").asc_nulls_first())
    content = F.struct(*ORDER_COLUMNS)
    changed = rows.withColumn("changed", ~F.lag(content).over(arrival).eqNullSafe(content)).where("changed")
    versions = changed.withColumns({"version": F.row_number().over(arrival), "valid_to": F.lead("valid_from").over(arrival)})
    return versions.select(*HISTORY_COLUMNS, "feed_line")


def take_in_versions(store: TableStore, orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the feed's versions to the store's order history, which begins with ``orders``; return the history.

    Taking in the same feed again changes nothing.
    """
    known = store.read(HISTORY) if store.exists(HISTORY) else orders
    return store.write(HISTORY, order_versions(known, feed)).select(*HISTORY_COLUMNS)


def monthly_revenue_restatement(history: DataFrame) -> DataFrame:
    """Orders and revenue of each month as known when it closed, and as known now.

    A month closes at midnight UTC after its last day. At either time an order
    counts in the month of the date that its version known then has. Each
    version tells by itself whether it was the known one, so this is a single
    grouped sum over the history.
    """
    month = F.trunc("order_date", "month")
    close = F.unix_date(F.add_months(month, 1)).cast("long") * 86_400_000_000
    known_then = F.coalesce(F.unix_micros("valid_from") < close, F.lit(True)) & F.coalesce(F.unix_micros("valid_to") >= close, F.lit(True))
    known_now = F.col("valid_to").isNull()
    revenue = lambda known: F.coalesce(money_sum(F.when(known, F.col("total_amount"))).cast("double"), F.lit(0.0))
    dated = history.where(F.col("order_date").isNotNull()).withColumns({"month": month, "then": known_then, "now": known_now})
    return (
        dated.where("then or now")
        .groupBy("month")
        .agg(
            F.count_if("then").alias("orders_at_close"),
            revenue(F.col("then")).alias("revenue_at_close"),
            F.count_if("now").alias("orders_now"),
            revenue(F.col("now")).alias("revenue_now"),
        )
    )


ORDER_VERSION_HISTORY_SQL = f"""
WITH valid AS ({VALID_FEED_SQL}),
seen AS (
  SELECT DISTINCT NULL::BIGINT AS feed_line, NULL::TIMESTAMPTZ AS received_at, * FROM food_orders
  UNION ALL SELECT feed_line, received_at, order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount FROM valid
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS FIRST, feed_line NULLS FIRST) AS n FROM seen
), changed AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.order_id = a.order_id AND b.n = a.n - 1
  WHERE b.n IS NULL OR a.customer_id IS DISTINCT FROM b.customer_id OR a.restaurant_id IS DISTINCT FROM b.restaurant_id
     OR a.order_item IS DISTINCT FROM b.order_item OR a.order_date IS DISTINCT FROM b.order_date OR a.order_time IS DISTINCT FROM b.order_time
     OR a.order_status IS DISTINCT FROM b.order_status OR a.total_amount IS DISTINCT FROM b.total_amount
)
SELECT order_id, (row_number() OVER w)::INTEGER AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY n)
"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH history AS ({ORDER_VERSION_HISTORY_SQL}),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM history WHERE order_date IS NOT NULL),
known AS (
  SELECT m.month, h.order_id, max(h.version) AS version
  FROM months m JOIN history h ON h.valid_from IS NULL OR h.valid_from::TIMESTAMP < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
), closed AS (
  SELECT k.month, count(*) AS orders, sum(v.total_amount::DECIMAL(18,2))::DOUBLE AS revenue
  FROM known k JOIN history v USING (order_id, version) WHERE date_trunc('month', v.order_date) = k.month GROUP BY 1
), today AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders, sum(total_amount::DECIMAL(18,2))::DOUBLE AS revenue
  FROM history WHERE valid_to IS NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT month, coalesce(c.orders, 0) AS orders_at_close, coalesce(c.revenue, 0) AS revenue_at_close,
       coalesce(t.orders, 0) AS orders_now, coalesce(t.revenue, 0) AS revenue_now
FROM closed c FULL JOIN today t USING (month)
"""
