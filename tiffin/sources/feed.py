"""The raw order feed: typing, validation, upsert and partial inserts.

Restaurant tablets send order lines as text. Typing is a projection of
built-in string and date functions, so it runs inside whole-stage code
generation on the executors, the same code serves batch and streaming
reads, and every line is either typed or quarantined with the first column
that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.timeofday import parse_clock

# Plain base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A date written YYYY-MM-DD (whether it exists is checked by parsing).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Optional sign, digits, optional fraction; no separators, letters or exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# White space trimmed from both ends of every field: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "restaurant_id",
    "order_item",
    "order_date",
    "order_time",
    "order_status",
    "total_amount",
]

# Fields in schema order that can fail, with the test each must pass.
_CHECKED = ["order_id", "customer_id", "restaurant_id", "order_date", "order_time", "total_amount"]


def _clean(c: str) -> Column:
    """Trimmed text, with an empty field read as null."""
    return F.nullif(F.trim(F.col(c), F.lit(WHITESPACE)), F.lit(""))


def _to_long(t: Column) -> Column:
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def type_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with typed order columns, its raw fields and ``failed_column``.

    ``failed_column`` is null for a valid line, else the first column in
    schema order that failed: a missing or malformed ``order_id``, an id that
    is not a 64-bit integer, a date that is not a real YYYY-MM-DD day, a time
    that is not HH:MM:SS within the day, or an amount that is not a plain
    decimal. Null fields pass as null (except ``order_id``).
    """
    raw = feed.select(
        "feed_line",
        "received_at",
        *[F.col(c).alias("raw_" + c) for c in ORDER_COLUMNS],
        *[_clean(c).alias("txt_" + c) for c in ORDER_COLUMNS],
    )
    typed = {
        "order_id": _to_long(F.col("txt_order_id")),
        "customer_id": _to_long(F.col("txt_customer_id")),
        "restaurant_id": _to_long(F.col("txt_restaurant_id")),
        "order_item": F.col("txt_order_item"),
        "order_date": F.when(
            F.col("txt_order_date").rlike(DATE_PATTERN), F.try_to_date(F.col("txt_order_date"), "yyyy-MM-dd")
        ),
        "order_time": parse_clock(F.col("txt_order_time")),
        "order_status": F.col("txt_order_status"),
        "total_amount": F.when(
            F.col("txt_total_amount").rlike(DECIMAL_PATTERN), F.col("txt_total_amount").try_cast("double")
        ),
    }
    failures = [
        F.when(F.col("txt_order_id").isNull(), F.lit("order_id")),
        *[F.when(F.col("txt_" + c).isNotNull() & F.col("t_" + c).isNull(), F.lit(c)) for c in _CHECKED],
    ]
    with_types = raw.select("*", *[typed[c].alias("t_" + c) for c in ORDER_COLUMNS])
    return with_types.select(
        "feed_line",
        "received_at",
        *[F.col("t_" + c).alias(c) for c in ORDER_COLUMNS],
        *[F.col("raw_" + c) for c in ORDER_COLUMNS],
        F.coalesce(*failures).alias("failed_column"),
    )


def valid_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that passed, as order rows with their feed position."""
    return typed.where(F.col("failed_column").isNull()).select("feed_line", "received_at", *ORDER_COLUMNS)


def quarantined_lines(typed: DataFrame) -> DataFrame:
    """Rejected lines: feed position, the raw text fields and the failing column."""
    return typed.where(F.col("failed_column").isNotNull()).select(
        "feed_line", "received_at", *[F.col("raw_" + c).alias(c) for c in ORDER_COLUMNS], "failed_column"
    )


def ingest_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (valid order rows, quarantined lines); together they partition it."""
    typed = type_feed(feed)
    return valid_lines(typed), quarantined_lines(typed)


def latest_versions(valid: DataFrame) -> DataFrame:
    """The current version of each order in the feed: latest ``received_at``, then larger ``feed_line``.

    A grouped ``max_by`` combines partially on the map side, so an order
    corrected many times is never gathered whole in one task.
    """
    return (
        valid.groupBy("order_id")
        .agg(F.max_by(F.struct(*ORDER_COLUMNS), F.struct("received_at", "feed_line")).alias("v"))
        .select("v.*")
    )


def merge_order_feed(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the valid feed into the orders by ``order_id``.

    The winning line replaces the whole stored row, nulls included, or adds
    the order when it is new; orders absent from the feed keep their values,
    their identical stored copies reduced to one. Merging the same feed
    again changes nothing.
    """
    valid, _ = ingest_order_feed(feed)
    current = latest_versions(valid)
    # Copies only meet after a shuffle; looking for them before it would sort all that a task has read.
    untouched = orders.repartition("order_id").dropDuplicates(["order_id"]).join(current.select("order_id"), "order_id", "left_anti")
    return untouched.select(*ORDER_COLUMNS).unionByName(current.select(*ORDER_COLUMNS))


def partial_order_rows(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows to append for feed lines that carry only the three ids.

    A partial line is a valid line whose five other order fields are null.
    For each such ``order_id`` not yet stored, the earliest line (smallest
    ``feed_line``) gives the ids and the other columns are null.
    """
    valid, _ = ingest_order_feed(feed)
    rest = ["order_item", "order_date", "order_time", "order_status", "total_amount"]
    partial = valid.where(F.coalesce(*[F.col(c).cast("string") for c in rest]).isNull())
    first = partial.groupBy("order_id").agg(
        F.min_by(F.struct("customer_id", "restaurant_id"), F.col("feed_line")).alias("ids")
    )
    new = first.join(orders.select("order_id"), "order_id", "left_anti")
    schema = dict((f.name, f.dataType) for f in orders.schema.fields)
    return new.select(
        "order_id",
        F.col("ids.customer_id").alias("customer_id"),
        F.col("ids.restaurant_id").alias("restaurant_id"),
        *[F.lit(None).cast(schema[c]).alias(c) for c in rest],
    )


def append_partial_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """The orders table after appending the feed's partial lines (see ``partial_order_rows``)."""
    return orders.unionByName(partial_order_rows(orders, feed))


def feed_arrival_lag(feed: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per valid line with a date and time: seconds from the order instant to arrival.

    The order instant is its date and time of day read as UTC. ``is_late``
    flags lines more than ``late_after_seconds`` after it.
    """
    valid, _ = ingest_order_feed(feed)
    order_instant = F.unix_date(F.col("order_date")).cast("long") * 86400 + F.col("order_time").cast("long")
    lag = (F.unix_seconds(F.col("received_at")) - order_instant).alias("lag_seconds")
    return (
        valid.where(F.col("order_date").isNotNull() & F.col("order_time").isNotNull())
        .select("feed_line", "order_id", lag)
        .withColumn("is_late", F.col("lag_seconds") > F.lit(late_after_seconds))
    )


# The feed rules in SQL, for checks in DuckDB over the same tables.
_TYPED_FEED_SQL = r"""
WITH c AS (
  SELECT feed_line, received_at, order_id AS raw_order_id,
         nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS oid,
         nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS cid,
         nullif(regexp_replace(restaurant_id, '^\s+|\s+$', '', 'g'), '') AS rid,
         nullif(regexp_replace(order_item, '^\s+|\s+$', '', 'g'), '') AS item,
         nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS dt,
         nullif(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '') AS tm,
         nullif(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), '') AS st,
         nullif(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '') AS amt
  FROM order_feed
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(oid, '^[+-]?[0-9]+$') THEN TRY_CAST(oid AS BIGINT) END AS t_oid,
    CASE WHEN regexp_matches(cid, '^[+-]?[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END AS t_cid,
    CASE WHEN regexp_matches(rid, '^[+-]?[0-9]+$') THEN TRY_CAST(rid AS BIGINT) END AS t_rid,
    CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS t_dt,
    CASE WHEN regexp_matches(tm, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN (substr(tm, 1, 2)::INTEGER * 3600 + substr(tm, 4, 2)::INTEGER * 60 + substr(tm, 7, 2)::INTEGER) END AS t_tm,
    CASE WHEN regexp_matches(amt, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(amt AS DOUBLE) END AS t_amt
  FROM c
), v AS (
  SELECT *, CASE
      WHEN oid IS NULL OR t_oid IS NULL THEN 'order_id'
      WHEN cid IS NOT NULL AND t_cid IS NULL THEN 'customer_id'
      WHEN rid IS NOT NULL AND t_rid IS NULL THEN 'restaurant_id'
      WHEN dt IS NOT NULL AND t_dt IS NULL THEN 'order_date'
      WHEN tm IS NOT NULL AND t_tm IS NULL THEN 'order_time'
      WHEN amt IS NOT NULL AND t_amt IS NULL THEN 'total_amount'
    END AS failed_column
  FROM t
)
"""

VALID_FEED_SQL = (
    _TYPED_FEED_SQL
    + """
SELECT feed_line, received_at, t_oid AS order_id, t_cid AS customer_id, t_rid AS restaurant_id,
       item AS order_item, t_dt AS order_date, t_tm AS order_time, st AS order_status, t_amt AS total_amount
FROM v WHERE failed_column IS NULL
"""
)

INGEST_ORDER_FEED_SQL = VALID_FEED_SQL

QUARANTINED_FEED_SQL = (
    _TYPED_FEED_SQL
    + """
SELECT feed_line, raw_order_id, failed_column FROM v WHERE failed_column IS NOT NULL
"""
)

FEED_ARRIVAL_LAG_SQL = f"""
WITH valid AS ({VALID_FEED_SQL})
SELECT feed_line, order_id,
       (floor(epoch(received_at))::BIGINT - (epoch(order_date::TIMESTAMP)::BIGINT + order_time)) AS lag_seconds,
       (floor(epoch(received_at))::BIGINT - (epoch(order_date::TIMESTAMP)::BIGINT + order_time)) > 86400 AS is_late
FROM valid WHERE order_date IS NOT NULL AND order_time IS NOT NULL
"""

MERGE_ORDER_FEED_SQL = f"""
WITH valid AS ({VALID_FEED_SQL}),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, feed_line DESC) AS rn FROM valid
  ) x WHERE rn = 1
)
SELECT DISTINCT * FROM food_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL
SELECT order_id, customer_id, restaurant_id, order_item, order_date, order_time, order_status, total_amount
FROM latest
"""

APPEND_PARTIAL_ORDERS_SQL = f"""
WITH valid AS ({VALID_FEED_SQL}),
partial AS (
  SELECT * FROM valid
  WHERE order_item IS NULL AND order_date IS NULL AND order_time IS NULL
    AND order_status IS NULL AND total_amount IS NULL
),
first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_line) AS rn FROM partial
  ) x WHERE rn = 1
)
SELECT * FROM food_orders
UNION ALL
SELECT order_id, customer_id, restaurant_id, NULL::VARCHAR, NULL::DATE, NULL::INTEGER, NULL::VARCHAR, NULL::DOUBLE
FROM first WHERE order_id NOT IN (SELECT order_id FROM food_orders)
"""
