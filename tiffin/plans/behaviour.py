"""Customer behaviour over time: first and last orders, gaps, cohorts, RFM scores.

These reports count each order once (stored copies of an order are
identical), so they start from the distinct orders. Per-customer state is
always reached by aggregation or by the range-wise operators in
``tiffin.operators``; no report gathers one customer's orders into a single
task, which matters because one corporate account places far more orders
than anyone else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import money_sum, month_start, to_double
from tiffin.operators.lineage import materialize
from tiffin.operators.ranking import count_before
from tiffin.operators.sequence import previous_row


def distinct_orders(orders: DataFrame, *required: str) -> DataFrame:
    """Each order once, keeping only orders whose ``required`` columns are all non-null."""
    kept = orders
    for c in required:
        kept = kept.where(F.col(c).isNotNull())
    return kept.dropDuplicates(["order_id"])


def customer_first_last_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: first and last order dates, distinct orders, tenure and signup delay.

    Customers missing from ``customers`` still appear, with a null delay.
    """
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = o.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
    )
    joined = per.join(customers.select("customer_id", "reg_date"), "customer_id", "left")
    return joined.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "orders",
        F.datediff("last_order_date", "first_order_date").alias("tenure_days"),
        F.datediff("first_order_date", "reg_date").alias("days_to_first_order"),
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """For every order, the customer's previous order and the days since it.

    A customer's orders are ordered by date, then order id.
    """
    o = distinct_orders(orders, "customer_id", "order_date").select("customer_id", "order_id", "order_date")
    prev = previous_row(o, ["customer_id"], ["order_date", "order_id"], ["order_id", "order_date"])
    return prev.select(
        "customer_id",
        "order_id",
        "order_date",
        F.col("prev_order_id"),
        F.datediff("order_date", "prev_order_date").alias("gap_days"),
    )


def _active_months(orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return o.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month and the share active k months later."""
    active = _active_months(orders)
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month, active customers split into first-time and returning."""
    active = _active_months(orders)
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    j = active.join(first, "customer_id")
    return (
        j.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


def customer_rfm_scores(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5.

    A score is ``1 + floor(5 * L / N)`` with ``N`` the customers and ``L``
    those strictly worse on that measure (larger recency, smaller frequency
    or spend at cent precision), so equal values share a score. ``L`` comes
    from ``count_before``, an exact rank that never puts all customers in
    one task.
    """
    ref = F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    o = distinct_orders(orders, "customer_id", "order_date").where(F.col("order_date") <= ref)
    per = o.groupBy("customer_id").agg(
        F.datediff(ref, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("monetary"),
    )
    per = materialize(per, "rfm-measures")
    n = per.count()

    scored = per
    for measure, score in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        ranked = count_before(scored, measure, descending=measure == "recency_days", out="worse", write_input=False)
        value = F.lit(1) + F.floor(F.col("worse") * F.lit(5) / F.lit(max(n, 1)))
        scored = ranked.withColumn(score, value.cast("int")).drop("worse")
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        to_double(F.col("monetary")).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


CUSTOMER_FIRST_LAST_ORDERS_SQL = """
WITH per AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_id) AS orders
  FROM food_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT per.customer_id, first_order_date, last_order_date, orders,
       (last_order_date - first_order_date)::INTEGER AS tenure_days,
       (first_order_date - c.reg_date)::INTEGER AS days_to_first_order
FROM per LEFT JOIN customers c ON c.customer_id = per.customer_id
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, order_id, order_date FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, order_id, order_date,
       lag(order_id) OVER w AS prev_order_id,
       (order_date - lag(order_date) OVER w)::INTEGER AS gap_days
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

_ACTIVE_SQL = """
SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM food_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (
  SELECT f.cohort_month, ((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month))::INTEGER AS month_offset,
         count(*) AS active_customers
  FROM a JOIN f ON f.customer_id = a.customer_id GROUP BY 1, 2
)
SELECT c.cohort_month, c.month_offset, s.cohort_size, c.active_customers,
       c.active_customers / s.cohort_size AS retention
FROM c JOIN s ON s.cohort_month = c.cohort_month
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
f AS (SELECT customer_id, min(month) AS first_month FROM a GROUP BY customer_id)
SELECT a.month, count(*) AS active_customers,
       count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS returning_customers
FROM a JOIN f ON f.customer_id = a.customer_id GROUP BY a.month
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH o AS (
  SELECT DISTINCT ON (order_id) * FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    AND order_date <= (SELECT max(order_date) FROM food_orders)
), per AS (
  SELECT customer_id,
         ((SELECT max(order_date) FROM food_orders) - max(order_date))::INTEGER AS recency_days,
         count(*) AS frequency,
         coalesce(sum(total_amount::DECIMAL(18,2)), 0) AS monetary
  FROM o GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM per),
r AS (
  SELECT per.*,
         rank() OVER (ORDER BY recency_days DESC) - 1 AS lr,
         rank() OVER (ORDER BY frequency ASC) - 1 AS lf,
         rank() OVER (ORDER BY monetary ASC) - 1 AS lm
  FROM per
)
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary,
       (1 + floor(5 * lr / n))::INTEGER AS r_score,
       (1 + floor(5 * lf / n))::INTEGER AS f_score,
       (1 + floor(5 * lm / n))::INTEGER AS m_score
FROM r, n
"""
