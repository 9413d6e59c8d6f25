"""Customer reports: dishes, order value, spend, gained and churned customers.

Orders are the fact table and grow with the business; customers grow too,
but much more slowly. Wherever a report groups by a customer attribute,
orders are first aggregated per ``customer_id`` (a partial aggregate, so a
corporate account with a huge share of orders costs one row per task), and
only those per-customer rows are joined to ``customers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import money, money_sum, to_double, trailing_year, year_range
from tiffin.operators.absence import anti_join, not_in
from tiffin.operators.lineage import materialize
from tiffin.operators.topk import top_dense
from tiffin.plans.params import BUSIEST_CUSTOMER_NAME_SQL, LATEST_ORDER_DATE_SQL


def dish_counts(orders: DataFrame, customers: DataFrame, name: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Orders per id and dish of the customers called ``name`` over the trailing year.

    Both dish reports take it as ``dishes`` when it is already at hand.
    """
    who = customers.where(F.col("customer_name") == F.lit(name)).select("customer_id", "customer_name")
    recent = orders.where(trailing_year(F.col("order_date"), as_of)).select("customer_id", "order_item")
    return recent.join(who, "customer_id").groupBy("customer_id", "customer_name", "order_item").agg(F.count(F.lit(1)).alias("total_orders"))


def customer_dishes(
    orders: DataFrame,
    customers: DataFrame,
    name: str,
    as_of: dt.date | str | None = None,
    dishes: DataFrame | None = None,
) -> DataFrame:
    """Orders per dish of every customer called ``name`` over the trailing year.

    ``name`` is compared exactly. Orders dated on or after ``as_of`` minus one
    year count, with no upper bound; ``as_of`` None means today. Namesakes
    are grouped by id and stay apart, so a (name, dish) pair can repeat. A
    null dish is its own group. Every stored row counts, repeats included.
    Sorted by name and count descending; there is no top-five cut (see
    ``customer_top_dishes``).
    """
    return (
        (dishes or dish_counts(orders, customers, name, as_of))
        .select("customer_name", F.col("order_item").alias("dishes"), "total_orders")
        .orderBy(F.col("customer_name").asc_nulls_last(), F.col("total_orders").desc())
    )


def customer_top_dishes(
    orders: DataFrame,
    customers: DataFrame,
    name: str,
    as_of: dt.date | str | None = None,
    n: int = 5,
    dishes: DataFrame | None = None,
) -> DataFrame:
    """The rows of ``customer_dishes`` whose count has dense rank ``<= n``.

    The dense rank runs over all rows together, namesakes included, so ties
    can return more than ``n`` rows.
    """
    return top_dense(customer_dishes(orders, customers, name, as_of, dishes), "total_orders", n)


def _per_customer(orders: DataFrame) -> DataFrame:
    """Order count, exact amount sum and non-null amount count per customer id."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("total_amount").alias("spent"),
        F.count("total_amount").alias("n_amounts"),
    )


def _named(totals: DataFrame, customers: DataFrame) -> DataFrame:
    return totals.join(customers.select("customer_id", "customer_name"), "customer_id")


def customer_totals(orders: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order and spend totals per customer id, and those of known customers with their names, each written once.

    The reports on spend take them as ``totals`` and ``named`` when they are
    already at hand, which spares each of them its own pass over the orders.
    """
    totals = materialize(_per_customer(orders), "customer-totals")
    return totals, materialize(_named(totals, customers), "named-customer-totals")


def average_order_value(
    orders: DataFrame, customers: DataFrame, orders_over: int = 4, named: DataFrame | None = None
) -> DataFrame:
    """Mean order amount per customer **name** with more than ``orders_over`` orders.

    Namesakes merge and a null name is one group. Every joined row counts
    as an order, null amounts included; the mean is over non-null amounts.
    """
    per = named or _named(_per_customer(orders), customers)
    grouped = per.groupBy("customer_name").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("spent").alias("spent"),
        F.sum("n_amounts").alias("n_amounts"),
    )
    return grouped.where(F.col("n_orders") > orders_over).select(
        "customer_name",
        F.when(F.col("n_amounts") > 0, to_double(F.col("spent")) / F.col("n_amounts").cast("double")).alias("aov"),
    )


def high_value_customers(
    orders: DataFrame, customers: DataFrame, spent_over: float = 1000, named: DataFrame | None = None
) -> DataFrame:
    """Customer **names** whose total spend is strictly above ``spent_over``.

    Namesakes merge; a null name is one group. Compared at cent precision.
    """
    per = named or _named(_per_customer(orders), customers)
    grouped = per.groupBy("customer_name").agg(F.sum("spent").alias("spent"))
    return grouped.where(F.col("spent") > money(F.lit(spent_over))).select(
        "customer_name", to_double(F.col("spent")).alias("total_spent")
    )


def high_value_customers_by_id(
    orders: DataFrame, customers: DataFrame, spent_over: float = 1000, named: DataFrame | None = None
) -> DataFrame:
    """Customers, by id, whose total spend is strictly above ``spent_over``.

    Namesakes stay apart. Spark applies the threshold before the join, so only
    qualifying customers meet the customer table.
    """
    per = named or _named(_per_customer(orders), customers)
    return per.where(F.col("spent") > money(F.lit(spent_over))).select(
        "customer_id", "customer_name", to_double(F.col("spent")).alias("total_spent")
    )


def customer_lifetime_value(orders: DataFrame, customers: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """Total spend per customer id over all time; customers without orders are absent."""
    per = named or _named(_per_customer(orders), customers)
    return per.select("customer_id", "customer_name", to_double(F.col("spent")).alias("clv"))


def customers_gained(orders: DataFrame, present: int = 2025, absent: int = 2024) -> DataFrame:
    """Distinct customers with an order in ``present`` and none in ``absent``.

    The absence test has SQL ``NOT IN`` meaning: if no order falls in
    ``absent`` every candidate (a null customer too) is returned; if an order
    in ``absent`` has a null customer the result is empty. Despite the usual
    churn framing this finds new or returning customers.
    """
    d = F.col("order_date")
    candidates = orders.where(year_range(d, present)).select("customer_id").distinct()
    previous = orders.where(year_range(d, absent)).select("customer_id")
    return not_in(candidates, previous, "customer_id")


def customers_churned(orders: DataFrame, year: int = 2025) -> DataFrame:
    """Customers with an order in ``year - 1`` and none in ``year``.

    Orders with a null customer or date are ignored on both sides.
    """
    d = F.col("order_date")
    active = orders.where(year_range(d, year - 1) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    now = orders.where(year_range(d, year)).select("customer_id")
    return anti_join(active, now, "customer_id")


def customer_segments(orders: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """'Gold' and 'Silver' customers with their order and revenue totals.

    A customer (null id is one customer) is Gold when its total spend is
    strictly above the mean single order amount over all rows; otherwise
    Silver, null totals included. The comparison ``spent > sum / count`` is
    made exactly as ``spent * count > sum``. The per-customer totals are
    written once and the two global numbers are summed from them, so the
    order table is scanned once.
    """
    per = totals or materialize(_per_customer(orders), "customer-totals")
    glob = per.agg(F.sum("spent").alias("s"), F.sum("n_amounts").alias("n")).first()
    if not glob["n"]:
        gold = F.lit(False)
    else:
        gold = F.col("spent") * F.lit(glob["n"]) > F.lit(glob["s"])
    labelled = per.select(
        F.when(gold, F.lit("Gold")).otherwise(F.lit("Silver")).alias("customer_category"),
        "n_orders",
        "spent",
    )
    return labelled.groupBy("customer_category").agg(
        F.sum("n_orders").alias("total_orders"),
        to_double(F.sum("spent")).alias("total_revenue"),
    )


# SQL of the reports for checks in DuckDB, with the tables as views under
# their own names. Jobs pass the latest order date as ``as_of`` and the
# busiest customer name as ``name``; the SQL derives the same values.
_AS_OF = LATEST_ORDER_DATE_SQL
_NAME = BUSIEST_CUSTOMER_NAME_SQL

CUSTOMER_DISHES_SQL = f"""
SELECT c.customer_name, o.order_item AS dishes, count(*) AS total_orders
FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_date >= {_AS_OF} - INTERVAL 1 YEAR AND c.customer_name = {_NAME}
GROUP BY c.customer_id, c.customer_name, o.order_item
"""

CUSTOMER_TOP_DISHES_SQL = f"""
WITH d AS ({CUSTOMER_DISHES_SQL}),
r AS (SELECT *, dense_rank() OVER (ORDER BY total_orders DESC) AS dr FROM d)
SELECT customer_name, dishes, total_orders FROM r WHERE dr <= 5
"""

AVERAGE_ORDER_VALUE_SQL = """
SELECT c.customer_name,
       sum(o.total_amount::DECIMAL(18,2))::DOUBLE / count(o.total_amount)::DOUBLE AS aov
FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_name
HAVING count(*) > 4
"""

HIGH_VALUE_CUSTOMERS_SQL = """
SELECT c.customer_name, sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS total_spent
FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_name
HAVING sum(o.total_amount::DECIMAL(18,2)) > 1000
"""

HIGH_VALUE_CUSTOMERS_BY_ID_SQL = """
SELECT c.customer_id, c.customer_name, sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS total_spent
FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name
HAVING sum(o.total_amount::DECIMAL(18,2)) > 1000
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, c.customer_name, sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS clv
FROM food_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name
"""

CUSTOMERS_GAINED_SQL = """
SELECT DISTINCT customer_id FROM food_orders
WHERE year(order_date) = 2025
  AND customer_id NOT IN (SELECT customer_id FROM food_orders WHERE year(order_date) = 2024)
"""

CUSTOMERS_CHURNED_SQL = """
SELECT DISTINCT customer_id FROM food_orders
WHERE year(order_date) = 2024 AND customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM food_orders WHERE year(order_date) = 2025 AND customer_id IS NOT NULL
"""

CUSTOMER_SEGMENTS_SQL = """
WITH per AS (
  SELECT customer_id, count(*) AS n, sum(total_amount::DECIMAL(18,2)) AS spent
  FROM food_orders GROUP BY customer_id
), g AS (
  SELECT sum(total_amount::DECIMAL(18,2)) AS s, count(total_amount) AS n FROM food_orders
)
SELECT CASE WHEN per.spent * g.n > g.s THEN 'Gold' ELSE 'Silver' END AS customer_category,
       sum(per.n)::BIGINT AS total_orders,
       sum(per.spent)::DOUBLE AS total_revenue
FROM per, g
GROUP BY 1
"""
