"""Dish pairs ordered by the same customers.

Counting, for every pair of dishes, the customers who ordered both is a
co-occurrence (Gram) matrix of the customer-by-dish incidence. Joining the
customer-dish table to itself would emit every pair of a customer's dishes
as its own row before any aggregation. Instead, customers are hashed into
buckets and dishes into blocks of about a thousand. Each bucket and pair of
blocks is one small matrix product in a Pandas UDF; only the non-zero cells
leave the task and are summed by an ordinary shuffle aggregation. A task's
matrix has the same size however many dishes there are, and a customer with
every dish on the menu adds one row per dish and block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tiffin.operators.lineage import materialize

_PAIR_SCHEMA = StructType(
    [
        StructField("item_a", StringType(), False),
        StructField("item_b", StringType(), False),
        StructField("n", LongType(), False),
    ]
)

# Target number of (customer, dish) rows per bucket.
ROWS_PER_BUCKET = 200_000
# Dishes per block on average, and customers per dense slice: together they bound a task's matrices.
DISHES_PER_BLOCK = 1024
CUSTOMERS_PER_SLICE = 4096


def _customers_in_common(pdf: pd.DataFrame) -> pd.DataFrame:
    """Customers that dishes of block ``low`` share with dishes of block ``high``, non-zero cells only."""
    if pdf.empty:
        return pd.DataFrame({"item_a": [], "item_b": [], "n": []})
    customer = pd.factorize(pdf["customer_id"])[0]
    sides = []
    for side in ("low", "high"):
        inside = (pdf["block"] == pdf[side]).to_numpy()
        dish, names = pd.factorize(pdf["order_item"][inside], sort=True)
        sides.append((customer[inside], dish, np.array(names, dtype=object)))
    gram = np.zeros([len(names) for _, _, names in sides], dtype=np.int64)
    for start in range(0, customer.max() + 1, CUSTOMERS_PER_SLICE):
        had = []
        for owner, dish, names in sides:
            some = (owner >= start) & (owner < start + CUSTOMERS_PER_SLICE)
            had.append(np.zeros((CUSTOMERS_PER_SLICE, len(names)), dtype=np.float32))
            had[-1][owner[some] - start, dish[some]] = 1.0
        gram += (had[0].T @ had[1]).astype(np.int64)
    if pdf["low"].iloc[0] == pdf["high"].iloc[0]:
        gram = np.triu(gram, k=1)
    a, b = np.nonzero(gram)
    one, other = sides[0][2][a], sides[1][2][b]
    ordered = (one < other).astype(bool)
    return pd.DataFrame({"item_a": np.where(ordered, one, other), "item_b": np.where(ordered, other, one), "n": gram[a, b]})


def dish_pair_affinity(orders: DataFrame, min_customers: int = 20) -> DataFrame:
    """Unordered dish pairs that at least ``min_customers`` customers both ordered.

    Returns ``item_a < item_b`` (code-point order), the customers having
    each dish, the customers having both and their Jaccard index. Dishes
    with fewer than ``min_customers`` customers cannot be in a qualifying
    pair and are dropped before the pair counting.
    """
    has = materialize(
        orders.where(F.col("customer_id").isNotNull() & F.col("order_item").isNotNull())
        .select("customer_id", "order_item")
        .distinct(),
        "customer-dishes",
    )
    per_dish = has.groupBy("order_item").agg(F.count(F.lit(1)).alias("customers"))
    popular = per_dish.where(F.col("customers") >= min_customers).select("order_item")
    kept = has.join(popular, "order_item", "left_semi")
    sizes = per_dish.where(F.col("customers") >= min_customers).agg(F.count("*").alias("dishes"), F.sum("customers").alias("rows")).first()
    buckets, blocks = max(1, -(-(sizes["rows"] or 0) // ROWS_PER_BUCKET)), max(1, -(-sizes["dishes"] // DISHES_PER_BLOCK))
    pairs = (
        kept.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))
        .withColumn("block", F.pmod(F.xxhash64("order_item"), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .groupBy("bucket", "low", "high")
        .applyInPandas(_customers_in_common, _PAIR_SCHEMA)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("customers_both"))
        .where(F.col("customers_both") >= min_customers)
    )
    a = per_dish.select(F.col("order_item").alias("item_a"), F.col("customers").alias("customers_a"))
    b = per_dish.select(F.col("order_item").alias("item_b"), F.col("customers").alias("customers_b"))
    return (
        pairs.join(a, "item_a")
        .join(b, "item_b")
        .select(
            "item_a",
            "item_b",
            "customers_a",
            "customers_b",
            "customers_both",
            (
                F.col("customers_both")
                / (F.col("customers_a") + F.col("customers_b") - F.col("customers_both")).cast("double")
            ).alias("jaccard"),
        )
    )


DISH_PAIR_AFFINITY_SQL = """
WITH has AS (
  SELECT DISTINCT customer_id, order_item FROM food_orders
  WHERE customer_id IS NOT NULL AND order_item IS NOT NULL
), per AS (SELECT order_item, count(*) AS c FROM has GROUP BY order_item),
pairs AS (
  SELECT x.order_item AS item_a, y.order_item AS item_b, count(*) AS both_
  FROM has x JOIN has y ON x.customer_id = y.customer_id AND x.order_item < y.order_item
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT item_a, item_b, pa.c AS customers_a, pb.c AS customers_b, both_ AS customers_both,
       both_ / (pa.c + pb.c - both_) AS jaccard
FROM pairs JOIN per pa ON pa.order_item = item_a JOIN per pb ON pb.order_item = item_b
"""
