"""How much each customer is expected to spend next.

A customer's spend is how often it orders times how much an order is worth.
Both are estimated from its own history, recent orders counting more, and
drawn towards the average of all customers, the more so the less is known of
it. The whole is then scaled so that the same forecast, made one period
earlier, would have met the orders that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import money
from tiffin.operators.lineage import materialize
from tiffin.plans.behaviour import distinct_orders

HORIZON_DAYS = 90
HALF_LIFE_DAYS = 180.0
# The average customer counts as much as this many days and orders of one's own.
PRIOR_DAYS, PRIOR_ORDERS = 60.0, 3.0


def _rates(history: DataFrame, end: Column) -> DataFrame:
    """Per customer, the expected orders a day and value of an order after ``end``, from orders until then."""
    age = F.datediff(end, "order_date")
    fade = lambda days: F.exp(-days * F.log(F.lit(2.0)) / HALF_LIFE_DAYS)
    known = history.where(F.col("order_date") <= end)
    own = known.groupBy("customer_id").agg(
        F.sum(fade(age)).alias("recent"), F.max(age).alias("since"), F.sum("amount").alias("spent"), F.count("amount").alias("orders")
    )
    # A day long ago counts less as well, or older customers would look lazy.
    days = (1 - fade(F.col("since") + 1)) * HALF_LIFE_DAYS / F.log(F.lit(2.0))
    own = own.withColumn("days", days)
    total = own.agg(*[F.sum(c).alias(c) for c in ("recent", "days", "spent", "orders")]).first()
    mean_rate = total["recent"] / total["days"] if total["days"] else 0.0
    mean_value = total["spent"] / total["orders"] if total["orders"] else 0.0
    rate = (F.col("recent") + PRIOR_DAYS * mean_rate) / (F.col("days") + PRIOR_DAYS)
    value = (F.coalesce("spent", F.lit(0.0)) + PRIOR_ORDERS * mean_value) / (F.col("orders") + PRIOR_ORDERS)
    return own.select("customer_id", F.greatest(rate * value, F.lit(0.0)).alias("daily"))


def customer_spend_forecast(orders: DataFrame, as_of: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """What each customer with an order until ``as_of`` will order in the ``horizon_days`` after it.

    Later orders are never looked at. Refunds lower a customer's average, but
    no forecast is below zero.
    """
    end = F.lit(as_of).cast("date")
    amount = F.coalesce(money("total_amount").cast("double"), F.when(F.col("total_amount").isNotNull(), F.lit(0.0)))
    past = distinct_orders(orders.where(F.col("order_date") <= end), "customer_id", "order_date").select("customer_id", "order_date", amount.alias("amount"))
    past = materialize(past, "spend-history")
    earlier = F.date_sub(end, horizon_days)
    expected = _rates(past, earlier).agg(F.sum("daily") * horizon_days).first()[0]
    # Customers who were new then are not part of that forecast, and leave room for those who come later now.
    known = past.where(F.col("order_date") <= earlier).select("customer_id").distinct()
    actual = past.where(F.col("order_date") > earlier).join(known, "customer_id", "left_semi").agg(F.sum("amount")).first()[0]
    scale = actual / expected if expected and actual and actual > 0 else 1.0
    return _rates(past, end).select("customer_id", (F.col("daily") * float(horizon_days * scale)).alias("expected_spend"))
