"""Predictive reports: churn risk, delivery-time estimates, demand forecasts and
dish recommendations.

Features are built with grouped aggregates over the order and delivery
tables; models come from Spark ML, which trains by distributed passes over
the feature rows. Every model is fitted on history before a cutoff and
applied after it, so its quality can be measured on the days it did not see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import SECONDS_PER_DAY, hour_of_day, money_sum, weekday_number
from tiffin.operators.lineage import materialize
from tiffin.operators.ordered import row_numbers
from tiffin.operators.ranking import dense_ids
from tiffin.plans.behaviour import distinct_orders
from tiffin.schema import DELIVERED


def _date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def _shift(d: dt.date | str, days: int) -> dt.date:
    base = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return base + dt.timedelta(days=days)


# Churn


CHURN_FEATURES = ["recency_days", "orders_90d", "orders_365d", "spend_365d", "tenure_days", "restaurants_365d"]


def _churn_aggregates(ref: Column, horizon_days: int, tag: str) -> list[Column]:
    """Per-customer aggregates describing behaviour up to ``ref`` and the outcome after it."""
    d = F.col("order_date")
    upto = d <= ref
    recent = (d > F.date_sub(ref, 365)) & upto
    return [
        F.datediff(ref, F.max(F.when(upto, d))).alias(f"recency_days{tag}"),
        F.count_if((d > F.date_sub(ref, 90)) & upto).alias(f"orders_90d{tag}"),
        F.count_if(recent).alias(f"orders_365d{tag}"),
        F.coalesce(money_sum(F.when(recent, F.col("total_amount"))), F.lit(0)).cast("double").alias(f"spend_365d{tag}"),
        F.datediff(ref, F.min(F.when(upto, d))).alias(f"tenure_days{tag}"),
        F.countDistinct(F.when(recent, F.col("restaurant_id"))).alias(f"restaurants_365d{tag}"),
        F.count_if((d > ref) & (d <= F.date_add(ref, horizon_days))).alias(f"after{tag}"),
    ]


def churn_features(
    orders: DataFrame, cutoffs: dict[str, dt.date | str], horizon_days: int = 90
) -> dict[str, DataFrame]:
    """Per customer active in the year up to each cutoff: behaviour features and the label.

    ``churned`` is 1 when the customer has no order in the ``horizon_days``
    after the cutoff (known only when that period is in the data). All
    cutoffs are served by one grouped pass over the distinct orders.
    """
    o = distinct_orders(orders, "customer_id", "order_date").select(
        "customer_id", "order_date", "total_amount", "restaurant_id"
    )
    aggs = [a for name, cut in cutoffs.items() for a in _churn_aggregates(_date(cut), horizon_days, "_" + name)]
    per = materialize(o.groupBy("customer_id").agg(*aggs), "churn-features")
    out = {}
    for name in cutoffs:
        tag = "_" + name
        out[name] = per.where(F.col("orders_365d" + tag) > 0).select(
            "customer_id",
            *[F.col(c + tag).alias(c) for c in CHURN_FEATURES],
            F.when(F.col("after" + tag) > 0, 0.0).otherwise(1.0).alias("churned"),
        )
    return out


def churn_prediction(orders: DataFrame, cutoff: dt.date | str, horizon_days: int = 90) -> DataFrame:
    """Each active customer's probability of no order in the ``horizon_days`` after ``cutoff``.

    A logistic regression is trained on the same features taken
    ``horizon_days`` earlier, whose outcome is already known, and applied at
    the cutoff. Returns the features, ``churn_probability`` and, where the
    data already covers the horizon, the actual ``churned`` outcome.
    """
    frames = churn_features(orders, {"train": _shift(cutoff, -horizon_days), "score": cutoff}, horizon_days)
    train, score = frames["train"], frames["score"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="churned", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(score)
    return scored.select(
        "customer_id",
        *CHURN_FEATURES,
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        F.col("churned").cast("int").alias("churned"),
    )


# Delivery time


def delivery_records(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered records with their wrapped minutes and context (each delivery and order once)."""
    d = (
        deliveries.where(F.col("delivery_status") == F.lit(DELIVERED))
        .dropDuplicates(["delivery_id"])
        .select("delivery_id", "order_id", "delivery_time", "rider_id")
    )
    o = distinct_orders(orders, "order_date", "order_time").select(
        "order_id", "restaurant_id", "order_date", "order_time"
    )
    minutes = F.pmod(F.col("delivery_time") - F.col("order_time"), F.lit(SECONDS_PER_DAY)) / F.lit(60.0)
    return (
        d.join(o, "order_id")
        .join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
        .select(
            "delivery_id",
            "order_id",
            "rider_id",
            "restaurant_id",
            F.coalesce(F.col("city"), F.lit("(none)")).alias("city"),
            "order_date",
            hour_of_day(F.col("order_time")).alias("hour"),
            weekday_number(F.col("order_date")).alias("weekday"),
            minutes.alias("minutes"),
        )
        .where(F.col("minutes").isNotNull())
    )


def _history_sums(train: DataFrame, key: str, prefix: str) -> DataFrame:
    return train.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("minutes").alias(f"{prefix}_sum"), F.count(F.lit(1)).alias(f"{prefix}_n")
    )


def _shrunk_mean(prefix: str, overall: float, prior: float, leave_out: bool) -> F.Column:
    """History mean shrunk toward ``overall``: ``(sum + prior * overall) / (n + prior)``.

    A key with few records stays close to the overall mean, so chance
    variation is not read as a habit. With ``leave_out`` the record's own
    minutes are taken out of its key's history, so a training row never
    sees its own answer among its features.
    """
    s_, n_ = F.coalesce(F.col(f"{prefix}_sum"), F.lit(0.0)), F.coalesce(F.col(f"{prefix}_n"), F.lit(0))
    if leave_out:
        s_, n_ = s_ - F.col("minutes"), n_ - F.lit(1)
    return (s_ + F.lit(prior * overall)) / (n_ + F.lit(prior))


# Records a rider or restaurant mean is worth before it moves away from the overall mean.
HISTORY_PRIOR = 50.0


def delivery_time_model(
    orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame, riders: DataFrame, split: dt.date | str
) -> DataFrame:
    """Predicted minutes for each delivered record dated after ``split``.

    Trained on the records up to ``split``: a regularised linear model over
    city, hour and weekday indicators and the restaurant's and rider's
    shrunk mean minutes in the training history (leave-one-out for the
    training rows; unknown ones take the overall mean). Returns each record with its actual and predicted minutes.
    """
    rec = delivery_records(orders, deliveries, restaurants).join(
        riders.select("rider_id", "sign_up"), "rider_id", "left"
    )
    # Read for the mean, both histories, training and prediction.
    rec = materialize(rec, "delivery-records")
    ref = _date(split)
    train = rec.where(F.col("order_date") <= ref)
    test = rec.where(F.col("order_date") > ref)
    overall = train.agg(F.avg("minutes")).first()[0] or 0.0
    rest = _history_sums(train, "restaurant_id", "rest")
    rider = _history_sums(train, "rider_id", "rider")

    def enrich(df: DataFrame, leave_out: bool) -> DataFrame:
        out = df.join(rest, "restaurant_id", "left").join(rider, "rider_id", "left")
        return out.select(
            "*",
            _shrunk_mean("rest", overall, HISTORY_PRIOR, leave_out).alias("rest_hist"),
            _shrunk_mean("rider", overall, HISTORY_PRIOR, leave_out).alias("rider_hist"),
            F.log1p(F.coalesce(F.col("rider_n"), F.lit(0)).cast("double")).alias("rider_log_count"),
            F.col("hour").cast("string").alias("hour_s"),
            F.col("weekday").cast("string").alias("weekday_s"),
        )

    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["city", "hour_s", "weekday_s"], outputCols=["city_ix", "hour_ix", "wd_ix"],
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=["city_ix", "hour_ix", "wd_ix"], outputCols=["city_oh", "hour_oh", "wd_oh"],
                          handleInvalid="keep"),
            VectorAssembler(
                inputCols=["city_oh", "hour_oh", "wd_oh", "rest_hist", "rider_hist", "rider_log_count"],
                outputCol="features",
            ),
            LinearRegression(labelCol="minutes", featuresCol="features", regParam=1.0, elasticNetParam=0.0),
        ]
    )
    model = pipe.fit(enrich(train, True))
    return model.transform(enrich(test, False)).select(
        "delivery_id",
        "order_id",
        "rider_id",
        "restaurant_id",
        "city",
        "order_date",
        "hour",
        "weekday",
        F.col("minutes").alias("actual_minutes"),
        F.col("prediction").alias("predicted_minutes"),
    )


# Demand


def demand_forecast(
    orders: DataFrame, restaurants: DataFrame, last_day: dt.date | str, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Daily orders per restaurant for the ``horizon_days`` after ``last_day``.

    ``forecast = level * weekday_factor * season``:

    * ``level``: the restaurant's mean daily orders over the last
      ``history_weeks`` weeks, days without orders counting as zero;
    * ``weekday_factor``: that weekday's share of orders over the past year,
      pooled over all restaurants (seven numbers), relative to an even week;
    * ``season``: all restaurants' orders in the year-earlier days matching
      the horizon, over those in the year-earlier history window, per day
      (one number; 1 without a year of history).

    Pooling the weekday and season factors keeps them stable for small
    outlets. Every restaurant that ever had an order gets ``horizon_days``
    rows; the forecast is 0 if it had none in the history window.
    """
    ref = _date(last_day)
    span = history_weeks * 7
    o = distinct_orders(orders, "restaurant_id", "order_date").select("restaurant_id", "order_date")
    daily = o.groupBy("restaurant_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    in_hist = (F.col("order_date") > F.date_sub(ref, span)) & (F.col("order_date") <= ref)
    recent = F.coalesce(F.sum(F.when(in_hist, F.col("n"))), F.lit(0))
    level = daily.groupBy("restaurant_id").agg((recent / F.lit(float(span))).alias("level"))
    past_year = (F.col("order_date") > F.date_sub(ref, 364)) & (F.col("order_date") <= ref)
    weekly = daily.where(past_year).groupBy(weekday_number(F.col("order_date")).alias("weekday")).agg(
        F.sum("n").alias("wn")
    )
    total = weekly.agg(F.sum("wn")).first()[0] or 0
    factors = weekly.select("weekday", (F.col("wn") * F.lit(7.0) / F.lit(float(max(total, 1)))).alias("wf"))
    ly_ref = F.add_months(ref, -12)
    season_row = daily.agg(
        F.sum(F.when((F.col("order_date") > ly_ref) & (F.col("order_date") <= F.date_add(ly_ref, horizon_days)), F.col("n"))).alias("nxt"),
        F.sum(F.when((F.col("order_date") > F.date_sub(ly_ref, span)) & (F.col("order_date") <= ly_ref), F.col("n"))).alias("hist"),
    ).first()
    season = 1.0
    if season_row["nxt"] and season_row["hist"]:
        season = (season_row["nxt"] / horizon_days) / (season_row["hist"] / span)
    days = restaurants.select("restaurant_id", "city").join(level, "restaurant_id").select(
        "restaurant_id",
        "city",
        "level",
        F.explode(F.sequence(F.date_add(ref, 1), F.date_add(ref, horizon_days))).alias("forecast_date"),
    )
    return (
        days.withColumn("weekday", weekday_number(F.col("forecast_date")))
        .join(F.broadcast(factors), "weekday", "left")
        .select(
            "restaurant_id",
            "city",
            "forecast_date",
            (F.col("level") * F.coalesce(F.col("wf"), F.lit(1.0)) * F.lit(season)).alias("forecast_orders"),
        )
    )


def actual_daily_orders(orders: DataFrame) -> DataFrame:
    """Orders per restaurant and day, for comparing forecasts with what happened."""
    o = distinct_orders(orders, "restaurant_id", "order_date")
    return o.groupBy("restaurant_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))


# Recommendations


def _customer_dishes(orders: DataFrame) -> DataFrame:
    """How often each customer ordered each dish; spellings that differ in case or outer spaces are one dish."""
    return (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_item").isNotNull())
        .withColumn("order_item", F.lower(F.trim("order_item")))
        .groupBy("customer_id", "order_item")
        .agg(F.count(F.lit(1)).cast("float").alias("times"))
    )


def _as_written(recs: DataFrame, orders: DataFrame) -> DataFrame:
    """Recommendations with each dish in its most frequent spelling."""
    written = orders.where(F.col("order_item").isNotNull()).groupBy("order_item").agg(F.count(F.lit(1)).alias("times"))
    names = written.groupBy(F.lower(F.trim("order_item")).alias("dish")).agg(
        F.max_by("order_item", F.struct("times", "order_item")).alias("name")
    )
    joined = recs.join(names, recs["order_item"] == names["dish"])
    return joined.select("customer_id", F.col("name").alias("order_item"), "score", "rank")


def popular_unseen_dishes(orders: DataFrame, n: int = 5) -> DataFrame:
    """For each customer, the ``n`` dishes most customers have ordered that it has not.

    ``score`` is the share of all customers who ordered the dish. Dishes get
    one position each in popularity order (ties by text); a customer that
    has had ``s`` dishes finds its answer among the first ``n + s``
    positions, so each customer is joined to exactly that many candidates
    by position, an equi-join, and the seen ones are removed. No customer
    looks beyond the most dishes anyone has had, so only those positions are
    joined; Spark broadcasts them if they are few.
    """
    has = materialize(_customer_dishes(orders).select("customer_id", "order_item"), "customer-dishes")
    seen = has.groupBy("customer_id").agg(F.count(F.lit(1)).alias("s"))
    totals = seen.agg(F.count(F.lit(1)).alias("customers"), F.max("s").alias("most")).first()
    pop = materialize(has.groupBy("order_item").agg(F.count(F.lit(1)).alias("buyers")), "dish-buyers")
    order = [F.col("buyers").desc(), F.col("order_item").asc()]
    ranked = row_numbers(pop, order, "pos").where(F.col("pos") <= F.lit(n + (totals["most"] or 0)))
    score = F.col("buyers") / F.lit(float(max(totals["customers"], 1)))
    positions = ranked.select("order_item", "pos", score.alias("score"))
    wanted = seen.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("s") + F.lit(n))).alias("pos"))
    candidates = wanted.join(positions, "pos").join(has, ["customer_id", "order_item"], "left_anti")
    top = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy("pos")))
    return _as_written(top.where(F.col("rank") <= n), orders)


def als_dish_recommendations(orders: DataFrame, n: int = 5, seed: int = 3) -> DataFrame:
    """For each customer, the ``n`` unseen dishes with the highest implicit-ALS preference.

    Implicit-feedback ALS on (customer, dish, times ordered). Customers and
    dishes get dense integer ids from an exact distributed dense rank, so no
    id list passes through the driver. ALS returns each customer's best
    dishes overall; asking for ``n`` plus the most dishes any customer has
    already ordered guarantees ``n`` unseen ones remain after removing the
    seen dishes (where that many exist).
    """
    has = _customer_dishes(orders)
    cust = dense_ids(has, "customer_id", "u")
    dish = dense_ids(has, "order_item", "i")
    data = has.join(cust, "customer_id").join(dish, "order_item")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="times", implicitPrefs=True, rank=8, maxIter=10,
        regParam=1.0, alpha=40.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(data.select(F.col("u") - 1, F.col("i") - 1, "times").toDF("u", "i", "times"))
    most_seen = has.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    recs = model.recommendForAllUsers(n + int(most_seen)).select(
        (F.col("u") + 1).alias("u"), F.posexplode("recommendations").alias("pos", "r")
    )
    recs = recs.select("u", (F.col("r.i") + 1).alias("i"), F.col("r.rating").alias("score"))
    unseen = recs.join(data.select("u", "i"), ["u", "i"], "left_anti")
    top = unseen.withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy(F.col("score").desc(), "i")))
    named = top.where(F.col("rank") <= n).join(cust, "u").join(dish, "i")
    return _as_written(named.withColumn("score", F.col("score").cast("double")), orders)


def dish_recommendations(orders: DataFrame, n: int = 5, method: str = "popular") -> DataFrame:
    """For each customer, the ``n`` dishes it has not ordered that it is most likely to order.

    ``method`` "popular" ranks unseen dishes by how many customers ordered
    them; "als" by a personal implicit-feedback factor model. On order
    histories where choice follows overall popularity (no personal taste
    beyond it) "popular" predicts later first-time orders better, which is
    why it is the default; "als" pays off when customers have tastes of
    their own.
    """
    if method == "popular":
        return popular_unseen_dishes(orders, n)
    if method == "als":
        return als_dish_recommendations(orders, n)
    raise ValueError(f"unknown method {method!r}")
