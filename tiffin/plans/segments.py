"""Customer segments by k-means on order frequency, spend and recency.

Spark ML's ``KMeans`` (k-means|| start, Lloyd iterations) gives the first
centres. Its stopping rule (centre movement below a tolerance) can stop one
step before the assignment settles, so the result is refined with further
Lloyd steps until no customer changes cluster: then every customer's own
centre, the mean of its members, is the nearest one. Each step is one
aggregation over the features with the k centres as literals (k x 3 numbers
on the driver), so a step costs one pass and no join; the same pass counts
the points that changed centre, which decides when to stop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import money_sum
from tiffin.operators.lineage import materialize
from tiffin.plans.behaviour import distinct_orders

FEATURES = ["x_orders", "x_spend", "x_recency"]


def customer_features(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per customer: ln(1 + orders), ln(1 + max(0, spend)) and years since the last order."""
    ref = F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    o = distinct_orders(orders, "customer_id", "order_date").where(F.col("order_date") <= ref)
    per = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(money_sum("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
        F.max("order_date").alias("last"),
    )
    return per.select(
        "customer_id",
        F.log1p(F.col("n").cast("double")).alias("x_orders"),
        F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("x_spend"),
        (F.datediff(ref, F.col("last")) / F.lit(365.0)).alias("x_recency"),
    )


def _sq_dist(centre: list[float]) -> Column:
    gaps = [F.col(f) - F.lit(float(c)) for f, c in zip(FEATURES, centre)]
    return reduce(lambda a, b: a + b, [gap * gap for gap in gaps])


def nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (the lowest index among equals).

    Each distance stands in the expression once, so a row costs k distances.
    """
    d = [F.struct(_sq_dist(c).alias("gap"), F.lit(j).alias("at")) for j, c in enumerate(centres)]
    return (F.least(*d) if len(d) > 1 else d[0])["at"]


def _step(
    feats: DataFrame, centres: list[list[float]], previous: list[list[float]] | None
) -> tuple[dict[int, list[float]], dict[int, int], int]:
    """One pass: members' means and counts per nearest centre, and how many
    points are assigned differently than under ``previous`` centres."""
    assign = nearest(centres)
    moved = F.lit(1) if previous is None else (assign != nearest(previous)).cast("int")
    rows = (
        feats.groupBy(assign.alias("c"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(moved).alias("moved"), *[F.avg(f).alias(f) for f in FEATURES])
        .collect()
    )
    means = {r["c"]: [r[f] for f in FEATURES] for r in rows}
    sizes = {r["c"]: r["n"] for r in rows}
    return means, sizes, sum(r["moved"] for r in rows)


def _farthest_point(feats: DataFrame, centres: list[list[float]], taken: list[list[float]]) -> list[float] | None:
    """The point farthest from its nearest centre, excluding points already used as centres."""
    d = [_sq_dist(c) for c in centres]
    gap = F.least(*d) if len(d) > 1 else d[0]
    row = feats.where(gap > 0).orderBy(gap.desc(), *FEATURES).select(*FEATURES).limit(1).collect()
    return None if not row else [row[0][f] for f in FEATURES]


def kmeans_fixed_point(feats: DataFrame, k: int, seed: int = 7, max_steps: int = 500) -> list[list[float]]:
    """Centres at which assigning every point to its nearest centre reproduces the centres.

    An empty cluster is re-seeded with the point farthest from its centre, so
    with at least ``k`` distinct points every cluster keeps a member.
    """
    vec = VectorAssembler(inputCols=FEATURES, outputCol="__v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        extra = _farthest_point(feats, centres, centres)
        if extra is None:
            break
        centres.append(extra)
    previous = None
    for _ in range(max_steps):
        means, sizes, moved = _step(feats, centres, previous)
        empty = [j for j in range(len(centres)) if sizes.get(j, 0) == 0]
        if empty:
            new = [means.get(j, centres[j]) for j in range(len(centres))]
            for j in empty:
                seed_point = _farthest_point(feats, [c for i, c in enumerate(new) if i not in empty], new)
                if seed_point is None:
                    break
                new[j] = seed_point
            centres, previous = new, None
            continue
        # No point changed centre since the last step: the current centres are
        # the means of their own members, a fixed point of Lloyd's iteration.
        if previous is not None and moved == 0:
            return centres
        previous, centres = centres, [means[j] for j in range(len(centres))]
    raise RuntimeError("k-means did not settle within the step limit")


def customer_kmeans_segments(orders: DataFrame, as_of: dt.date | str, k: int = 5) -> DataFrame:
    """Each customer's three features and its segment 0..k-1 at a k-means fixed point."""
    feats = materialize(customer_features(orders, as_of), "kmeans-features")
    centres = kmeans_fixed_point(feats, k)
    return feats.select("customer_id", *FEATURES, nearest(centres).alias("cluster"))
