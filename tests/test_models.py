"""Model-based reports checked by their defining property or on held-out days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tiffin.plans.segments import FEATURES, customer_kmeans_segments, nearest
from tiffin.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_nearest_centre_measures_each_distance_once(spark):
    centres = [[0.0, 0.0, 0.0], [2.0, 0.0, 0.0], [2.0, 0.0, 0.0], [0.0, 5.0, 0.0]]
    points = spark.createDataFrame([(0.5, 0.0, 0.0), (1.0, 0.0, 0.0), (1.5, 0.0, 0.0), (0.0, 4.0, 1.0)], FEATURES)
    assert [r[0] for r in points.select(nearest(centres)).collect()] == [0, 0, 1, 3]
    assert str(nearest(centres)).count("x_spend") == 2 * len(centres)


def _check_shape(recs, seen, n):
    assert recs.join(seen, ["customer_id", "order_item"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("k"))
    assert per.where(f"m > {n} or k > {n} or m != k").count() == 0
