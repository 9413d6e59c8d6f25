"""Operators against brute force on small built rows: ties, nulls, a hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiffin.operators.absence import anti_join, not_in
from tiffin.operators.ordered import row_numbers
from tiffin.operators.sequence import previous_row


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        # Group None holds about a third of the rows; values repeat and include nulls.
        g = None if i % 3 == 0 else rng.choice(["a", "b", "c", "d"])
        v = None if rng.random() < 0.03 else rng.randint(-50, 400) / 4
        rows.append((i, g, v, rng.randint(0, 30)))
    return spark.createDataFrame(rows, "id long, g string, v double, day int")


@pytest.mark.parametrize("ranges", [None, 5])
def test_previous_row_matches_lag(skewed, ranges):
    df = skewed.where("day is not null")
    got = previous_row(df, ["g"], ["day", "id"], ["id", "v"], ranges=ranges)
    w = Window.partitionBy("g").orderBy("day", "id")
    want = df.select("id", F.lag("id").over(w).alias("wid"), F.lag("v").over(w).alias("wv"))
    j = got.join(want, "id")
    assert j.count() == df.count()
    bad = j.where(~F.col("prev_id").eqNullSafe(F.col("wid")) | ~F.col("prev_v").eqNullSafe(F.col("wv")))
    assert bad.count() == 0


def test_not_in_three_cases(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    plain = spark.createDataFrame([(1,), (3,)], "k long")
    assert sorted((r["k"] is None, r["k"]) for r in not_in(left, empty, "k").collect()) == [
        (False, 1),
        (False, 2),
        (True, None),
    ]
    assert not_in(left, with_null, "k").count() == 0
    assert [r["k"] for r in not_in(left, plain, "k").collect()] == [2]
    assert sorted(r["k"] for r in anti_join(left, with_null, "k").where("k is not null").collect()) == [2]


@pytest.mark.parametrize("ranges", [None, 6])
def test_row_numbers_follow_the_order(skewed, ranges):
    order = [F.col("g").asc_nulls_first(), F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["at"] for r in row_numbers(skewed, order, "at", ranges).collect()}
    want = skewed.select("id", F.row_number().over(Window.orderBy(*order)).alias("at")).collect()
    assert got == {r["id"]: r["at"] for r in want}
