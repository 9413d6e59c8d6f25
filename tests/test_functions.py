"""Column functions on built values: rounding, labels, wrapped durations, seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiffin.functions import (
    month_label,
    parse_clock,
    percent_2dp,
    season,
    slot_end,
    slot_label,
    slot_start,
    time_difference,
    weekday_label,
    weekday_number,
    wrapped_minutes,
)


def one(spark, col, ddl="x int", value=(0,)):
    return spark.createDataFrame([value], ddl).select(col.alias("r")).first()["r"]


def test_percent_rounds_exact_halves_away_from_zero(spark):
    cases = [(23, 160, 14.38), (1, 3, 33.33), (2, 3, 66.67), (-1, 8, -12.5), (-23, 160, -14.38), (0, 5, 0.0),
             (5, 0, None), (1, None, None)]
    df = spark.createDataFrame(cases, "p long, w long, want double")
    got = df.select(percent_2dp(F.col("p"), F.col("w")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_slots_and_labels(spark):
    times = [0, 3599, 3600, 7199, 7200, 86399, None]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    rows = df.select(slot_label(F.col("t")), slot_start(F.col("t")), slot_end(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        ("00:00 - 02:00", 0, 2), ("00:00 - 02:00", 0, 2), ("00:00 - 02:00", 0, 2), ("00:00 - 02:00", 0, 2),
        ("02:00 - 04:00", 2, 4), ("22:00 - 00:00", 22, 24), (None, None, None),
    ]


def test_durations_wrap_at_midnight(spark):
    df = spark.createDataFrame([(85800, 600), (43200, 43200), (100, None)], "a int, b int")
    rows = df.select(time_difference(F.col("a"), F.col("b")), wrapped_minutes(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(-85200, 20.0), (0, 0.0), (None, None)]


def test_calendar_labels(spark):
    d = dt.date(2024, 1, 3)
    assert one(spark, month_label(F.col("d")), "d date", (d,)) == "01-24"
    assert one(spark, weekday_label(F.col("d")), "d date", (d,)) == "Wednesday"
    assert one(spark, weekday_label(F.col("d")), "d date", (dt.date(2024, 1, 1),)) == "Monday   "
    assert one(spark, weekday_number(F.col("d")), "d date", (dt.date(2024, 1, 7),)) == 7
    seasons = [one(spark, season(F.col("d")), "d date", (dt.date(2024, m, 1),)) for m in range(1, 13)]
    assert seasons == ["Winter"] * 3 + ["Spring"] * 3 + ["Summer"] * 2 + ["Winter"] * 4
    assert one(spark, season(F.col("d")), "d date", (None,)) == "Winter"


def test_parse_clock(spark):
    df = spark.createDataFrame([("00:00:00",), ("23:59:59",), ("24:00:00",), ("7:05:00",), ("12:60:00",)], "s string")
    assert [r[0] for r in df.select(parse_clock(F.col("s"))).collect()] == [0, 86399, None, None, None]
