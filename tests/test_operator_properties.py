"""Property tests: the range-wise operators agree with Spark's own windows on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from tiffin.operators.sequence import previous_row

rows = st.lists(
    st.tuples(
        st.sampled_from([None, "hot", "hot", "hot", "a", "b"]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
        st.integers(min_value=0, max_value=20),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows, ranges=st.integers(min_value=1, max_value=7))
def test_previous_row_is_window_lag(spark, data, ranges):
    df = spark.createDataFrame([(i, g, d) for i, (g, _, d) in enumerate(data)], "id long, g string, day long")
    got = previous_row(df, ["g"], ["day", "id"], ["id"], ranges=ranges)
    w = Window.partitionBy("g").orderBy("day", "id")
    want = df.select("id", F.lag("id").over(w).alias("want"))
    assert {r["id"]: r["prev_id"] for r in got.collect()} == {r["id"]: r["want"] for r in want.collect()}
