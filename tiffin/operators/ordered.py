"""Rows in one global order, many ranges at a time.

A window over a whole table, or over a group that holds a third of it, runs
in one task. Here rows are dealt out by ranges of their order, and Spark's
window functions run inside each range. What a range needs to know of earlier
ones fits in one small row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.lineage import materialize

RANGE = "__range"


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df``, written once, with ``__range``: every row of a range comes before all rows of the next one.

    ``ranges`` is the number of ranges, by default Spark's choice. Finding
    their bounds reads ``df`` once more than writing it.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return materialize(dealt.withColumn(RANGE, F.spark_partition_id()), "ranges")


def row_numbers(df: DataFrame, order: Sequence[Column], out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: 1 for the first row in ``order``, 2 for the next, and so on over the whole table."""
    ranged = in_ranges(df.drop(out), order, ranges)
    sizes = ranged.groupBy(RANGE).agg(F.count("*").alias("__size"))
    earlier = sizes.select(RANGE, (F.sum("__size").over(Window.orderBy(RANGE)) - F.col("__size")).alias("__earlier"))
    inside = ranged.withColumn("__at", F.row_number().over(Window.partitionBy(RANGE).orderBy(*order)))
    # One row per range, so small enough for every task.
    numbered = inside.join(F.broadcast(earlier), RANGE)
    return numbered.withColumn(out, F.col("__at") + F.col("__earlier")).drop(RANGE, "__at", "__earlier")
