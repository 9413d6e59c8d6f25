"""The previous row of each group, without a one-task window.

``lag() OVER (PARTITION BY customer ORDER BY date)`` puts all of a customer's
rows in one task; a corporate account with a third of the orders would make
that task a third of the job. Here ``lag`` runs inside sorted ranges that may
cut through a group (``operators/ordered.py``), and the first row of a range
takes its values from the last row of the range before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.lineage import materialize
from tiffin.operators.ordered import RANGE, in_ranges


def previous_row(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    *,
    prefix: str = "prev_",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row.

    Rows are ordered by ``order_cols`` ascending, nulls first, within each
    group of ``partition_cols``; the order must be unique within a group. The
    first row of a group gets nulls. ``ranges`` is the number of sorted
    ranges, by default Spark's choice.

    The input is written once to shared storage, and again in its ranges.
    """
    parts, order = list(partition_cols), [*partition_cols, *order_cols]
    ranged = in_ranges(materialize(df, "previous-row-input"), [F.col(c).asc_nulls_first() for c in order], ranges)
    inside = Window.partitionBy(RANGE, *parts).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    named = lambda columns, name: F.struct(F.lit(0).alias("any"), *[F.col(c).alias(f"{name}{i}") for i, c in enumerate(columns)])
    lagged = ranged.withColumn("__before", F.lag(named(carry_cols, "carry")).over(inside))

    last = F.max_by(F.struct(named(parts, "part").alias("group"), named(carry_cols, "carry").alias("row")), named(order, "order"))
    ends = ranged.groupBy(RANGE).agg(last.alias("end"))
    carried = ends.select(F.col(RANGE).alias("__next"), F.lag("end").over(Window.orderBy(RANGE)).alias("__end"))
    # One row per range, so small enough for every task.
    joined = lagged.join(F.broadcast(carried), F.col(RANGE) == F.col("__next"), "left")
    goes_on = named(parts, "part").eqNullSafe(F.col("__end.group"))
    before = F.coalesce("__before", F.when(goes_on, F.col("__end.row")))
    return joined.withColumn("__before", before).select(*df.columns, *[F.col(f"__before.carry{i}").alias(prefix + c) for i, c in enumerate(carry_cols)])
