"""Compare all members of many bins with each other, crowded bins included.

A bin of more than ``TILE_ROWS`` members is cut into parts, and every two parts
meet in a tile of their own, so no task ever holds a whole crowded bin. A tile
returns few rows, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def tiled(binned: DataFrame, keys: list[str], least: int = 2) -> DataFrame:
    """Rows ``keys`` and ``id`` with the tiles they belong to; bins of fewer than ``least`` members are left out.

    Rows of a tile are compared if their ``side`` differs or is 2.
    """
    parts = F.ceil(F.count("*") / TILE_ROWS).cast("int")
    crowds = binned.groupBy(*keys).agg(parts.alias("parts"), F.count("*").alias("members")).where(F.col("members") >= least).drop("members")
    placed = binned.join(crowds, keys).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.least("own", "other").cast("long") * F.col("parts") + F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return placed.withColumns({"tile": tile, "side": side}).drop("own", "other", "parts")


def compare_tiles(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each tile of each bin."""
    keys = [*keys, "tile"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            changed = np.zeros(max(0, len(table) - 1), bool)
            for key in keys:
                values = np.asarray(table.column(key))
                changed |= values[1:] != values[:-1]
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1 and (found := compare(table.slice(a, b - a))):
                    yield found
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest) > 1 and (found := compare(rest)):
            yield found

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def comparable(side: np.ndarray) -> np.ndarray:
    """Which rows of a tile are to be compared with which."""
    allowed = (side[:, None] != side[None, :]) | (side == 2)[:, None]
    np.fill_diagonal(allowed, False)
    return allowed


def smallest_reachable(ids: np.ndarray, close: np.ndarray) -> np.ndarray:
    """For each row the smallest id that links inside the tile reach."""
    towards, before = ids, None
    while before is None or (towards != before).any():
        before = towards
        towards = np.minimum(towards, np.where(close, towards[None, :], np.iinfo(np.int64).max).min(1))
    return towards
