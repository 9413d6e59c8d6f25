"""Absence tests: rows of one table with no match in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right``.

    A plain ``left_anti`` join: Spark shuffles both sides on the key (or
    broadcasts ``right`` when adaptive execution measures it small), and a
    null left key never matches.
    """
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("__absent_key")).where(F.col("__absent_key").isNotNull())
    return left.join(keys, left[left_key] == keys["__absent_key"], "left_anti")


def not_in(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None, unmatched: bool = False
) -> DataFrame:
    """Rows of ``left`` for which ``left_key NOT IN (SELECT right_key FROM right)`` holds.

    SQL's three-valued ``NOT IN``:

    * an empty ``right`` keeps every row, null keys included;
    * otherwise a single null on the right keeps no row;
    * otherwise rows with a null left key are dropped and the rest are
      anti-joined.

    Spark plans ``NOT IN`` as a null-aware anti join that broadcasts the right
    side whatever its size. Here the right side is reduced to one row (its row
    count and null-key count), the case is chosen on the driver, and the common
    case runs as a shuffled ``left_anti`` join that scales with both sides.
    With ``unmatched``, ``left`` is the outcome of such a join already, and
    only the rules on nulls are left to apply.
    """
    right_key = right_key or left_key
    stats = right.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(right_key).isNull()).alias("nulls"),
    ).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.where(F.lit(False))
    known = left.where(F.col(left_key).isNotNull())
    return known if unmatched else anti_join(known, right, left_key, right_key)
