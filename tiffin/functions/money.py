"""Money and percentage arithmetic.

Amounts are stored as doubles with two decimals. Summing doubles depends on
row order, which would let two runs disagree in the last bit and split
revenue ties. Sums therefore run in ``decimal(28,2)`` and are cast to double
only at the end. An amount of 10^26 or more cannot be money: it counts as
missing instead of failing the report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def money(c: Column | str) -> Column:
    """An amount as an exact two-decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of non-null amounts; null when all are null."""
    return F.sum(money(c))


def to_double(c: Column) -> Column:
    return c.cast("double")


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of two longs (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 places, halves away from zero.

    Both arguments are integer counts (``part`` may be negative, as for a
    growth). The rounding runs in integer arithmetic on the exact fraction,
    ``sign(p) * ((20000 * |p| + w) div (2 * w)) / 100``, so no intermediate
    decimal scale can round twice. Null when ``whole`` is null or zero.
    """
    num = part.cast("long")
    den = whole.cast("long")
    hundredths = F.signum(num).cast("long") * int_div(
        F.abs(num) * F.lit(20000) + den, den * F.lit(2)
    )
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        hundredths / F.lit(100.0)
    )
