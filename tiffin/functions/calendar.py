"""Calendar expressions on order dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date_lit(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def trailing_year(d: Column, as_of: dt.date | str | Column | None) -> Column:
    """On or after ``as_of`` minus one calendar year; no upper bound.

    With ``as_of`` None the session's current date is used. A plain date
    comparison is pushed into the Parquet scan as a range filter.
    """
    ref = F.current_date() if as_of is None else _date_lit(as_of)
    return d >= F.add_months(ref, -12)


def year_range(d: Column, year: int) -> Column:
    """``d`` falls in calendar ``year``, written as a half-open date range.

    ``year(d) = y`` would only push ``IsNotNull`` into the scan; a range on the
    raw column reaches Parquet row-group statistics.
    """
    lo = dt.date(year, 1, 1).isoformat()
    hi = dt.date(year + 1, 1, 1).isoformat()
    return (d >= F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date"))


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """Two-digit month and two-digit year, 'MM-yy', such as '01-24'."""
    return F.date_format(d, "MM-yy")


def weekday_label(d: Column) -> Column:
    """English weekday name right-padded to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def weekday_number(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.call_function("weekday", d) + F.lit(1)


def season(d: Column) -> Column:
    """'Spring' for April to June, 'Summer' for July and August, else 'Winter'.

    Null dates fall to 'Winter' with the other months.
    """
    m = F.month(d)
    return (
        F.when(m.between(4, 6), F.lit("Spring"))
        .when(m.between(7, 8), F.lit("Summer"))
        .otherwise(F.lit("Winter"))
    )
