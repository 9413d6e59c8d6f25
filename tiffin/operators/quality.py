"""Data-quality audits: the constraints a relational schema would enforce on
write, re-aimed as whole-table Spark jobs that return the violations.

Every audit is a scan plus an aggregate or an anti join, so it scales with
the table and never brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.absence import anti_join


def null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``count``: rows in which at least one listed column is null.

    Rows are counted, not null cells; empty strings are not null.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.agg(F.count_if(any_null).cast("long").alias("count"))


def clean_nulls(df: DataFrame, required: Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Drop rows missing a required column; fill nulls of other columns with defaults.

    Columns keep their order and types; empty strings are left alone.
    """
    # Not ``na.drop``: it would also drop NaN, which is a value.
    kept = reduce(lambda rows, c: rows.where(F.col(c).isNotNull()), required, df)

    def filled(c: str):
        if c not in defaults:
            return F.col(c)
        return F.coalesce(F.col(c), F.lit(defaults[c]).cast(kept.schema[c].dataType)).alias(c)

    return kept.select(*[filled(c) for c in kept.columns])


def primary_key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Repeated or null primary-key values: ``table_name, key_value, n_rows``.

    One row per key value stored more than once, and one row with a null
    ``key_value`` per table holding null keys. Counting is a partial
    aggregate per key.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col("key_value").cast("long"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str, str, str]],
    primary_keys: Mapping[str, str],
) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    Returns ``child_table, fk_column, child_key, fk_value``; a repeated child
    row is reported as often as it is stored. Null references are legal.

    The orphan *values* are found first: the child's distinct references (an
    aggregate, so a customer with a third of the orders is one row) anti-joined
    to the parent keys. Only then are child rows matched to those few values,
    so the child table is never shuffled on a skewed reference.
    """
    parts = []
    for child, fk, parent, pk in foreign_keys:
        refs = tables[child].where(F.col(fk).isNotNull()).select(F.col(fk).cast("long").alias("fk_value"))
        orphans = anti_join(refs.distinct(), tables[parent], "fk_value", pk)
        rows = tables[child].where(F.col(fk).isNotNull()).select(
            F.col(primary_keys[child]).cast("long").alias("child_key"), F.col(fk).cast("long").alias("fk_value")
        )
        parts.append(
            rows.join(orphans, "fk_value", "left_semi").select(
                F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"), "child_key", "fk_value"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def length_violations(
    tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]], primary_keys: Mapping[str, str]
) -> DataFrame:
    """Text longer than its declared length: ``table_name, key_value, column_name, length``.

    Length is in Unicode characters after removing trailing spaces (which a
    fixed-length column may pad with); leading spaces count. Each table is
    scanned once: every limited column's length is measured in the same pass
    and only the violations are expanded into rows.
    """
    parts = []
    for name, cols in limits.items():
        lengths = {col: F.char_length(F.rtrim(F.col(col))) for col in cols}
        # A cheap row test first; the per-column list is built only for the
        # few rows that break at least one limit.
        any_long = reduce(lambda a, b: a | b, [lengths[c] > limit for c, limit in cols.items()])
        checks = F.array(
            *[
                F.when(
                    lengths[c] > limit,
                    F.struct(F.lit(c).alias("column_name"), lengths[c].cast("int").alias("length")),
                )
                for c, limit in cols.items()
            ]
        )
        flagged = tables[name].where(any_long).select(
            F.col(primary_keys[name]).cast("long").alias("key_value"), checks.alias("bad")
        )
        parts.append(
            flagged.select(F.lit(name).alias("table_name"), "key_value", F.explode("bad").alias("b"))
            .where(F.col("b").isNotNull())
            .select("table_name", "key_value", "b.column_name", "b.length")
        )
    return reduce(DataFrame.unionByName, parts)


def status_value_audit(
    columns: Sequence[tuple[str, str, DataFrame, Sequence[str]]],
) -> DataFrame:
    """Every stored value of each status column with its count and canonical flag.

    ``columns`` holds (table name, column name, table, canonical values).
    Values are exact text; null is a value and never canonical.
    """
    parts = []
    for table, col, df, canonical in columns:
        counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                "value",
                "n_rows",
                F.coalesce(F.col("value").isin(list(canonical)), F.lit(False)).alias("is_canonical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all columns with nulls equal."""
    return df.distinct()


def repeated_delivery_orders(deliveries: DataFrame, delivered_status: str) -> DataFrame:
    """Orders with two or more distinct delivery ids: the fan-out behind inflated joins.

    Copies of one delivery count once. ``n_delivered`` counts distinct ids
    whose status is exactly ``delivered_status``.
    """
    per_delivery = (
        deliveries.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "delivery_id")
        .agg(F.max((F.col("delivery_status") == F.lit(delivered_status)).cast("int")).alias("ok"))
    )
    return (
        per_delivery.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"), F.sum(F.coalesce("ok", F.lit(0))).cast("long").alias("n_delivered"))
        .where(F.col("n_deliveries") >= 2)
    )
