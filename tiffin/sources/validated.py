"""Loading the typed tables with their declared constraints enforced.

Every source row ends up in exactly one of two stored tables: the typed table,
or ``<table>_rejected`` with the constraint that it breaks. Tables load parents
first, so a row whose parent was rejected is rejected too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.absence import anti_join
from tiffin.operators.lineage import materialize
from tiffin.schema import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, TYPED_TABLES
from tiffin.sources.catalog import TableStore


def _failure(reason: str, column: str) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("column_name"))


def _broken(name: str, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with ``failure``, the first length or reference that a row breaks, or null."""
    limits = LENGTH_LIMITS[name]
    failures = [F.when(F.char_length(F.rtrim(F.col(c))) > limits[c], _failure("length", c)) for c in df.columns if c in limits]
    for child, column, parent, key in FOREIGN_KEYS:
        if child == name:
            # Values without a parent are few; a value that many rows share is looked up once.
            values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(f"no_{column}")).distinct()
            # Written first: Spark then knows that they are few and leaves the rows where they are.
            orphans = materialize(anti_join(values, parents[parent], f"no_{column}", key), "values-without-parent")
            df = df.join(orphans, df[column] == orphans[f"no_{column}"], "left")
            failures.append(F.when(F.col(f"no_{column}").isNotNull(), _failure("reference", column)))
    return df.select(*TYPED_TABLES[name].names, F.coalesce(*failures).alias("failure"))


def _without_repeats(marked: DataFrame, key: str) -> DataFrame:
    """Also mark all but one of the otherwise valid rows that share a key, and rows without one."""
    # Rows without a key need no comparison, so they are not gathered in one group.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*[c for c in marked.columns if c != "failure"]))
    same = Window.partitionBy(key, F.col("failure").isNull(), spread).orderBy(key)
    spare = F.col(key).isNull() | (F.col("nth") > 1)
    numbered = marked.withColumn("nth", F.row_number().over(same))
    return numbered.withColumn("failure", F.coalesce("failure", F.when(spare, _failure("key", key)))).drop("nth")


def load_valid_tables(sources: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Store the valid rows of the five tables, and the others whole as ``<table>_rejected``.

    A row is rejected for the first check it fails, by column order within a
    check: ``length``, a text over its limit, not counting spaces at its end;
    ``reference``, a reference to no stored row; ``key``, a primary key that is
    null or that another stored row has. Null references are legal. Returns
    one row per rejected one: ``table_name``, ``key_value``, ``reason`` and
    ``column_name``.
    """
    stored: dict[str, DataFrame] = {}
    reports = []
    for name, schema in TYPED_TABLES.items():
        key = PRIMARY_KEYS[name]
        checked = materialize(_without_repeats(_broken(name, sources[name], stored), key), "checked-table")
        stored[name] = store.write(name, checked.where("failure is null").select(*schema.names))
        rejected = store.write(f"{name}_rejected", checked.where("failure is not null").select(*schema.names, "failure.*"))
        reports.append(rejected.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "reason", "column_name"))
    return reduce(DataFrame.unionByName, reports)


def _length_sql(table: str) -> str:
    tests = "".join(f" WHEN length(rtrim({c}, ' ')) > {limit} THEN '{c}'" for c, limit in LENGTH_LIMITS[table].items())
    return f"(CASE{tests} END)"


def _checked_sql(table: str, references: str) -> str:
    key = PRIMARY_KEYS[table]
    return f"""{table}_c AS (
  SELECT *, {_length_sql(table)} AS too_long, {references} AS orphan FROM {table}
), {table}_n AS (
  SELECT *, row_number() OVER (PARTITION BY {key}, too_long IS NULL AND orphan IS NULL) AS n FROM {table}_c
), {table}_ok AS (SELECT * FROM {table}_n WHERE too_long IS NULL AND orphan IS NULL AND n = 1)"""


_REFERENCES = {
    "food_orders": "CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers_ok) THEN 'customer_id'"
    " WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_ok) THEN 'restaurant_id' END",
    "deliveries": "CASE WHEN order_id NOT IN (SELECT order_id FROM food_orders_ok) THEN 'order_id'"
    " WHEN rider_id NOT IN (SELECT rider_id FROM riders_ok) THEN 'rider_id' END",
}

LOAD_VALID_TABLES_SQL = (
    "WITH "
    + ",\n".join(_checked_sql(name, _REFERENCES.get(name, "NULL::VARCHAR")) for name in TYPED_TABLES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS key_value,"
        f" CASE WHEN too_long IS NOT NULL THEN 'length' WHEN orphan IS NOT NULL THEN 'reference' ELSE 'key' END AS reason,"
        f" coalesce(too_long, orphan, '{PRIMARY_KEYS[name]}') AS column_name"
        f" FROM {name}_n WHERE too_long IS NOT NULL OR orphan IS NOT NULL OR n > 1"
        for name in TYPED_TABLES
    )
)
