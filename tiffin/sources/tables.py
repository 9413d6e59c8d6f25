"""Reading the stored tables.

Tables are Parquet files or directories named after the table under one base
path. Reads declare no options, so Catalyst prunes columns and pushes filters
into the scan of whatever a report needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.schema import ALL_TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declaration."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: StructType, name: str, strict: bool = True) -> DataFrame:
    """Check ``df`` against the declared columns and return them in declared order.

    ``strict`` requires exactly the declared names and types in order (a file
    being loaded). Otherwise every declared column must be present with its
    declared type, in any position, and other columns are left out: a stored
    table partitioned on one of its columns lists that column last.
    """
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if strict:
        if got != want:
            raise SchemaMismatch(f"{name}: expected {want}, found {got}")
        return df
    have = dict(got)
    wrong = [(c, t, have.get(c)) for c, t in want if have.get(c) != t]
    if wrong:
        raise SchemaMismatch(f"{name}: columns missing or of another type (column, declared, found): {wrong}")
    return df if [c for c, _ in got] == [c for c, _ in want] else df.select(*[c for c, _ in want])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the six tables whole, checking its declared schema."""
    if name not in ALL_TABLES:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(ALL_TABLES)}")
    df = spark.read.parquet(table_path(base, name))
    return check_schema(df, ALL_TABLES[name], name, strict=False)


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Every stored row of a table, as stored, with its declared columns in order."""
    return read_table(spark, base, name)


class Tables:
    """Lazily read tables under one base path.

    Each property is a plain DataFrame over the files; nothing is cached, so
    every report reads only the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self["customers"]

    @cached_property
    def restaurants(self) -> DataFrame:
        return self["restaurants"]

    @cached_property
    def riders(self) -> DataFrame:
        return self["riders"]

    @cached_property
    def orders(self) -> DataFrame:
        return self["food_orders"]

    @cached_property
    def deliveries(self) -> DataFrame:
        return self["deliveries"]

    @cached_property
    def feed(self) -> DataFrame:
        return self["order_feed"]
