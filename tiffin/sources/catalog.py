"""A versioned table store in the Spark catalog.

Each write lands in a fresh directory under the store's root, and the
catalog table is then pointed at it as an external Parquet table. Readers
that already hold the previous version keep reading it, a job can replace a
table it is reading from, and a failed write leaves the previous version in
place. Old versions are left where they are; this code deletes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.schema import ALL_TABLES, TYPED_TABLES
from tiffin.sources.tables import SchemaMismatch, Tables, check_schema, table_path


def default_root(spark: SparkSession, database: str) -> str:
    """``<spark.sql.warehouse.dir>/<database>.db``, the usual home of a database."""
    wh = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{wh}/{database}.db"


class TableStore:
    """Tables of one catalog database, each write a new immutable version."""

    def __init__(self, spark: SparkSession, database: str = "food_delivery", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or default_root(spark, database)).rstrip("/")
        self._locations: dict[str, str] = {}
        self._via_catalog: set[str] = set()

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def write(
        self,
        name: str,
        df: DataFrame,
        bucket_by: str | None = None,
        buckets: int = 0,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Store ``df`` as table ``name``, replacing what the name held; return the stored rows.

        With ``bucket_by`` the files are hash-bucketed (and sorted) on that
        column into ``buckets`` buckets and the catalog records the layout.
        Two tables bucketed on the same key with the same count then join,
        aggregate and de-duplicate on that key without a shuffle, as long as
        they are read through the catalog (``read`` does so).

        With ``partition_by`` the files are split into one folder per value
        of that column, so a filter on it skips whole folders.
        """
        self.ensure_database()
        version, location = self._new_version(name)
        if not bucket_by and not partition_by:
            return self.publish(name, self.stage(name, df))
        staged = self.qualified(f"{name}__v{version}")
        writer = df.write.format("parquet").option("path", location)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if bucket_by:
            # Hash-partitioning on the bucket key first gives each task one
            # bucket, hence one file per bucket (and folder) per task.
            writer = (
                df.repartition(buckets, bucket_by)
                .write.format("parquet")
                .option("path", location)
                .bucketBy(buckets, bucket_by)
                .sortBy(bucket_by)
            )
            if partition_by:
                writer = writer.partitionBy(partition_by)
        writer.saveAsTable(staged)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {staged} RENAME TO {self.qualified(name)}")
        self._locations[name] = location
        self._via_catalog.add(name)
        return self.spark.table(self.qualified(name))

    def _new_version(self, name: str) -> tuple[str, str]:
        version = uuid.uuid4().hex
        return version, f"{self.root}/{name}/v-{version}"

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a version of table ``name`` that nobody sees yet; returns its location for ``publish``."""
        _, location = self._new_version(name)
        df.write.mode("errorifexists").parquet(location)
        return location

    def publish(self, name: str, location: str) -> DataFrame:
        """Let table ``name`` show the version at ``location``; return its rows."""
        self.ensure_database()
        stored = self.spark.read.parquet(location)
        self._point(name, location, stored.schema)
        self._via_catalog.discard(name)
        return stored

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to table ``name`` in place and return the whole table.

        New files are committed into the current version's directory, so the
        cost is the appended rows only, never a copy of the table.
        """
        if name in self._via_catalog:
            # insertInto matches columns by position; a partitioned table
            # lists its partition column last.
            target = self.spark.table(self.qualified(name)).columns
            df.select(*target).write.insertInto(self.qualified(name))
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
            return self.spark.table(self.qualified(name))
        location = self.location(name)
        df.write.mode("append").parquet(location)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.spark.read.parquet(location)

    def location(self, name: str) -> str:
        if name not in self._locations:
            detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
            self._locations[name] = detail.first()["data_type"]
        return self._locations[name]

    def _point(self, name: str, location: str, stored: StructType) -> None:
        """Make the table show the files at ``location``; one with the same columns never disappears meanwhile."""
        held = self.spark.table(self.qualified(name)).schema if self.exists(name) else None
        fields = lambda schema: [(f.name, f.dataType) for f in schema]
        if held is not None and fields(held) == fields(stored) and not self._has_layout(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            # With the columns given, Spark need not list the files and read their schema again.
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({stored.toDDL()}) USING parquet LOCATION '{location}'")
        self._locations[name] = location

    def _has_layout(self, name: str) -> bool:
        return any(c.isPartition or c.isBucket for c in self.spark.catalog.listColumns(name, self.database))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``.

        Bucketed and partitioned tables are read through the catalog so Spark
        knows their layout; others are bound to their version's files.
        """
        if name in self._locations and name not in self._via_catalog:
            return self.spark.read.parquet(self._locations[name])
        return self.spark.table(self.qualified(name))


class StoredTables(Tables):
    """The tables of a ``TableStore``, with the same properties as ``Tables``."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        return check_schema(self.store.read(name), ALL_TABLES[name], name, strict=False)


# Fact tables that share the order key, and so can share a bucket layout.
ORDER_KEYED = ("food_orders", "deliveries")


def import_tables(
    spark: SparkSession,
    source: str,
    store: TableStore,
    tables: tuple[str, ...] = tuple(TYPED_TABLES),
    order_buckets: int = 0,
    orders_by_date: bool = False,
) -> DataFrame:
    """Load the typed source tables into ``store`` and report their row counts.

    Each source file must have exactly its declared columns and types; any
    difference fails the job before anything is written. Rows are stored as
    read: repeats, nulls, padding and case are kept. Running twice gives the
    same tables and counts. Returns ``table_name, row_count``, counted from
    the stored tables.

    With ``order_buckets`` the orders and deliveries are stored bucketed on
    ``order_id`` with that many buckets, so reports over ``StoredTables``
    join and de-duplicate the two facts without shuffling them. With
    ``orders_by_date`` the orders are also stored one folder per
    ``order_date``, so the reports' date filters skip whole folders.
    """
    frames = {name: check_schema(spark.read.parquet(table_path(source, name)), TYPED_TABLES[name], name) for name in tables}
    def layout(name: str) -> dict:
        opts: dict = {}
        if order_buckets and name in ORDER_KEYED:
            opts.update(bucket_by="order_id", buckets=order_buckets)
        if orders_by_date and name == "food_orders":
            opts.update(partition_by="order_date")
        return opts

    stored = {name: store.write(name, df, **layout(name)) for name, df in frames.items()}
    counts = [
        df.groupBy().count().selectExpr(f"'{name}' AS table_name", "CAST(count AS BIGINT) AS row_count")
        for name, df in stored.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def create_tables(store: TableStore, tables: tuple[str, ...] = tuple(TYPED_TABLES)) -> None:
    """Create the database and empty tables with their declared schemas."""
    for name in tables:
        store.write(name, store.spark.createDataFrame([], TYPED_TABLES[name]))


def reset_tables(store: TableStore, tables: tuple[str, ...] = tuple(TYPED_TABLES)) -> None:
    """Drop the tables if present and create them empty, ready for a reload.

    Tables are external, so dropping removes only the catalog entries and any
    reader of an earlier version keeps its files; running it twice is safe.
    """
    store.ensure_database()
    for name in tables:
        store.spark.sql(f"DROP TABLE IF EXISTS {store.qualified(name)}")
        store._locations.pop(name, None)
    create_tables(store, tables)


def append_partial_rows(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Append rows that give only some columns; the missing columns become null.

    Columns are matched by name and cast to the declared types; a column the
    table does not declare is an error.
    """
    declared = TYPED_TABLES[name]
    unknown = set(rows.columns) - set(declared.fieldNames())
    if unknown:
        raise SchemaMismatch(f"{name}: no such columns {sorted(unknown)}")
    aligned = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )
    return store.append(name, aligned)
