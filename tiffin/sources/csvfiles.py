"""Writing and loading the typed tables as CSV files, without changing a value.

Files are UTF-8 with commas, one header line, and quotes doubled inside quoted
text, as spreadsheets and databases exchange them. Nothing between two commas
is null, and ``""`` is an empty text. Dates are ``YYYY-MM-DD`` and times of day
``HH:MM:SS``.

Quoted text may hold line breaks, so a file cannot be split: one task reads
it. Large tables should come as many files; ``write_csv_table`` sees to that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tiffin.functions.timeofday import parse_clock
from tiffin.schema import TYPED_TABLES
from tiffin.sources.catalog import TableStore

# Columns stored as seconds since midnight but written as HH:MM:SS in CSV.
TIME_COLUMNS = {"food_orders": ("order_time",), "deliveries": ("delivery_time",)}
ROWS_PER_FILE = 1_000_000
# A backslash is a character like any other; a quote inside quotes is doubled.
FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def csv_schema(name: str) -> StructType:
    """The declared schema with time-of-day columns read as text."""
    times = TIME_COLUMNS.get(name, ())
    return StructType(
        [StructField(f.name, StringType() if f.name in times else f.dataType, True) for f in TYPED_TABLES[name].fields]
    )


def write_csv_table(df: DataFrame, path: str, name: str) -> None:
    """Write a typed table as CSV files of at most ``ROWS_PER_FILE`` rows into the new folder ``path``."""
    clock = lambda t: F.format_string("%02d:%02d:%02d", F.floor(t / 3600), F.floor(t / 60) % 60, t % 60)
    times = TIME_COLUMNS.get(name, ())
    written = [F.when(F.col(c).isNotNull(), clock(F.col(c))).alias(c) if c in times else F.col(c) for c in TYPED_TABLES[name].names]
    df.select(*written).write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from CSV files, typed as declared.

    The job fails if a file's header does not name the declared columns in
    their order, or if a value does not parse as its column's type; a time of
    day must be ``HH:MM:SS``.
    """
    # Spark turns an empty field into the null text and compares; no text equals a fresh one, so empty texts stay.
    options = {**FORMAT, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    raw = spark.read.schema(csv_schema(name)).options(**options).csv(path)
    cols = []
    for f in TYPED_TABLES[name].fields:
        if f.name in TIME_COLUMNS.get(name, ()):
            secs = parse_clock(F.col(f.name))
            bad = F.col(f.name).isNotNull() & secs.isNull()
            msg = F.concat(F.lit(f"{name}.{f.name}: not a HH:MM:SS time: "), F.col(f.name))
            cols.append(F.when(bad, F.raise_error(msg).cast(IntegerType())).otherwise(secs).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def import_csv_tables(spark: SparkSession, folder: str, store: TableStore) -> dict[str, DataFrame]:
    """Load the five typed tables from ``<folder>/<table>.csv`` into ``store``, replacing what it held.

    All tables are read and checked before the first is replaced, so one bad
    file leaves every stored table as it was.
    """
    staged = {name: store.stage(name, read_csv_table(spark, csv_path(folder, name), name)) for name in TYPED_TABLES}
    return {name: store.publish(name, location) for name, location in staged.items()}
