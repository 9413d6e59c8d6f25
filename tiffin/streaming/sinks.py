"""Stream sources, checkpoint locations and replay-safe sinks.

Sinks write each micro-batch under ``batch_id=<n>`` with overwrite. When a
query restarts from its checkpoint and replays a batch whose output was
partly written, the replay replaces that batch's folder instead of adding
to it, so every batch lands exactly once.

A *changelog* sink stores, per batch, the keys an update-mode aggregation
changed with their new values; the current result is the latest value of
each key across batches. It grows with the changes, not with a rewrite of
the whole result per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.lineage import checkpoint_folder


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for stream state under the cluster's checkpoint folder.

    See ``tiffin.operators.lineage.checkpoint_folder`` for where that is.
    """
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType,
    files_per_batch: int | None = None,
    all_files: bool = False,
) -> DataFrame:
    """Stream the Parquet files of one table.

    By default ``folder`` may hold several tables. Those of this one are named
    ``<table>.parquet`` or ``<table>-*.parquet``, each a file or a folder of
    part files. With ``all_files`` every Parquet file in ``folder`` belongs to
    the table, as in a landing folder that receives one file per delivery of
    data.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder if all_files else f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def stream_state(spark: SparkSession, purpose: str, state: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders of a stream: those under ``state``, to go on from there, or new ones."""
    base = state.rstrip("/") if state else shared_folder(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows a ``batch_writer`` sink holds, with their ``batch_id``.

    ``schema`` (a DDL string or struct, ``batch_id`` included) types an
    empty result when no batch has been written yet.
    """
    try:
        return spark.read.parquet(path)
    except Exception as err:  # An empty sink has no files yet.
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def current_values(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest value of each key in a changelog (``batch_id`` orders the changes)."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v." + v).alias(v) for v in values])


def run_to_end(writer, checkpoint: str) -> None:
    """Start a query over everything available now, and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
