"""Cutting the lineage of iterated or reused intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` (or the folder set on the SparkContext); without
    either, a folder under the SQL warehouse. On a cluster that must be shared
    storage: a warehouse in a local folder is an error there, because every
    worker would write to its own disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        local = base.startswith(("file:", "/"))
        if local and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to the checkpoint folder and continue from the copy.

    Whatever computed ``df`` runs exactly once, later readers scan the
    written columns, and a lost executor cannot force the upstream to run
    again. (A reliable RDD checkpoint would also survive, but computes an
    uncached plan a second time to write it.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
