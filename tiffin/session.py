"""A SparkSession configured the way these jobs are meant to run.

Reports never change session settings; this helper is for entry points
(the command line, scheduled jobs) that build their own session. Settings
already given on the command line or by the cluster take precedence over
the defaults here, and the checkpoint folder is set only when none is.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around, applied when not already set.
RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (one restaurant or customer may hold a large share of orders)
    # and turn joins into broadcasts when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Stream state (seen delivery ids, current order versions) on local disk
    # of the executors, snapshotted to the checkpoint, instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tiffin", checkpoint_dir: str | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED`` settings where unset.

    ``checkpoint_dir`` (shared storage on a cluster) becomes the session's
    checkpoint folder only when the session has none yet.
    """
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
