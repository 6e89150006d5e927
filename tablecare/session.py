"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive execution: it coalesces small shuffle partitions, splits
skewed join partitions and turns joins against small aggregated sides into
broadcasts once their size is measured.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def builder(app: str = "tablecare", shuffle_partitions: int | None = None, checkpoint_dir: str | None = None):
    """A SparkSession builder with the settings the jobs are designed for.

    `shuffle_partitions` is the upper bound adaptive execution coalesces from; size
    it so that one partition of the largest shuffle stays well under executor memory
    (about 128-256 MB each). `checkpoint_dir` must be a folder shared by all
    executors; jobs write their working and published tables under it.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b
