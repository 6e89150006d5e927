"""Streaming queries over registers arriving as files.

Rows are cleaned with the same expressions as the batch jobs. A row with a
non-null date that does not read fails its micro-batch; the batch is not committed,
so after a restart it is read again and fails again instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.labels import downtime_line
from tablecare.functions.text import normalize_id
from tablecare.operators import audit, duplicates
from tablecare.plans import complaint, downtime, production
from tablecare.sources.schemas import DOWNTIME_RAW, RAW_SCHEMAS

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_register_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """A raw register arriving as Parquet files under `source_dir` (any depth), oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, out_dir: str | None, checkpoint: str, until_caught_up: bool, mode: str = "append", each_batch=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    if each_batch is not None:
        return writer.foreachBatch(each_batch).start()
    return writer.format("parquet").start(out_dir)


def start_clean_downtime(stream: DataFrame, out_dir: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Clean each arriving downtime row exactly as the batch job does and append it once."""
    return _start(downtime.clean_downtime_register(stream), out_dir, checkpoint, until_caught_up)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_dedupe_production(stream: DataFrame, out_dir: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Clean arriving production rows and append each one unless an equal row was written before.

    The comparison keys of every written row are kept in the streaming state, which
    lives in the checkpoint and survives restarts. Repeats may arrive at any time, so
    the state is never expired; it grows with the number of distinct rows. It is kept on
    disk, as the executors' memory would not hold the keys of a large log.
    """
    std = production.standardize_production_log(stream)
    keys = duplicates.row_keys(std, production.COLUMNS)
    names = [f"_k{i}" for i in range(len(keys))]
    deduped = std.select("*", *keys).dropDuplicates(names).drop(*names)
    with _state_on_disk(stream.sparkSession):
        return _start(deduped, out_dir, checkpoint, until_caught_up)


def start_chronology_alerts(stream: DataFrame, out_dir: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append one alert per arriving complaint dated strictly before its production date."""
    alerts = complaint.before_production(stream).withColumn("complain_id", normalize_id("complain_id"))
    return _start(alerts, out_dir, checkpoint, until_caught_up)


def quality_counts(stream: DataFrame) -> DataFrame:
    """Running per-day counts of downtime rows failing each audit; unreadable dates share a NULL day."""
    d = F.col("duration_minutes")
    return stream.groupBy(read_date("date", ISO).alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(audit.is_null_any(DOWNTIME_RAW.names)).alias("n_null_any"),
        F.count_if(d < 0).alias("n_negative"),
        F.count_if(d == 0).alias("n_zero"),
        F.count_if(F.coalesce(downtime_line("line_number") != F.col("line_number"), F.lit(False))).alias("n_bad_label"),
    )


def start_quality_counts(stream: DataFrame, out_dir: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep per-day audit counts up to date, late rows included, as snapshots under `out_dir`.

    Counts live in the streaming state, so each row counts once across restarts.
    Every micro-batch writes the full table of counts to its own folder
    `batch_id=<n>`; re-running a batch rewrites only its own folder.
    """

    def snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(quality_counts(stream), None, checkpoint, until_caught_up, "complete", snapshot)


def read_latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by start_quality_counts."""
    snaps = spark.read.parquet(out_dir)
    latest = snaps.agg(F.max("batch_id").alias("b")).first()["b"]
    return snaps.filter(F.col("batch_id") == latest).drop("batch_id")
