"""Late arrivals: rows written to a register well after rows with later dates.

Registers are appended roughly in date order, but some rows arrive late. Knowing how
late they come sizes the watermarks and state retention of the streaming jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date
from tablecare.operators.review import with_position
from tablecare.plans import hold, production
from tablecare.sources.tables import read_register

# A row is late when its event date is more than this many days older than the latest
# event date seen before it in file order.
LATE_AFTER_DAYS = 7
# Rows per bucket for the running maximum; one bucket is the most a task sorts at once.
BUCKET_ROWS = 1_000_000


def _event_dates() -> dict[str, Column]:
    return {
        "production_log": production.read_date_column("date"),
        "downtime_register": read_date("date", ISO),
        "hold_register": hold.hold_date_read("hold_date"),
        "complain_register": read_date("complained_date", ISO),
    }


def late_rows(df: DataFrame, event: Column, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows whose event date is more than `days` older than every earlier row's latest date.

    File order is (file path, row index within the file). Positions 1..n come from a
    range-partitioned sort; the running maximum before each row is the larger of the
    maximum earlier in its bucket of positions and the carried maximum of all earlier
    buckets. Returns position, event_date, latest_before and days_late.
    """
    rows = df.select(
        event.alias("event_date"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    positioned = with_position(rows, [F.col("_file"), F.col("_row")]).drop("_file", "_row")
    bucketed = positioned.withColumn("_b", F.floor((F.col("position") - 1) / F.lit(BUCKET_ROWS)))
    earlier = Window.partitionBy("_b").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.max("event_date").over(earlier))
    buckets = bucketed.groupBy("_b").agg(F.max("event_date").alias("_bmax"))
    carry = buckets.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    latest = F.greatest("_local", "_carry")
    return (
        local.join(carry, "_b")
        .withColumn("latest_before", latest)
        .withColumn("days_late", F.datediff("latest_before", "event_date"))
        .filter(F.col("days_late") > days)
        .select("position", "event_date", "latest_before", "days_late")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows of the four registers by event date, with their file position and lateness in days."""
    parts = [
        late_rows(read_register(spark, data_dir, r), event).select(F.lit(r).alias("register"), "*")
        for r, event in _event_dates().items()
    ]
    return reduce(DataFrame.unionByName, parts)
