"""Cheap estimates for profiling very large loads: distinct counts, quantiles and frequent labels.

These have no exact SQL beside them: the tests check them against exact counts
within the stated error bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators import sketches
from tablecare.plans import downtime
from tablecare.sources.schemas import REGISTERS
from tablecare.sources.tables import read_register

QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)
FREQUENT_COLUMNS = {
    "production_log": "line_number",
    "downtime_register": "reason",
    "complain_register": "complain_category",
}
# Share of a register's rows that makes a label frequent.
FREQUENT_SHARE = 0.001


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every column of the four raw registers."""
    parts = [
        sketches.approx_distinct(read_register(spark, data_dir, r)).select(
            F.lit(r).alias("register"), "column_name", "approx_distinct"
        )
        for r in REGISTERS
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and the 95th and 99th percentile of repaired downtime durations per line."""
    cleaned = downtime.clean_downtime_register(read_register(spark, data_dir, "downtime_register"))
    est = sketches.approx_quantiles(cleaned, "duration_minutes", ["line_number"], QUANTILES)
    names = ["p25", "p50", "p75", "p95", "p99"]
    return est.select(
        "line_number", "n", *[F.col("_q").getItem(i).cast("int").alias(n) for i, n in enumerate(names)]
    )


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label spellings holding at least 0.1% of their register's rows, in one sketch pass each."""
    parts = [
        sketches.frequent_values(read_register(spark, data_dir, r), c, FREQUENT_SHARE).select(
            F.lit(r).alias("register"), "value", "est_rows"
        )
        for r, c in FREQUENT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
