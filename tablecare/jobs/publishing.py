"""Publishing the cleaned registers for other jobs and tools: by month, and as comma-separated files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecare.functions.dates import ISO, read_date
from tablecare.jobs import sqlparts as q
from tablecare.jobs.cleaning import cleaned_registers
from tablecare.sources.months import MonthlyTables
from tablecare.sources.schemas import CLEAN_SCHEMAS
from tablecare.sources.tables import new_run_path, published_root, read_raw_csv, write_raw_csv


def event_dates() -> dict:
    """The date by which each cleaned register is divided; hold dates only where they read year first."""
    return {
        "production_log": F.col("date"),
        "downtime_register": F.col("date"),
        "hold_register": read_date("hold_date", ISO),
        "complain_register": F.col("complained_date"),
    }


def published_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned registers by month of their event date, and list the rows of each month.

    Rows without a date make up one undated part. The new version of all four becomes
    current at once. `MonthlyTables` then reads, replaces or adds to single months.
    """
    events = event_dates()
    tables = MonthlyTables(spark, f"{published_root(spark)}_by_month")
    parts = tables.publish({name: (df, events[name]) for name, df in cleaned_registers(spark, data_dir).items()})
    return spark.createDataFrame([(p.name, p.month, p.n_rows) for p in parts], "register string, month date, n_rows bigint")


_CLEAN_SQL = {
    "production_log": q.clean_production_sql(),
    "downtime_register": q.clean_downtime_sql(),
    "hold_register": q.clean_hold_sql(),
    "complain_register": q.clean_complain_sql(),
}
_EVENT_SQL = {"production_log": "date", "downtime_register": "date", "hold_register": q.ymd("hold_date"), "complain_register": "complained_date"}
PUBLISHED_PARTITIONING_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS register, date_trunc('month', {_EVENT_SQL[name]})::DATE AS month, count(*) AS n_rows FROM ({sql}) GROUP BY 2"
    for name, sql in _CLEAN_SQL.items()
)


def file_manifest(df: DataFrame) -> DataFrame:
    """For each column: n_rows, n_null, n_distinct (text by code point) and n_chars (NULL for dates and numbers).

    Equal values are counted together first, so a common one is shuffled once per task.
    """
    texts = [field.name for field in df.schema if isinstance(field.dataType, StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    counts = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    # A row that counts for nothing, so that a table without rows has its columns listed too.
    none = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n bigint")
    chars = F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0))
    return counts.union(none).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"), F.when(F.col("column_name").isin(texts), chars).alias("n_chars"),
    )


def export_reporting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned registers as comma-separated files for reporting tools, with counts to check each load against.

    The files have a header and keep spaces; NULL is an empty field and an empty text a pair
    of quotes. The counts are taken from the files as read back with the cleaned types.
    """
    root = new_run_path(spark, "reporting")
    parts = []
    for name, df in cleaned_registers(spark, data_dir).items():
        write_raw_csv(df, f"{root}/{name}")
        back = read_raw_csv(spark, f"{root}/{name}", CLEAN_SCHEMAS[name])
        parts.append(file_manifest(back).select(F.lit(name).alias("register"), "*"))
    return reduce(DataFrame.unionByName, parts)


EXPORT_REPORTING_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS register, '{field.name}' AS column_name, count(*) AS n_rows, count(*) - count({field.name}) AS n_null, "
    f"count(DISTINCT {field.name}) AS n_distinct, "
    + (f"coalesce(sum(length({field.name})), 0)::BIGINT" if isinstance(field.dataType, StringType) else "NULL::BIGINT")
    + f" AS n_chars FROM ({sql})"
    for name, sql in _CLEAN_SQL.items()
    for field in CLEAN_SCHEMAS[name]
)
