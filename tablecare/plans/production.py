"""Production log job: unify dates and line labels, then remove whole-row duplicates.

Deduplication comes after standardization, so rows that differed only in date layout
or line alias collapse. Expected plan: scan, projection, one aggregation shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import read_production_date, to_production_date_checked
from tablecare.functions.labels import production_line
from tablecare.operators import audit, duplicates, review
from tablecare.plans.common import JobResult, run_cleaning_job
from tablecare.plans.summary import count_true, to_rules
from tablecare.sources.months import MonthlyTables
from tablecare.sources.schemas import PRODUCTION_CLEAN
from tablecare.sources.tables import new_run_path, replace_table, stage_table

COLUMNS = PRODUCTION_CLEAN.names


def standardize_production_log(raw: DataFrame, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """Dates typed (slash values day first, others year first) and line aliases mapped; `keep` names other columns to pass on."""
    return raw.withColumns(
        {"date": to_production_date_checked("date", on_error), "line_number": production_line("line_number")}
    ).select(*COLUMNS, *keep)


def clean_production_log(raw: DataFrame, on_error: str = "raise") -> DataFrame:
    """The cleaned log: standardized rows, one per group of equal rows."""
    return duplicates.drop_duplicate_rows(standardize_production_log(raw, on_error), COLUMNS)


def audit_production_log(raw: DataFrame) -> dict[str, DataFrame]:
    """Named audits of the raw log, in the order the job runs them."""
    return {
        "null_any": audit.find_nulls(raw),
        "zero_id_or_volume": audit.find_zeros(raw, ["product_id", "production_volume"]),
        "negative_volume": audit.find_negatives(raw, "production_volume"),
        "slash_dates": audit.find_like(raw, "date", "%/%"),
    }


def label_changed(raw_col: str, rule) -> Column:
    """The standardized label differs from the raw one by code point; NULL is unchanged."""
    return F.coalesce(rule(raw_col) != F.col(raw_col), F.lit(False))


def production_rules() -> dict[str, Column]:
    """Row-level rules of the production job, over raw columns."""
    return {
        "null_any": audit.is_null_any(PRODUCTION_CLEAN.names),
        "zero_id_or_volume": (F.col("product_id") == 0) | (F.col("production_volume") == 0),
        "negative_volume": F.col("production_volume") < 0,
        "slash_dates": F.col("date").contains("/"),
        "labels_changed": label_changed("line_number", production_line),
    }


SUMMARY_ORDER = [
    "raw_rows", "null_any", "zero_id_or_volume", "negative_volume", "slash_dates", "labels_changed",
    "duplicates_removed", "cleaned_rows",
]


def production_summary(raw: DataFrame) -> DataFrame:
    """(rule, n_rows) tally of the production job, one pass over the rows plus the count of their groups."""
    keyed = raw.withColumns(
        {"_date": to_production_date_checked("date"), "_line": production_line("line_number")}
    )
    std_cols = ["_date", "_line", "shift", "product_id", "product_name", "production_volume"]
    groups = duplicates.count_groups(keyed, *duplicates.row_keys(keyed, std_cols)).agg(F.count(F.lit(1)).alias("cleaned_rows"))
    wide = keyed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[count_true(c).alias(k) for k, c in production_rules().items()],
    ).crossJoin(groups).withColumn("duplicates_removed", F.col("raw_rows") - F.col("cleaned_rows"))
    return to_rules(wide, SUMMARY_ORDER)


def production_checks(cleaned: DataFrame) -> DataFrame:
    """Post-conditions on a cleaned log: no slash date left and no duplicate rows."""
    as_text = cleaned.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    return review.verify_checks(
        {
            "production_no_slash_dates": audit.find_like(as_text, "date", "%/%"),
            "production_no_duplicate_rows": duplicates.find_surplus_rows(cleaned, COLUMNS),
        }
    )


def run_production_job(spark: SparkSession, raw: DataFrame, out_root: str) -> JobResult:
    """Audit, clean and publish the production log, then verify the published table.

    The raw table is only read. Its rows are standardized once, into a working copy, and
    the row-level audits are counted on the way. The cleaned log is
    written as a new version under `out_root`, and the checks run on that published copy.
    """

    def clean(rows: DataFrame) -> DataFrame:
        return duplicates.drop_duplicate_rows(stage_table(standardize_production_log(rows), new_run_path(spark, "standardized")), COLUMNS)

    return run_cleaning_job(
        spark, "production_log", raw, clean, production_rules(), SUMMARY_ORDER, out_root,
        production_checks,
    )


def read_date_column(c: str = "date") -> Column:
    """The production date as the job reads it, NULL when it does not read."""
    return read_production_date(c)


def increment_rows(existing: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """The cleaned batch rows that the cleaned table does not hold yet, to be appended to it.

    The batch is cleaned like the whole log (standardized, then one row per group of
    equal rows), and rows equal to an existing row under the comparison rules (NULL
    equal to NULL) are dropped. Nothing is updated or deleted, so once a
    batch is appended, it has no new rows any more.

    Batch and existing rows are gathered together once, and the groups without an existing
    row are new. Give only the existing rows that can match, such as those of the batch's months.
    """
    batch = standardize_production_log(batch_raw).withColumn("_known", F.lit(False))
    rows = batch.unionByName(existing.select(*COLUMNS, F.lit(True).alias("_known")))

    def new(rows: DataFrame, crowded: bool) -> DataFrame:
        known = F.max("_known").alias("_known")
        counted = rows.groupBy("_h", *COLUMNS).agg(known) if crowded else rows
        groups = counted.groupBy("_h", *duplicates.grouping_keys(counted, COLUMNS)).agg(duplicates.first_row(COLUMNS).alias("first"), known)
        return groups.filter(~F.col("_known")).select("first.*")

    return duplicates.gathered(rows, COLUMNS, new)


def merge_increment(tables: MonthlyTables, batch_raw: DataFrame, name: str = "production_log") -> int:
    """Add a batch's new rows to the log published by month; returns how many there were.

    Equal rows have equal dates, so only the batch's own months are read, and no file of the
    published log is rewritten.
    """
    months = standardize_production_log(batch_raw).select(F.trunc("date", "month")).distinct().collect()
    existing = tables.read(name, [month for month, in months])
    return tables.append(name, increment_rows(existing, batch_raw), F.col("date"))


def replace_published_log(spark: SparkSession, name: str, cleaned: DataFrame) -> DataFrame:
    """Give a cleaned log the name of the catalog table it replaces, if it holds no duplicate rows."""

    def check(written: DataFrame) -> None:
        failed = [row["check_name"] for row in production_checks(written).collect() if not row["passed"]]
        if failed:
            raise RuntimeError(f"{name} stays as it is: {', '.join(failed)}")

    return replace_table(spark, name, cleaned, check)
