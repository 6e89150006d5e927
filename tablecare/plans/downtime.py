"""Downtime register job: repair duration signs, type the date, unify line labels.

Every row is kept: repeated ids are different stoppages and whole-row repeats are
only reported. Expected plan: scan and one projection, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, to_date_checked
from tablecare.functions.labels import downtime_line
from tablecare.functions.text import fold
from tablecare.operators import audit, duplicates, review
from tablecare.plans.common import JobResult, run_cleaning_job
from tablecare.plans.production import label_changed
from tablecare.plans.summary import count_true, to_rules
from tablecare.sources.schemas import DOWNTIME_CLEAN, DOWNTIME_RAW

COLUMNS = DOWNTIME_CLEAN.names


def clean_downtime_register(raw: DataFrame, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """Absolute durations, typed dates and canonical line labels; one row per input row. `keep` names other columns to pass on."""
    return raw.withColumns(
        {
            "date": to_date_checked("date", ISO, on_error),
            "line_number": downtime_line("line_number"),
            "duration_minutes": F.abs("duration_minutes"),
        }
    ).select(*COLUMNS, *keep)


def audit_downtime_register(raw: DataFrame) -> dict[str, DataFrame]:
    """Named audits of the raw register, in the order the job runs them."""
    return {
        "null_any": audit.find_nulls(raw),
        "zero_duration": audit.find_zeros(raw, ["duration_minutes"]),
        "negative_duration": audit.find_negatives(raw, "duration_minutes"),
        "unreadable_dates": audit.find_unparseable_dates(raw, "date", ISO, distinct=True),
        "repeated_ids": duplicates.repeated_ids(raw, F.col("downtime_id")),
        "surplus_id_rows": duplicates.find_duplicate_keys(raw, ["downtime_id"]),
        "classified_ids": duplicates.classify_repeated_ids(raw, "downtime_id"),
        "duplicate_rows": duplicates.duplicate_groups(raw),
    }


def downtime_rules() -> dict[str, Column]:
    """Row-level rules of the downtime job, over raw columns."""
    d = F.col("duration_minutes")
    return {
        "null_any": audit.is_null_any(DOWNTIME_RAW.names),
        "zero_duration": d == 0,
        "negative_duration_repaired": d < 0,
        "labels_changed": label_changed("line_number", downtime_line),
    }


def downtime_grouped(raw: DataFrame) -> DataFrame:
    """One-row aggregate of the rules that need grouping: repeated ids and duplicate rows."""
    ids = duplicates.count_surplus(raw, fold("downtime_id"), name="repeated_id_surplus")
    return ids.crossJoin(duplicates.count_surplus(raw, *duplicates.row_keys(raw), name="duplicate_row_surplus"))


SUMMARY_ORDER = [
    "raw_rows", "null_any", "zero_duration", "negative_duration_repaired", "labels_changed",
    "repeated_id_surplus", "duplicate_row_surplus", "cleaned_rows",
]


def downtime_summary(raw: DataFrame) -> DataFrame:
    """(rule, n_rows) tally of the downtime job: one pass over the rows plus the rules that need grouping."""
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[count_true(c).alias(k) for k, c in downtime_rules().items()],
        F.count(F.lit(1)).alias("cleaned_rows"),
    )
    return to_rules(wide.crossJoin(downtime_grouped(raw)), SUMMARY_ORDER)


def downtime_checks(cleaned: DataFrame) -> DataFrame:
    return review.verify_checks({"downtime_no_negative_durations": audit.find_negatives(cleaned, "duration_minutes")})


def run_downtime_job(spark: SparkSession, raw: DataFrame, out_root: str) -> JobResult:
    """Audit, clean and publish the downtime register, then verify the published table."""
    return run_cleaning_job(
        spark, "downtime_register", raw, clean_downtime_register, downtime_rules(), SUMMARY_ORDER, out_root,
        downtime_checks, [downtime_grouped(raw)],
    )
