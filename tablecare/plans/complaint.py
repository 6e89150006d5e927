"""Complaint register job: type both dates and tidy ids, categories, lines and text.

Every row is kept and no flag is added: a complaint dated before production is
reported, not repaired. Expected plan: scan and one projection, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date, to_date_checked
from tablecare.functions.labels import complaint_category, complaint_line
from tablecare.functions.text import fold, normalize_id, strip
from tablecare.operators import audit, duplicates, review
from tablecare.plans.common import JobResult, run_cleaning_job
from tablecare.plans.production import label_changed
from tablecare.plans.summary import count_true, to_rules
from tablecare.sources.schemas import COMPLAIN_CLEAN

COLUMNS = COMPLAIN_CLEAN.names
CANONICAL_CATEGORIES = ("High", "Mid", "Low")


def clean_complain_register(raw: DataFrame, on_error: str = "raise", keep: Sequence[str] = ()) -> DataFrame:
    """Typed dates, normalized ids, canonical categories and lines, stripped text; `keep` names other columns to pass on."""
    return raw.withColumns(
        {
            "complained_date": to_date_checked("complained_date", ISO, on_error),
            "production_date": to_date_checked("production_date", ISO, on_error),
            "complain_id": normalize_id("complain_id"),
            "complain_category": complaint_category("complain_category"),
            "line_number": complaint_line("line_number"),
            "product_name": strip("product_name"),
            "complain_reason": strip("complain_reason"),
        }
    ).select(*COLUMNS, *keep)


def before_production(df: DataFrame) -> DataFrame:
    """Complaints dated strictly before production, both dates read year first.

    Columns: complain_id (as given), both dates, days_before.
    """
    dated = df.select(
        "complain_id",
        read_date("complained_date", ISO).alias("complained_date"),
        read_date("production_date", ISO).alias("production_date"),
    )
    return audit.find_chronology_violations(dated, F.col("production_date"), F.col("complained_date")).withColumn(
        "days_before", F.datediff("production_date", "complained_date")
    )


def bad_length_ids(raw: DataFrame, n: int = 6) -> DataFrame:
    """Complaints whose normalized id is not `n` bytes long in UTF-8."""
    ids = raw.select(
        normalize_id("complain_id").alias("complain_id"), "complained_date", "product_id"
    )
    return audit.find_bad_length(ids, "complain_id", n).select(
        "complain_id", F.octet_length("complain_id").alias("n_bytes"), "complained_date", "product_id"
    )


def category_fallback(c: str = "complain_category") -> Column:
    """A non-null category that standardizes to none of High, Mid and Low."""
    return F.col(c).isNotNull() & ~complaint_category(c).isin(*CANONICAL_CATEGORIES)


def audit_complain_register(raw: DataFrame) -> dict[str, DataFrame]:
    """Named audits of the raw register, in the order the job runs them."""
    return {
        "unreadable_complained_dates": audit.find_unparseable_dates(raw, "complained_date"),
        "unreadable_production_dates": audit.find_unparseable_dates(raw, "production_date"),
        "dates_with_spaces": audit.find_spaces(raw, ["complained_date", "production_date"]),
        "before_production": before_production(raw),
        "bad_length_ids": bad_length_ids(raw),
        "repeated_ids": duplicates.repeated_ids(raw, normalize_id("complain_id")),
        "surplus_id_rows": duplicates.find_duplicate_keys(
            raw.withColumn("complain_id", normalize_id("complain_id")), ["complain_id"]
        ),
        "product_name_conflicts": review.find_dependency_violations(raw, "product_id", "product_name"),
    }


def complaint_rules() -> dict[str, Column]:
    """Row-level rules of the complaint job, over raw columns."""
    return {
        "dates_with_spaces": F.col("complained_date").contains(" ") | F.col("production_date").contains(" "),
        "chronology_violations": read_date("complained_date", ISO) < read_date("production_date", ISO),
        "bad_length_ids": F.octet_length(normalize_id("complain_id")) != 6,
        "category_fallback": category_fallback(),
        "labels_changed": label_changed("line_number", complaint_line),
    }


def complaint_grouped(raw: DataFrame) -> DataFrame:
    """One-row aggregate of the rule that needs grouping: repeated ids."""
    return duplicates.count_surplus(raw, fold(normalize_id("complain_id")), name="repeated_id_surplus")


SUMMARY_ORDER = [
    "raw_rows", "dates_with_spaces", "chronology_violations", "bad_length_ids", "repeated_id_surplus",
    "category_fallback", "labels_changed", "cleaned_rows",
]


def complaint_summary(raw: DataFrame) -> DataFrame:
    """(rule, n_rows) tally of the complaint job, one pass over the rows plus the repeated ids."""
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[count_true(c).alias(k) for k, c in complaint_rules().items()],
        F.count(F.lit(1)).alias("cleaned_rows"),
    )
    return to_rules(wide.crossJoin(complaint_grouped(raw)), SUMMARY_ORDER)


def complaint_checks(cleaned: DataFrame) -> DataFrame:
    return review.verify_checks(
        {"complain_ids_normalized": cleaned.filter(F.col("complain_id") != normalize_id("complain_id"))}
    )


def run_complaint_job(spark: SparkSession, raw: DataFrame, out_root: str) -> JobResult:
    """Audit, clean and publish the complaint register, then verify the published table."""
    return run_cleaning_job(
        spark, "complain_register", raw, clean_complain_register, complaint_rules(), SUMMARY_ORDER, out_root,
        complaint_checks, [complaint_grouped(raw)],
        {"product_name_conflicts": review.find_dependency_violations(raw, "product_id", "product_name")},
    )
