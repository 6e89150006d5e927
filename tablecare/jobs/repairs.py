"""Single-step repair queries and their previews, each applied to a whole raw register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import DAY_FIRST_SLASH, ISO, read_date, to_date_checked
from tablecare.functions.labels import LINE_RULES, complaint_category
from tablecare.functions.text import normalize_id, strip
from tablecare.jobs import sqlparts as q
from tablecare.operators import repair, spelling
from tablecare.sources.schemas import PRODUCTION_CLEAN
from tablecare.sources.tables import load_typed_table, new_run_path, read_register


def repair_downtime_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative durations become positive; nothing is deleted or imputed."""
    return repair.fix_negative_sign(read_register(spark, data_dir, "downtime_register"), "duration_minutes")


REPAIR_DOWNTIME_DURATIONS_SQL = """
SELECT date, downtime_id, line_number, shift, reason, abs(duration_minutes)::INTEGER AS duration_minutes
FROM downtime_register"""


def reformat_production_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first slash dates rewritten as yyyy-MM-dd text; other values untouched."""
    return repair.reformat_dates(read_register(spark, data_dir, "production_log"), "date")


REFORMAT_PRODUCTION_DATES_SQL = f"""
SELECT CASE WHEN date LIKE '%/%' THEN strftime({q.dmy('date')}, '%Y-%m-%d') ELSE date END AS date,
       line_number, shift, product_id, product_name, production_volume
FROM production_log"""


def hyphenate_hold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '/' in hold dates becomes '-', with day, month and year left in place."""
    return repair.unify_date_separator(read_register(spark, data_dir, "hold_register"), "hold_date")


HYPHENATE_HOLD_DATES_SQL = f"""
SELECT hold_id, hold_category, name, {q.hyphen()} AS hold_date, production_date, product_id, product_name,
       hold_qty, hold_reason, hold_close_date, hold_duration_days
FROM hold_register"""


def retype_complaint_dates(spark: SparkSession, data_dir: str, on_error: str = "raise") -> DataFrame:
    """Complaint dates typed as dates; an unreadable non-null value raises, or is NULL with on_error='null'."""
    raw = read_register(spark, data_dir, "complain_register")
    return repair.convert_to_date(raw, ["complained_date", "production_date"], ISO, on_error)


RETYPE_COMPLAINT_DATES_SQL = f"""
SELECT complain_id, {q.ymd('complained_date')} AS complained_date, {q.ymd('production_date')} AS production_date,
       complain_category, product_id, product_name, line_number, complain_reason
FROM complain_register"""


def flag_hold_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hyphenated hold date with 'Valid' when it reads year first, else 'Unclear'."""
    raw = read_register(spark, data_dir, "hold_register")
    hyph = repair.unify_date_separator(raw.select("hold_id", "hold_date"), "hold_date")
    return repair.flag_date_validity(hyph, "hold_date", "hold_date_validation")


FLAG_HOLD_DATE_VALIDITY_SQL = f"""
SELECT hold_id, {q.hyphen()} AS hold_date,
       CASE WHEN {q.ymd(q.hyphen())} IS NOT NULL THEN 'Valid' ELSE 'Unclear' END AS hold_date_validation
FROM hold_register"""

LINE_REGISTERS = ("production_log", "downtime_register", "complain_register")
_LINE_SQL = {
    "production_log": q.production_line,
    "downtime_register": q.downtime_line,
    "complain_register": q.complaint_line,
}


def _line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        read_register(spark, data_dir, r)
        .groupBy(F.col("line_number").alias("raw_label"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(r).alias("register"), "raw_label", LINE_RULES[r]("raw_label").alias("label"), "n_rows")
        for r in LINE_REGISTERS
    ]
    return reduce(DataFrame.unionByName, parts)


def standardize_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw line label per register with its canonical label under that register's rules.

    Labels are counted first and the rule runs once per distinct label.
    """
    return _line_counts(spark, data_dir).select("register", "raw_label", "label", "n_rows")


STANDARDIZE_LINE_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS register, line_number AS raw_label, {_LINE_SQL[r]()} AS label, count(*) AS n_rows "
    f"FROM {r} GROUP BY line_number"
    for r in LINE_REGISTERS
)


def preview_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line label beside the value its register's standardization would give."""
    return _line_counts(spark, data_dir).select(
        "register", F.col("raw_label").alias("original"), F.col("label").alias("preview"), "n_rows"
    )


PREVIEW_LINE_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS register, line_number AS original, {_LINE_SQL[r]()} AS preview, count(*) AS n_rows "
    f"FROM {r} GROUP BY line_number"
    for r in LINE_REGISTERS
)


def preview_production_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each production date beside its day-first reading (NULL for values that do not read so)."""
    raw = read_register(spark, data_dir, "production_log")
    return repair.preview_change(raw, "date", read_date("date", DAY_FIRST_SLASH))


PREVIEW_PRODUCTION_DATES_SQL = f"SELECT date AS original, {q.dmy('date')} AS preview FROM production_log"


def standardize_complain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint categories mapped to High, Mid and Low; others become stripped upper case."""
    raw = read_register(spark, data_dir, "complain_register")
    return raw.select("complain_id", complaint_category("complain_category").alias("complain_category"))


STANDARDIZE_COMPLAIN_CATEGORIES_SQL = (
    f"SELECT complain_id, {q.complaint_category()} AS complain_category FROM complain_register"
)


def preview_complain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct complaint category beside the value that standardization would give."""
    raw = read_register(spark, data_dir, "complain_register")
    counts = raw.groupBy(F.col("complain_category").alias("original")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("original", complaint_category("original").alias("preview"), "n_rows")


PREVIEW_COMPLAIN_CATEGORIES_SQL = (
    f"SELECT complain_category AS original, {q.complaint_category()} AS preview, count(*) AS n_rows "
    "FROM complain_register GROUP BY complain_category"
)


def normalize_register_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold and complaint ids with spaces stripped and upper case, beside the raw id."""
    holds = read_register(spark, data_dir, "hold_register").select(
        F.lit("hold_register").alias("register"), F.col("hold_id").alias("raw_id")
    )
    complaints = read_register(spark, data_dir, "complain_register").select(
        F.lit("complain_register").alias("register"), F.col("complain_id").alias("raw_id")
    )
    return holds.unionByName(complaints).withColumn("id", normalize_id("raw_id"))


NORMALIZE_REGISTER_IDS_SQL = f"""
SELECT 'hold_register' AS register, hold_id AS raw_id, {q.nid('hold_id')} AS id FROM hold_register
UNION ALL
SELECT 'complain_register', complain_id, {q.nid('complain_id')} FROM complain_register"""


def trim_register_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold and complaint product names and reasons with leading and trailing spaces removed."""
    holds = read_register(spark, data_dir, "hold_register").select(
        F.lit("hold_register").alias("register"),
        strip("product_name").alias("product_name"),
        strip("hold_reason").alias("reason"),
    )
    complaints = read_register(spark, data_dir, "complain_register").select(
        F.lit("complain_register").alias("register"),
        strip("product_name").alias("product_name"),
        strip("complain_reason").alias("reason"),
    )
    return holds.unionByName(complaints)


TRIM_REGISTER_TEXT_SQL = f"""
SELECT 'hold_register' AS register, {q.strip('product_name')} AS product_name, {q.strip('hold_reason')} AS reason
FROM hold_register
UNION ALL
SELECT 'complain_register', {q.strip('product_name')}, {q.strip('complain_reason')} FROM complain_register"""


def fix_name_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold person names with each minority spelling replaced by its suggested spelling."""
    raw = read_register(spark, data_dir, "hold_register")
    fixed = repair.replace_values(raw.select("hold_id", "name"), "name", spelling.suggest_spellings(raw, "name"))
    return fixed.select("hold_id", "name")


FIX_NAME_SPELLING_SQL = f"""
WITH s AS ({q.suggestions_sql()}),
m AS (SELECT {q.fold('name')} AS k, min(suggestion) AS suggestion FROM s GROUP BY 1)
SELECT hold_id, coalesce(m.suggestion, r.name) AS name FROM hold_register r LEFT JOIN m ON {q.fold('r.name')} = m.k"""


def stage_and_retype_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized production rows loaded by position into the declared typed table.

    Dates are reformatted and line labels standardized first; the typed load then
    reads the ISO text as dates, stopping on a value that cannot take its type, and
    appends all rows in one write to a new table.
    """
    raw = read_register(spark, data_dir, "production_log")
    text = repair.reformat_dates(raw, "date").withColumn("line_number", LINE_RULES["production_log"]("line_number"))
    ordered = text.withColumn("date", to_date_checked("date", ISO))
    return load_typed_table(ordered, PRODUCTION_CLEAN, new_run_path(spark, "typed/production_log"))


STAGE_AND_RETYPE_PRODUCTION_SQL = (
    f"SELECT {q.production_date('date')} AS date, {q.production_line()} AS line_number, shift, product_id, "
    "product_name, production_volume FROM production_log"
)
