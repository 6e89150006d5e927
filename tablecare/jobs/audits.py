"""Audit queries over the raw registers: they list offending rows and change nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.text import normalize_id
from tablecare.jobs import sqlparts as q
from tablecare.operators import audit, duplicates
from tablecare.plans import complaint, hold
from tablecare.sources.tables import read_register

# Default name prefix for the hold person search: reviews 'Katya' against 'Kaya'.
DEFAULT_NAME_PREFIX = "Ka"


def production_slash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw production rows whose date contains '/', the layout the job rewrites."""
    raw = read_register(spark, data_dir, "production_log")
    return raw.filter(F.col("date").contains("/"))


PRODUCTION_SLASH_DATES_SQL = "SELECT * FROM production_log WHERE date LIKE '%/%'"


def hold_slash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holds whose hold date contains '/', before separators are unified."""
    raw = read_register(spark, data_dir, "hold_register")
    return raw.filter(F.col("hold_date").contains("/"))


HOLD_SLASH_DATES_SQL = "SELECT * FROM hold_register WHERE hold_date LIKE '%/%'"


def hold_dates_not_year_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyphenated hold dates whose fifth character is not '-' (a shape test, not a date check)."""
    raw = read_register(spark, data_dir, "hold_register")
    hyph = raw.select("hold_id", hold.hyphenated("hold_date").alias("hold_date"))
    return audit.find_bad_shape(hyph, "hold_date", "____-%")


HOLD_DATES_NOT_YEAR_FIRST_SQL = f"""
SELECT hold_id, {q.hyphen()} AS hold_date FROM hold_register
WHERE {q.hyphen()} IS NOT NULL AND {q.hyphen()} NOT LIKE '____-%'"""


def hold_name_prefix_search(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_NAME_PREFIX) -> DataFrame:
    """Holds whose person name starts with `prefix`, ignoring case; accents and spaces count."""
    raw = read_register(spark, data_dir, "hold_register")
    escaped = prefix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return audit.find_like(raw.select("hold_id", "name"), "name", escaped + "%")


HOLD_NAME_PREFIX_SEARCH_SQL = f"SELECT hold_id, name FROM hold_register WHERE name ILIKE '{DEFAULT_NAME_PREFIX}%'"


def complain_dates_with_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaints whose complained or production date contains a space."""
    raw = read_register(spark, data_dir, "complain_register")
    return audit.find_spaces(raw, ["complained_date", "production_date"])


COMPLAIN_DATES_WITH_SPACES_SQL = """
SELECT * FROM complain_register
WHERE contains(complained_date, ' ') OR contains(production_date, ' ')"""

DATE_COLUMNS = {
    "production_log": ["date"],
    "downtime_register": ["date"],
    "hold_register": ["hold_date", "production_date", "hold_close_date"],
    "complain_register": ["complained_date", "production_date"],
}


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date values, per register and column, that do not read year first; NULL included."""
    parts = []
    for register, cols in DATE_COLUMNS.items():
        raw = read_register(spark, data_dir, register)
        for c in cols:
            parts.append(
                audit.find_unparseable_dates(raw, c, ISO)
                .groupBy(F.col(c).alias("value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(register).alias("register"), F.lit(c).alias("column_name"), "value", "n_rows")
            )
    return reduce(DataFrame.unionByName, parts)


UNPARSEABLE_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS register, '{c}' AS column_name, {c} AS value, count(*) AS n_rows "
    f"FROM {r} WHERE {q.ymd(c)} IS NULL GROUP BY {c}"
    for r, cols in DATE_COLUMNS.items()
    for c in cols
)


def complaints_before_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints dated strictly before production; kept, not repaired or flagged."""
    raw = read_register(spark, data_dir, "complain_register")
    return complaint.before_production(raw)


COMPLAINTS_BEFORE_PRODUCTION_SQL = f"""
SELECT complain_id, cd AS complained_date, pd AS production_date, date_diff('day', cd, pd)::INTEGER AS days_before
FROM (SELECT complain_id, {q.ymd('complained_date')} AS cd, {q.ymd('production_date')} AS pd FROM complain_register)
WHERE cd < pd"""


def hold_duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds whose duration, recomputed from the dates, is unknown or differs from the stored one."""
    return hold.duration_mismatches(read_register(spark, data_dir, "hold_register"))


HOLD_DURATION_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT hold_id, {q.hyphen()} AS hold_date, hold_close_date, hold_duration_days,
         date_diff('day', {q.ymd(q.hyphen())}, {q.ymd('hold_close_date')})::INTEGER AS calculated_duration
  FROM hold_register)
WHERE calculated_duration IS NULL OR calculated_duration <> hold_duration_days"""


def hold_valid_duration_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-condition of the hold job: cleaned Valid rows whose duration disagrees. Must be empty."""
    cleaned = hold.clean_hold_register(read_register(spark, data_dir, "hold_register"))
    return hold.valid_duration_recheck(cleaned)


HOLD_VALID_DURATION_RECHECK_SQL = f"""
SELECT hold_id, hold_date, hold_close_date, hold_duration_days, hold_date_validation
FROM ({q.clean_hold_sql()})
WHERE hold_date_validation = 'Valid' AND hold_close_date IS NOT NULL AND hold_duration_days IS NOT NULL
  AND date_diff('day', {q.ymd('hold_date')}, hold_close_date) <> hold_duration_days"""


def production_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw production rows with a NULL in any column."""
    return audit.find_nulls(read_register(spark, data_dir, "production_log"))


PRODUCTION_NULL_AUDIT_SQL = f"SELECT * FROM production_log WHERE {q.any_null(q.PRODUCTION_COLS)}"


def downtime_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw downtime rows with a NULL in any column."""
    return audit.find_nulls(read_register(spark, data_dir, "downtime_register"))


DOWNTIME_NULL_AUDIT_SQL = f"SELECT * FROM downtime_register WHERE {q.any_null(q.DOWNTIME_COLS)}"


def hold_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holds missing an id, product, hold date or quantity."""
    return audit.find_nulls(read_register(spark, data_dir, "hold_register"), hold.KEY_COLUMNS)


HOLD_NULL_AUDIT_SQL = f"SELECT * FROM hold_register WHERE {q.any_null(hold.KEY_COLUMNS)}"


def production_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw production rows whose product id or volume is zero."""
    return audit.find_zeros(read_register(spark, data_dir, "production_log"), ["product_id", "production_volume"])


PRODUCTION_ZERO_AUDIT_SQL = "SELECT * FROM production_log WHERE product_id = 0 OR production_volume = 0"


def hold_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holds with a zero product id, quantity or duration; zero durations are findings, not errors."""
    return audit.find_zeros(
        read_register(spark, data_dir, "hold_register"), ["product_id", "hold_qty", "hold_duration_days"]
    )


HOLD_ZERO_AUDIT_SQL = "SELECT * FROM hold_register WHERE product_id = 0 OR hold_qty = 0 OR hold_duration_days = 0"


def downtime_zero_negative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stoppages with a zero or negative duration, before the sign repair, with their kind."""
    raw = read_register(spark, data_dir, "downtime_register")
    d = F.col("duration_minutes")
    return raw.filter(d <= 0).withColumn("kind", F.when(d == 0, F.lit("zero")).otherwise(F.lit("negative")))


DOWNTIME_ZERO_NEGATIVE_AUDIT_SQL = """
SELECT *, CASE WHEN duration_minutes = 0 THEN 'zero' ELSE 'negative' END AS kind
FROM downtime_register WHERE duration_minutes <= 0"""


def negative_quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative production volumes and negative hold quantities in one list."""
    prod = audit.find_negatives(read_register(spark, data_dir, "production_log"), "production_volume").select(
        F.lit("production_log").alias("register"),
        F.lit(None).cast("string").alias("ref_id"),
        "product_id",
        F.col("date").alias("ref_date"),
        F.col("production_volume").alias("quantity"),
    )
    holds = audit.find_negatives(read_register(spark, data_dir, "hold_register"), "hold_qty").select(
        F.lit("hold_register").alias("register"),
        F.col("hold_id").alias("ref_id"),
        "product_id",
        F.col("hold_date").alias("ref_date"),
        F.col("hold_qty").alias("quantity"),
    )
    return prod.unionByName(holds)


NEGATIVE_QUANTITY_AUDIT_SQL = """
SELECT 'production_log' AS register, NULL::VARCHAR AS ref_id, product_id, date AS ref_date,
       production_volume AS quantity FROM production_log WHERE production_volume < 0
UNION ALL
SELECT 'hold_register', hold_id, product_id, hold_date, hold_qty FROM hold_register WHERE hold_qty < 0"""


def hold_duration_null_or_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holds whose stored duration is NULL or negative; zero is legal."""
    return audit.find_null_or_negative(read_register(spark, data_dir, "hold_register"), "hold_duration_days")


HOLD_DURATION_NULL_OR_NEGATIVE_SQL = (
    "SELECT * FROM hold_register WHERE hold_duration_days IS NULL OR hold_duration_days < 0"
)


def complain_id_bad_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints whose normalized id is not six bytes long in UTF-8."""
    return complaint.bad_length_ids(read_register(spark, data_dir, "complain_register"))


COMPLAIN_ID_BAD_LENGTH_SQL = f"""
SELECT {q.nid('complain_id')} AS complain_id, strlen({q.nid('complain_id')})::INTEGER AS n_bytes,
       complained_date, product_id
FROM complain_register WHERE strlen({q.nid('complain_id')}) <> 6"""


def lookup_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw hold row carrying one of the repeated hold ids, for side-by-side review.

    The ids come from the repeated-id audit of the same table and are matched with a
    semi join, so the list may be as long as the data makes it.
    """
    raw = read_register(spark, data_dir, "hold_register")
    ids = duplicates.repeated_ids(raw, normalize_id("hold_id")).filter(F.col("id").isNotNull()).select("id")
    return audit.lookup_rows(raw, "hold_id", ids)


LOOKUP_ROWS_BY_ID_SQL = f"""
SELECT * FROM hold_register
WHERE {q.fold(q.strip('hold_id'))} IN (
  SELECT {q.fold(q.nid('hold_id'))} FROM hold_register WHERE hold_id IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1)"""


def hold_before_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned Valid holds whose hold date falls strictly before the production date."""
    cleaned = hold.clean_hold_register(read_register(spark, data_dir, "hold_register"))
    held = read_date("hold_date", ISO)
    return cleaned.filter(
        (F.col("hold_date_validation") == "Valid") & F.col("production_date").isNotNull()
        & (held < F.col("production_date"))
    ).select("hold_id", "hold_date", "production_date", F.datediff("production_date", held).alias("days_before"))


HOLD_BEFORE_PRODUCTION_SQL = f"""
SELECT hold_id, hold_date, production_date, date_diff('day', {q.ymd('hold_date')}, production_date)::INTEGER AS days_before
FROM ({q.clean_hold_sql()})
WHERE hold_date_validation = 'Valid' AND production_date IS NOT NULL AND {q.ymd('hold_date')} < production_date"""
