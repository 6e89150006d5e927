"""Whole cleaning jobs, their tallies and post-conditions, and publishing.

The `clean_*` queries run a register's full job: audit the raw table, write the
cleaned table as a new published version, read it back and verify it. They return
the published table as read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.labels import production_line
from tablecare.functions.text import fold, normalize_id
from tablecare.jobs import sqlparts as q
from tablecare.operators import audit, duplicates, spelling
from tablecare.plans import complaint, downtime, hold, production
from tablecare.plans.summary import count_true
from tablecare.sources.tables import new_run_path, publish_tables, published_root, read_register, stage_table, write_cleaned


def clean_production_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job and return the published cleaned log."""
    raw = read_register(spark, data_dir, "production_log")
    return production.run_production_job(spark, raw, published_root(spark)).cleaned


CLEAN_PRODUCTION_LOG_SQL = q.clean_production_sql()


def clean_downtime_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the downtime job and return the published cleaned register."""
    raw = read_register(spark, data_dir, "downtime_register")
    return downtime.run_downtime_job(spark, raw, published_root(spark)).cleaned


CLEAN_DOWNTIME_REGISTER_SQL = q.clean_downtime_sql()


def clean_hold_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hold job and return the published cleaned register."""
    raw = read_register(spark, data_dir, "hold_register")
    return hold.run_hold_job(spark, raw, published_root(spark)).cleaned


CLEAN_HOLD_REGISTER_SQL = q.clean_hold_sql()


def clean_complain_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the complaint job and return the published cleaned register."""
    raw = read_register(spark, data_dir, "complain_register")
    return complaint.run_complaint_job(spark, raw, published_root(spark)).cleaned


CLEAN_COMPLAIN_REGISTER_SQL = q.clean_complain_sql()


def production_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found, repaired and removed by the production job, one row per rule."""
    return production.production_summary(read_register(spark, data_dir, "production_log"))


def _unpivot(select: str, rules: list[str]) -> str:
    return f"UNPIVOT ({select}) ON {', '.join(rules)} INTO NAME rule VALUE n_rows"


PRODUCTION_CLEANING_SUMMARY_SQL = _unpivot(
    f"""SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE {q.any_null(q.PRODUCTION_COLS)}) AS null_any,
  count(*) FILTER (WHERE product_id = 0 OR production_volume = 0) AS zero_id_or_volume,
  count(*) FILTER (WHERE production_volume < 0) AS negative_volume,
  count(*) FILTER (WHERE date LIKE '%/%') AS slash_dates,
  count(*) FILTER (WHERE {q.production_line()} <> line_number) AS labels_changed,
  count(*) - (SELECT count(*) FROM ({q.clean_production_sql()})) AS duplicates_removed,
  (SELECT count(*) FROM ({q.clean_production_sql()})) AS cleaned_rows
FROM production_log""",
    ["raw_rows", "null_any", "zero_id_or_volume", "negative_volume", "slash_dates", "labels_changed",
     "duplicates_removed", "cleaned_rows"],
)


def downtime_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found and repaired by the downtime job, one row per rule."""
    return downtime.downtime_summary(read_register(spark, data_dir, "downtime_register"))


def _surplus_sql(table: str, key: str) -> str:
    return f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key}))"


DOWNTIME_CLEANING_SUMMARY_SQL = _unpivot(
    f"""SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE {q.any_null(q.DOWNTIME_COLS)}) AS null_any,
  count(*) FILTER (WHERE duration_minutes = 0) AS zero_duration,
  count(*) FILTER (WHERE duration_minutes < 0) AS negative_duration_repaired,
  count(*) FILTER (WHERE {q.downtime_line()} <> line_number) AS labels_changed,
  {_surplus_sql('downtime_register', q.fold('downtime_id'))}::BIGINT AS repeated_id_surplus,
  {_surplus_sql('downtime_register', ', '.join([q.fold('date'), q.fold('downtime_id'), q.fold('line_number'), q.fold('shift'), q.fold('reason'), 'duration_minutes']))}::BIGINT AS duplicate_row_surplus,
  count(*) AS cleaned_rows
FROM downtime_register""",
    ["raw_rows", "null_any", "zero_duration", "negative_duration_repaired", "labels_changed",
     "repeated_id_surplus", "duplicate_row_surplus", "cleaned_rows"],
)


def hold_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found, flagged and repaired by the hold job, one row per rule."""
    return hold.hold_summary(read_register(spark, data_dir, "hold_register"))


_HOLD_DATE = q.ymd(q.hyphen())
HOLD_CLEANING_SUMMARY_SQL = _unpivot(
    f"""SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE {q.any_null(hold.KEY_COLUMNS)}) AS key_nulls,
  count(*) FILTER (WHERE product_id = 0 OR hold_qty = 0 OR hold_duration_days = 0) AS zeros,
  count(*) FILTER (WHERE hold_qty < 0) AS negative_qty,
  count(*) FILTER (WHERE hold_duration_days IS NULL OR hold_duration_days < 0) AS null_or_negative_duration,
  count(*) FILTER (WHERE hold_date LIKE '%/%') AS slash_dates,
  count(*) FILTER (WHERE {_HOLD_DATE} IS NULL) AS unclear_by_format,
  count(*) FILTER (WHERE {_HOLD_DATE} IS NOT NULL
                   AND date_diff('day', {_HOLD_DATE}, {q.ymd('hold_close_date')}) <> hold_duration_days) AS unclear_by_duration,
  count(*) FILTER (WHERE {q.fold('name')} IN (SELECT {q.fold('name')} FROM ({q.suggestions_sql()}))) AS names_replaced,
  {_surplus_sql('hold_register', q.fold(q.nid('hold_id')))}::BIGINT AS repeated_id_surplus,
  (SELECT count(*) FROM (SELECT product_id FROM hold_register WHERE product_id IS NOT NULL GROUP BY product_id
     HAVING count(DISTINCT {q.fold('product_name')}) > 1)) AS product_name_conflicts,
  count(*) AS cleaned_rows
FROM hold_register""",
    ["raw_rows", "key_nulls", "zeros", "negative_qty", "null_or_negative_duration", "slash_dates",
     "unclear_by_format", "unclear_by_duration", "names_replaced", "repeated_id_surplus",
     "product_name_conflicts", "cleaned_rows"],
)


def complain_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found and repaired by the complaint job, one row per rule."""
    return complaint.complaint_summary(read_register(spark, data_dir, "complain_register"))


COMPLAIN_CLEANING_SUMMARY_SQL = _unpivot(
    f"""SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE contains(complained_date, ' ') OR contains(production_date, ' ')) AS dates_with_spaces,
  count(*) FILTER (WHERE {q.ymd('complained_date')} < {q.ymd('production_date')}) AS chronology_violations,
  count(*) FILTER (WHERE strlen({q.nid('complain_id')}) <> 6) AS bad_length_ids,
  {_surplus_sql('complain_register', q.fold(q.nid('complain_id')))}::BIGINT AS repeated_id_surplus,
  count(*) FILTER (WHERE complain_category IS NOT NULL
                   AND {q.complaint_category()} NOT IN ('High', 'Mid', 'Low')) AS category_fallback,
  count(*) FILTER (WHERE {q.complaint_line()} <> line_number) AS labels_changed,
  count(*) AS cleaned_rows
FROM complain_register""",
    ["raw_rows", "dates_with_spaces", "chronology_violations", "bad_length_ids", "repeated_id_surplus",
     "category_fallback", "labels_changed", "cleaned_rows"],
)


def cleaned_registers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """What the four cleaning jobs make of the raw registers of a folder.

    The few suggested names are written first, so that they are known to be small and are sent
    to the holds, which would be shuffled otherwise.
    """
    holds = read_register(spark, data_dir, "hold_register")
    suggestions = stage_table(spelling.suggest_spellings(holds, "name"), new_run_path(spark, "suggestions"))
    return {
        "production_log": production.clean_production_log(read_register(spark, data_dir, "production_log")),
        "downtime_register": downtime.clean_downtime_register(read_register(spark, data_dir, "downtime_register")),
        "hold_register": hold.clean_hold_register(holds, "raise", suggestions),
        "complain_register": complaint.clean_complain_register(read_register(spark, data_dir, "complain_register")),
    }


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaned registers written once, for queries that read them several times."""
    root = new_run_path(spark, "cleaned")
    return {name: stage_table(df, f"{root}/{name}") for name, df in cleaned_registers(spark, data_dir).items()}


def post_condition_checks(cleaned: dict[str, DataFrame]) -> DataFrame:
    """All post-conditions over the four cleaned registers: (check_name, n_violations, passed)."""
    return reduce(
        DataFrame.unionByName,
        [
            production.production_checks(cleaned["production_log"]),
            downtime.downtime_checks(cleaned["downtime_register"]),
            hold.hold_checks(cleaned["hold_register"]),
            complaint.complaint_checks(cleaned["complain_register"]),
        ],
    )


def verify_post_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that must find nothing after cleaning, with their violation counts."""
    return post_condition_checks(_staged(spark, data_dir))


VERIFY_POST_CONDITIONS_SQL = f"""
SELECT check_name, n_violations::BIGINT AS n_violations, n_violations = 0 AS passed FROM (
WITH p AS ({q.clean_production_sql()}), h AS ({q.clean_hold_sql()})
SELECT 'production_no_slash_dates' AS check_name,
       (SELECT count(*) FROM p WHERE strftime(date, '%Y-%m-%d') LIKE '%/%') AS n_violations
UNION ALL SELECT 'production_no_duplicate_rows',
       (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) AS n FROM p GROUP BY date, {q.fold('line_number')}, {q.fold('shift')}, product_id, {q.fold('product_name')}, production_volume))
UNION ALL SELECT 'downtime_no_negative_durations', (SELECT count(*) FROM ({q.clean_downtime_sql()}) WHERE duration_minutes < 0)
UNION ALL SELECT 'hold_valid_durations_agree',
       (SELECT count(*) FROM h WHERE hold_date_validation = 'Valid' AND hold_close_date IS NOT NULL
          AND hold_duration_days IS NOT NULL AND date_diff('day', {q.ymd('hold_date')}, hold_close_date) <> hold_duration_days)
UNION ALL SELECT 'hold_ids_normalized', (SELECT count(*) FROM h WHERE hold_id <> {q.nid('hold_id')})
UNION ALL SELECT 'complain_ids_normalized',
       (SELECT count(*) FROM ({q.clean_complain_sql()}) WHERE complain_id <> {q.nid('complain_id')}))"""


def list_unclear_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned holds marked 'Unclear', by format or by duration, for manual follow-up."""
    return hold.unclear_holds(hold.clean_hold_register(read_register(spark, data_dir, "hold_register")))


LIST_UNCLEAR_HOLDS_SQL = f"""
SELECT hold_id, hold_date, hold_close_date, hold_duration_days,
       CASE WHEN {q.ymd('hold_date')} IS NULL THEN 'format' ELSE 'duration' END AS cause
FROM ({q.clean_hold_sql()}) WHERE hold_date_validation = 'Unclear'"""


def publish_cleaned_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all four registers and publish them together as one new version.

    Each table is written and read back; the new version becomes current only when
    every write succeeded, so a failing job leaves the published tables unchanged.
    """
    published = publish_tables(spark, cleaned_registers(spark, data_dir), published_root(spark))
    return published.select("register", "n_rows", "n_read_back")


PUBLISH_CLEANED_REGISTERS_SQL = f"""
SELECT 'production_log' AS register, count(*) AS n_rows, count(*) AS n_read_back FROM ({q.clean_production_sql()})
UNION ALL SELECT 'downtime_register', count(*), count(*) FROM downtime_register
UNION ALL SELECT 'hold_register', count(*), count(*) FROM hold_register
UNION ALL SELECT 'complain_register', count(*), count(*) FROM complain_register"""


def unreadable_date(c: str) -> Column:
    """A non-null text date that does not read year first."""
    return F.col(c).isNotNull() & read_date(c, ISO).isNull()


def quarantine_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the complaint register without stopping on bad dates.

    Rows with an unreadable non-null date go unchanged, with reason
    'unreadable_date', to a quarantine table; the other rows are cleaned and
    written. The two row counts must add up to the raw count. Returns the cleaned
    rows as read back.
    """
    raw = read_register(spark, data_dir, "complain_register")
    bad = unreadable_date("complained_date") | unreadable_date("production_date")
    root = new_run_path(spark, "quarantine")
    n_bad = write_cleaned(raw.filter(bad).withColumn("reason", F.lit("unreadable_date")), f"{root}/quarantine")
    n_good = write_cleaned(complaint.clean_complain_register(raw.filter(~bad)), f"{root}/complain_register")
    n_raw = raw.count()
    if n_bad + n_good != n_raw:
        raise RuntimeError(f"quarantine {n_bad} + cleaned {n_good} rows do not add up to {n_raw} raw rows")
    return spark.read.parquet(f"{root}/complain_register")


QUARANTINE_UNREADABLE_DATES_SQL = q.clean_complain_sql().replace(
    "FROM complain_register",
    "FROM complain_register WHERE NOT ("
    + f"(complained_date IS NOT NULL AND {q.ymd('complained_date')} IS NULL) OR "
    + f"(production_date IS NOT NULL AND {q.ymd('production_date')} IS NULL))",
)


def stage_raw_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """A working copy of the raw hold register under a new name, returned as read back."""
    raw = read_register(spark, data_dir, "hold_register")
    return stage_table(raw, new_run_path(spark, "staging/hold_register"))


STAGE_RAW_REGISTER_SQL = "SELECT * FROM hold_register"


def _repeated_keys(df: DataFrame, expr: Column) -> DataFrame:
    """Comparison keys of ids that occur on two or more rows, NULL being one id."""
    return (
        df.select(fold(expr).alias("_rid"))
        .groupBy("_rid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("_rid")
    )


def _flag_repeated(df: DataFrame, expr: Column) -> DataFrame:
    """Mark the rows whose id occurs more than once; NULL is one id."""
    keys = _repeated_keys(df, expr).withColumn("_repeated", F.lit(True))
    return df.join(keys, fold(expr).eqNullSafe(F.col("_rid")), "left").withColumn("_repeated", F.coalesce("_repeated", F.lit(False)))


def _surplus_copies(df: DataFrame) -> DataFrame:
    return duplicates.number_duplicates(df).withColumn("_surplus", F.col("row_num") > 1).drop("row_num")


def _reported(raw: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, Column]]:
    """Per register: its raw rows (with helper columns) and a flag that is true when any audit returns the row."""
    prod = raw["production_log"]
    prod_std = prod.withColumns(
        {"_date": production.read_date_column("date"), "_line": production_line("line_number")}
    )
    prod_keys = ["_date", "_line", "shift", "product_id", "product_name", "production_volume"]
    # Only these two columns differ from their standardized forms.
    prod_num = duplicates.number_duplicates(
        prod_std.select(*prod_keys, F.col("date").alias("_raw_date"), F.col("line_number").alias("_raw_line_number")), prod_keys
    )
    prod_flag = (
        audit.is_null_any(["_raw_date", "_raw_line_number", "shift", "product_id", "product_name", "production_volume"])
        | (F.col("product_id") == 0)
        | (F.col("production_volume") <= 0)
        | F.col("_raw_date").contains("/")
        | (F.col("row_num") > 1)
    )
    down = _surplus_copies(_flag_repeated(raw["downtime_register"], F.col("downtime_id")).drop("_rid"))
    down_flag = (
        audit.is_null_any(["date", "downtime_id", "line_number", "shift", "reason", "duration_minutes"])
        | (F.col("duration_minutes") <= 0)
        | unreadable_date("date")
        | F.col("_repeated")
        | F.col("_surplus")
    )
    holds = _flag_repeated(raw["hold_register"], normalize_id("hold_id"))
    hold_date = hold.hold_date_read("hold_date")
    close = read_date("hold_close_date", ISO)
    produced = read_date("production_date", ISO)
    calc = F.datediff(close, hold_date)
    hold_flag = (
        audit.is_null_any(hold.KEY_COLUMNS)
        | (F.col("product_id") == 0) | (F.col("hold_qty") == 0) | (F.col("hold_duration_days") == 0)
        | (F.col("hold_qty") < 0)
        | F.col("hold_duration_days").isNull() | (F.col("hold_duration_days") < 0)
        | F.col("hold_date").contains("/")
        | hold_date.isNull()
        | calc.isNull() | (calc != F.col("hold_duration_days"))
        | produced.isNull() | unreadable_date("hold_close_date")
        | (hold_date < produced)
        | F.col("_repeated")
    )
    comp = _flag_repeated(raw["complain_register"], normalize_id("complain_id"))
    comp_flag = (
        F.col("complained_date").contains(" ") | F.col("production_date").contains(" ")
        | read_date("complained_date", ISO).isNull() | read_date("production_date", ISO).isNull()
        | (read_date("complained_date", ISO) < read_date("production_date", ISO))
        | (F.octet_length(normalize_id("complain_id")) != 6)
        | F.col("_repeated")
    )
    return {
        "production_log": (prod_num, prod_flag),
        "downtime_register": (down, down_flag),
        "hold_register": (holds, hold_flag),
        "complain_register": (comp, comp_flag),
    }


def register_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per register: raw, cleaned, removed, reported and unclear rows, and checks.

    reported_rows counts raw rows returned by at least one of the register's audits
    (nulls, zeros, negatives, dates, ids, chronology and surplus duplicate copies),
    each row once.
    """
    raw = {r: read_register(spark, data_dir, r) for r in
           ("production_log", "downtime_register", "hold_register", "complain_register")}
    cleaned = _staged(spark, data_dir)
    checks = post_condition_checks(cleaned)
    prefix = {"production_log": "production_", "downtime_register": "downtime_", "hold_register": "hold_",
              "complain_register": "complain_"}
    rows = []
    for r, (df, flag) in _reported(raw).items():
        counts = df.agg(
            F.count(F.lit(1)).alias("raw_rows"), count_true(flag).alias("reported_rows")
        )
        clean_counts = cleaned[r].agg(
            F.count(F.lit(1)).alias("cleaned_rows"),
            (count_true(F.col("hold_date_validation") == "Unclear") if r == "hold_register" else F.lit(0)).alias(
                "unclear_rows"
            ),
        )
        passed = checks.filter(F.col("check_name").startswith(prefix[r])).agg(
            F.bool_and("passed").alias("checks_passed")
        )
        merged = counts.unionByName(clean_counts, allowMissingColumns=True).unionByName(
            passed, allowMissingColumns=True
        )
        rows.append(
            merged.agg(
                F.max("raw_rows").alias("raw_rows"),
                F.max("cleaned_rows").alias("cleaned_rows"),
                F.max("reported_rows").alias("reported_rows"),
                F.max("unclear_rows").cast("bigint").alias("unclear_rows"),
                F.coalesce(F.bool_and("checks_passed"), F.lit(True)).alias("checks_passed"),
            ).select(
                F.lit(r).alias("register"),
                "raw_rows",
                "cleaned_rows",
                (F.col("raw_rows") - F.col("cleaned_rows")).alias("removed_rows"),
                "reported_rows",
                "unclear_rows",
                "checks_passed",
            )
        )
    return reduce(DataFrame.unionByName, rows)
