"""Tracing queries: what cleaning changed, which states a hold was in, and what surrounds a complained batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import to_date_checked
from tablecare.functions.text import fold
from tablecare.jobs import sqlparts as q
from tablecare.operators import duplicates, repair
from tablecare.plans import complaint, downtime, hold, production
from tablecare.sources.tables import read_register


def trace_complained_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch that customers complained about: its production, its holds and its line's downtime that day.

    A batch is a production date, line and product named together in a complaint. The
    registers have different grains: holds name no line, and downtime no product. So each one
    is reduced to the batches' keys and added up by the keys it has before it is joined, and
    no row is counted twice for one batch. Production copies share all of a batch's keys, so
    they are removed after the reduction, from far fewer rows.
    """
    complaints = complaint.clean_complain_register(read_register(spark, data_dir, "complain_register")).filter(
        "production_date is not null and line_number is not null and product_id is not null"
    )
    batches = complaints.groupBy("production_date", fold("line_number").alias("line"), "product_id").agg(
        F.min("line_number").alias("line_number"), F.count(F.lit(1)).alias("complaints")
    )

    log = production.standardize_production_log(read_register(spark, data_dir, "production_log"))
    log = log.withColumns({"production_date": F.col("date"), "line": fold("line_number")})
    batch = ["production_date", "line", "product_id"]
    # Sorted and grouped in partitions whose number grows with the log, so that a task's memory does not.
    named = log.filter("production_date is not null and line is not null and product_id is not null")
    made = named.repartition(*duplicates.partitions_for(spark, log.count()), *batch).join(batches.select(batch), batch, "left_semi")
    rows = made.groupBy(*batch, *duplicates.row_keys(made, ["shift", "product_name", "production_volume"])).agg(F.lit(1))
    produced = rows.groupBy(*batch).agg(F.count(F.lit(1)).alias("production_rows"), F.sum("_k2").alias("production_volume"))

    raw_holds = read_register(spark, data_dir, "hold_register")
    holds = raw_holds.select(to_date_checked("production_date").alias("production_date"), "product_id", "hold_qty")
    held = holds.groupBy("production_date", "product_id").agg(F.count(F.lit(1)).alias("holds"), F.sum("hold_qty").alias("held_qty"))

    stops = downtime.clean_downtime_register(read_register(spark, data_dir, "downtime_register"))
    stopped = stops.groupBy(F.col("date").alias("production_date"), fold("line_number").alias("line")).agg(
        F.count(F.lit(1)).alias("downtime_events"), F.sum("duration_minutes").alias("downtime_minutes")
    )
    joined = batches.join(produced, batch, "left").join(held, ["production_date", "product_id"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.join(stopped, ["production_date", "line"], "left").select(
        "production_date", "line_number", "product_id", "complaints", count("production_rows"), "production_volume",
        count("holds"), "held_qty", count("downtime_events"), count("downtime_minutes"),
    )


TRACE_COMPLAINED_BATCHES_SQL = f"""
WITH c AS (SELECT production_date, {q.fold('line_number')} AS line, product_id, min(line_number) AS line_number, count(*) AS complaints
           FROM ({q.clean_complain_sql()}) WHERE production_date IS NOT NULL AND line_number IS NOT NULL AND product_id IS NOT NULL
           GROUP BY 1, 2, 3),
p AS (SELECT date, {q.fold('line_number')} AS line, product_id, count(*) AS n, sum(production_volume) AS total
      FROM ({q.clean_production_sql()}) GROUP BY 1, 2, 3),
h AS (SELECT production_date, product_id, count(*) AS n, sum(hold_qty) AS total FROM ({q.clean_hold_sql()}) GROUP BY 1, 2),
d AS (SELECT date, {q.fold('line_number')} AS line, count(*) AS n, sum(duration_minutes) AS total FROM ({q.clean_downtime_sql()}) GROUP BY 1, 2)
SELECT c.production_date, c.line_number, c.product_id, complaints, coalesce(p.n, 0) AS production_rows, p.total AS production_volume,
       coalesce(h.n, 0) AS holds, h.total AS held_qty, coalesce(d.n, 0) AS downtime_events, coalesce(d.total, 0)::BIGINT AS downtime_minutes
FROM c LEFT JOIN p ON p.date = c.production_date AND p.line = c.line AND p.product_id = c.product_id
LEFT JOIN h ON h.production_date = c.production_date AND h.product_id = c.product_id
LEFT JOIN d ON d.date = c.production_date AND d.line = c.line"""


CLEANING = {
    "production_log": production.standardize_production_log,
    "downtime_register": downtime.clean_downtime_register,
    "hold_register": hold.clean_hold_register,
    "complain_register": complaint.clean_complain_register,
}


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that the cleaning jobs change, old beside new, with the number of raw rows that held it.

    Replacing old values by new ones in the raw registers gives the cleaned ones, before
    production duplicates are removed and without the added date flag.
    """
    parts = []
    for name, clean in CLEANING.items():
        changes = repair.changed_values(read_register(spark, data_dir, name), clean)
        parts.append(changes.select(F.lit(name).alias("register"), "*"))
    return reduce(DataFrame.unionByName, parts)


_DAY = "strftime({}, '%Y-%m-%d')"
_NAME_FIX = f"""(SELECT r.name, coalesce(m.suggestion, r.name) AS fixed FROM hold_register r
  LEFT JOIN (SELECT {q.fold('name')} AS k, min(suggestion) AS suggestion FROM ({q.suggestions_sql()}) GROUP BY 1) m ON {q.fold('r.name')} = m.k)"""
_CHANGES = [
    ("production_log", "date", _DAY.format(q.production_date("date")), "production_log"),
    ("production_log", "line_number", q.production_line(), "production_log"),
    ("downtime_register", "date", _DAY.format(q.ymd("date")), "downtime_register"),
    ("downtime_register", "line_number", q.downtime_line(), "downtime_register"),
    ("downtime_register", "duration_minutes", "abs(duration_minutes)::VARCHAR", "downtime_register"),
    ("hold_register", "hold_date", q.hyphen(), "hold_register"),
    ("hold_register", "hold_id", q.nid("hold_id"), "hold_register"),
    ("hold_register", "name", "fixed", _NAME_FIX),
    *[("hold_register", c, q.strip(c), "hold_register") for c in ("product_name", "hold_reason")],
    *[("hold_register", c, _DAY.format(q.ymd(c)), "hold_register") for c in ("production_date", "hold_close_date")],
    ("complain_register", "complain_id", q.nid("complain_id"), "complain_register"),
    ("complain_register", "complain_category", q.complaint_category(), "complain_register"),
    ("complain_register", "line_number", q.complaint_line(), "complain_register"),
    *[("complain_register", c, q.strip(c), "complain_register") for c in ("product_name", "complain_reason")],
    *[("complain_register", c, _DAY.format(q.ymd(c)), "complain_register") for c in ("complained_date", "production_date")],
]
CLEANING_CHANGE_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{register}' AS register, '{c}' AS column_name, {c}::VARCHAR AS old_value, {new} AS new_value, count(*) AS n_rows "
    f"FROM {source} WHERE {c}::VARCHAR <> {new} GROUP BY 3, 4"
    for register, c, new, source in _CHANGES
)


def hold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each hold's close date and duration, from the register through all later updates."""
    updates = spark.read.parquet(f"{data_dir.rstrip('/')}/hold_updates.parquet")
    return hold.version_history(read_register(spark, data_dir, "hold_register"), updates)


HOLD_VERSION_HISTORY_SQL = f"""
WITH h AS (SELECT {q.fold(q.nid('hold_id'))} AS k, min({q.nid('hold_id')}) AS hold_id, min({q.ymd('hold_close_date')}) AS close,
                  min(hold_duration_days) AS days
           FROM hold_register WHERE hold_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT k, hold_id, NULL::BIGINT AS update_id, close, days FROM h
      UNION ALL SELECT k, h.hold_id, u.update_id, u.hold_close_date::DATE, u.hold_duration_days
      FROM h JOIN hold_updates u ON {q.fold(q.nid('u.hold_id'))} = k),
v AS (SELECT *, update_id IS NULL OR close IS DISTINCT FROM lag(close) OVER w OR days IS DISTINCT FROM lag(days) OVER w AS new
      FROM s WINDOW w AS (PARTITION BY k ORDER BY update_id NULLS FIRST))
SELECT hold_id, (row_number() OVER w - 1)::INTEGER AS version, update_id, lead(update_id) OVER w AS replaced_by,
       close AS hold_close_date, days AS hold_duration_days
FROM v WHERE new WINDOW w AS (PARTITION BY k ORDER BY update_id NULLS FIRST)"""


def upsert_hold_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned hold register with the latest update of each hold applied."""
    raw = read_register(spark, data_dir, "hold_register")
    updates = spark.read.parquet(f"{data_dir.rstrip('/')}/hold_updates.parquet")
    return hold.apply_updates(hold.clean_hold_register(raw), updates)


UPSERT_HOLD_CLOSURES_SQL = f"""
WITH c AS (SELECT *, {q.fold('hold_id')} AS k FROM ({q.clean_hold_sql()})),
one AS (SELECT k FROM c WHERE k IS NOT NULL GROUP BY k
        HAVING count(DISTINCT {{'a': hold_date, 'b': product_id, 'c': hold_qty}}) = 1),
u AS (SELECT {q.fold(q.nid('hold_id'))} AS k, max_by({{'close': hold_close_date::DATE, 'days': hold_duration_days}}, update_id) AS last
      FROM hold_updates GROUP BY 1),
n AS (SELECT c.* REPLACE (CASE WHEN u.k IS NULL THEN hold_close_date ELSE last.close END AS hold_close_date,
                          CASE WHEN u.k IS NULL THEN hold_duration_days ELSE last.days END AS hold_duration_days)
      FROM c LEFT JOIN (SELECT * FROM u WHERE k IN (SELECT k FROM one)) u ON c.k = u.k)
SELECT * EXCLUDE (k) REPLACE (
  CASE WHEN hold_date_validation = 'Valid' AND date_diff('day', {q.ymd('hold_date')}, hold_close_date) <> hold_duration_days
       THEN 'Unclear' ELSE hold_date_validation END AS hold_date_validation) FROM n"""
