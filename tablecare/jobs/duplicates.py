"""Duplicate-row and repeated-id queries.

Whole-row duplicates of the production log are removed after standardization;
downtime duplicates are only reported. Repeated ids are reported and classified,
never removed, because a reused id usually marks a different event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.text import fold, normalize_id
from tablecare.jobs import sqlparts as q
from tablecare.operators import duplicates
from tablecare.plans import production
from tablecare.sources.tables import read_register


def _standardized_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.standardize_production_log(read_register(spark, data_dir, "production_log"))


def number_production_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized production rows numbered 1..n within each group of equal rows."""
    return duplicates.number_duplicates(_standardized_production(spark, data_dir), production.COLUMNS)


_PROD_KEYS = ", ".join(
    ["date", q.fold("line_number"), q.fold("shift"), "product_id", q.fold("product_name"), "production_volume"]
)
_PROD_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in q.PRODUCTION_COLS)

NUMBER_PRODUCTION_DUPLICATES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {_PROD_KEYS} ORDER BY {_PROD_ORDER})::INTEGER AS row_num
FROM ({q.standardized_production_sql()})"""


def dedupe_production_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of equal standardized production rows: the first by code point."""
    return duplicates.drop_duplicate_rows(_standardized_production(spark, data_dir), production.COLUMNS)


DEDUPE_PRODUCTION_LOG_SQL = q.clean_production_sql()


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal rows with more than one copy: standardized production and raw downtime.

    row_text is the group's first row, columns joined by '|', NULL as \\N.
    """
    parts = []
    for register, df in [
        ("production_log", _standardized_production(spark, data_dir)),
        ("downtime_register", read_register(spark, data_dir, "downtime_register")),
    ]:
        groups = duplicates.duplicate_groups(df)
        parts.append(
            groups.select(
                F.lit(register).alias("register"),
                duplicates.row_text(F.col("first"), df).alias("row_text"),
                "n_copies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _text(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '\\N')"


_DOWN_KEYS = ", ".join(
    [q.fold("date"), q.fold("downtime_id"), q.fold("line_number"), q.fold("shift"), q.fold("reason"), "duration_minutes"]
)
_DOWN_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in q.DOWNTIME_COLS)

DUPLICATE_ROWS_SQL = f"""
SELECT 'production_log' AS register, concat_ws('|', {', '.join(_text(c) for c in q.PRODUCTION_COLS)}) AS row_text,
       n AS n_copies
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY {_PROD_KEYS}) AS n
      FROM ({q.standardized_production_sql()}) WINDOW w AS (PARTITION BY {_PROD_KEYS} ORDER BY {_PROD_ORDER}))
WHERE rn = 1 AND n > 1
UNION ALL
SELECT 'downtime_register', concat_ws('|', {', '.join(_text(c) for c in q.DOWNTIME_COLS)}), n
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY {_DOWN_KEYS}) AS n
      FROM downtime_register WINDOW w AS (PARTITION BY {_DOWN_KEYS} ORDER BY {_DOWN_ORDER}))
WHERE rn = 1 AND n > 1"""



def _ids() -> dict[str, tuple[str, Column]]:
    return {
        "downtime_register": ("downtime_id", F.col("downtime_id")),
        "hold_register": ("hold_id", normalize_id("hold_id")),
        "complain_register": ("complain_id", normalize_id("complain_id")),
    }


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row per register; NULL ids are one group."""
    parts = [
        duplicates.repeated_ids(read_register(spark, data_dir, r), expr).select(F.lit(r).alias("register"), "id", "n_rows")
        for r, (_, expr) in _ids().items()
    ]
    return reduce(DataFrame.unionByName, parts)


_ID_SQL = {
    "downtime_register": "downtime_id",
    "hold_register": q.nid("hold_id"),
    "complain_register": q.nid("complain_id"),
}

REPEATED_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS register, min({e}) AS id, count(*) AS n_rows FROM {r} GROUP BY {q.fold(e)} HAVING count(*) > 1"
    for r, e in _ID_SQL.items()
)


def repeated_id_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows after the first of every repeated id in full, for deciding whether they are copies or other events.

    Rows of an id are numbered in the order of the register's columns as stored, NULLs
    first, and NULL ids are one group. `id` is the group's smallest normalized spelling.
    Columns that a register lacks are NULL. Nothing is removed.
    """
    parts = []
    for register, (_, expr) in _ids().items():
        raw = read_register(spark, data_dir, register)
        numbered = duplicates.number_duplicates(raw.withColumn("_id", expr), ["_id"], order=raw.columns)
        surplus = numbered.filter("row_num > 1").withColumn("_key", fold("_id"))
        names = duplicates.repeated_ids(raw, expr).select("id", fold("id").alias("_name"))
        named = surplus.join(names, F.col("_key").eqNullSafe(F.col("_name")))
        parts.append(named.select(F.lit(register).alias("register"), "id", "row_num", *raw.columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


_ID_COLS = {
    "downtime_register": ("downtime_id", q.DOWNTIME_COLS),
    "hold_register": ("hold_id", q.HOLD_COLS),
    "complain_register": ("complain_id", q.COMPLAIN_COLS),
}


def _surplus_sql(r: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _ID_COLS[r][1])
    return (
        f"SELECT '{r}' AS register, min({_ID_SQL[r]}) OVER (PARTITION BY {q.fold(_ID_SQL[r])}) AS id, "
        f"row_number() OVER (PARTITION BY {q.fold(_ID_SQL[r])} ORDER BY {order})::INTEGER AS row_num, * FROM {r}"
    )


REPEATED_ID_SURPLUS_ROWS_SQL = f"SELECT * FROM ({' UNION ALL BY NAME '.join(map(_surplus_sql, _ID_COLS))}) WHERE row_num > 1"


def _classified(spark: SparkSession, data_dir: str, register: str) -> DataFrame:
    id_col, expr = _ids()[register]
    raw = read_register(spark, data_dir, register).withColumn(id_col, expr)
    return duplicates.classify_repeated_ids(raw, id_col)


def classify_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated downtime and hold ids, each a true duplicate or an id collision."""
    parts = [
        _classified(spark, data_dir, r).select(F.lit(r).alias("register"), "*")
        for r in ("downtime_register", "hold_register")
    ]
    return reduce(DataFrame.unionByName, parts)


_OTHER_COLS = {
    "downtime_register": [c for c in q.DOWNTIME_COLS if c != "downtime_id"],
    "hold_register": [c for c in q.HOLD_COLS if c != "hold_id"],
    "complain_register": [c for c in q.COMPLAIN_COLS if c != "complain_id"],
}
_TEXT_COLS = {
    "date", "line_number", "shift", "reason", "name", "hold_date", "production_date", "product_name",
    "hold_reason", "hold_close_date", "complained_date", "complain_category", "complain_reason",
}


def _classify_sql(r: str) -> str:
    rest = ", ".join(f"'{c}': {q.key_of(c, c in _TEXT_COLS)}" for c in _OTHER_COLS[r])
    e = _ID_SQL[r]
    return (
        f"SELECT '{r}' AS register, min({e}) AS id, count(*) AS n_rows, count(DISTINCT {{{rest}}}) AS n_variants, "
        f"CASE WHEN count(DISTINCT {{{rest}}}) = 1 THEN 'true_duplicate' ELSE 'id_collision' END AS kind "
        f"FROM {r} WHERE {e} IS NOT NULL GROUP BY {q.fold(e)} HAVING count(*) > 1"
    )


CLASSIFY_REPEATED_IDS_SQL = " UNION ALL ".join(_classify_sql(r) for r in ("downtime_register", "hold_register"))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register: rows, distinct ids, repeated ids, true duplicates, collisions and surplus rows."""
    parts = []
    for r, (_, expr) in _ids().items():
        raw = read_register(spark, data_dir, r)
        totals = raw.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(fold(expr)).alias("n_ids")
        )
        kinds = _classified(spark, data_dir, r).agg(
            F.count(F.lit(1)).alias("n_repeated_ids"),
            F.count_if(F.col("kind") == "true_duplicate").alias("n_true_duplicate"),
            F.count_if(F.col("kind") == "id_collision").alias("n_id_collision"),
            F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0)).alias("surplus_rows"),
        )
        both = totals.unionByName(kinds, allowMissingColumns=True)
        cols = ["n_rows", "n_ids", "n_repeated_ids", "n_true_duplicate", "n_id_collision", "surplus_rows"]
        parts.append(
            both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols]).select(
                F.lit(r).alias("register"), *cols
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _report_sql(r: str) -> str:
    e = _ID_SQL[r]
    return f"""
SELECT '{r}' AS register,
  (SELECT count(*) FROM {r}) AS n_rows,
  (SELECT count(DISTINCT {q.fold(e)}) FROM {r}) AS n_ids,
  count(*) AS n_repeated_ids,
  count(*) FILTER (WHERE kind = 'true_duplicate') AS n_true_duplicate,
  count(*) FILTER (WHERE kind = 'id_collision') AS n_id_collision,
  coalesce(sum(n_rows - 1), 0)::BIGINT AS surplus_rows
FROM ({_classify_sql(r)})"""


REPEATED_ID_REPORT_SQL = " UNION ALL ".join(_report_sql(r) for r in _ID_SQL)
