"""Compare a Spark DataFrame with the rows of a DuckDB query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("production_log", "downtime_register", "hold_register", "complain_register", "hold_updates", "hold_entries", "complain_triage")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    if srows != drows:
        only_spark = list((srows - drows).items())[:5]
        only_sql = list((drows - srows).items())[:5]
        raise AssertionError(
            f"{sum(srows.values())} Spark rows vs {sum(drows.values())} SQL rows; "
            f"only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
