"""SQL fragments (DuckDB dialect) for the comparison SQL kept beside the queries.

They restate the library's rules in SQL: the comparison key, date reading and the
label rules, built from the same alias tables as the Spark expressions.
"""

from __future__ import annotations

from tablecare.functions.labels import (
    COMPLAINT_CATEGORY_ALIASES,
    COMPLAINT_LINE_ALIASES,
    DOWNTIME_LINE_ALIASES,
    PRODUCTION_LINE_ALIASES,
)
from tablecare.functions.text import fold_text


def fold(c: str) -> str:
    return f"lower(strip_accents({c}))"


def strip(c: str) -> str:
    return f"trim({c}, ' ')"


def ymd(c: str) -> str:
    s = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d')::DATE END)"
    )


def dmy(c: str, sep: str = "/") -> str:
    s = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}') "
        f"THEN try_strptime({s}, '%d{sep}%m{sep}%Y')::DATE END)"
    )


def mdy(c: str, sep: str = "-") -> str:
    s = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}') "
        f"THEN try_strptime({s}, '%m{sep}%d{sep}%Y')::DATE END)"
    )


def production_date(c: str = "date") -> str:
    return f"(CASE WHEN {c} LIKE '%/%' THEN {dmy(c)} ELSE {ymd(c)} END)"


def hyphen(c: str = "hold_date") -> str:
    return f"replace({c}, '/', '-')"


def _rule(c: str, aliases: dict, otherwise: str) -> str:
    s = strip(c)
    whens = " ".join(
        f"WHEN '{fold_text(name)}' THEN '{label}'" for label, names in aliases.items() for name in names
    )
    fallback = s if otherwise == "strip" else f"upper({s})"
    return f"(CASE {fold(s)} {whens} ELSE {fallback} END)"


def production_line(c: str = "line_number") -> str:
    return _rule(c, PRODUCTION_LINE_ALIASES, "strip")


def downtime_line(c: str = "line_number") -> str:
    return _rule(c, DOWNTIME_LINE_ALIASES, "strip")


def complaint_line(c: str = "line_number") -> str:
    return _rule(c, COMPLAINT_LINE_ALIASES, "upper")


def complaint_category(c: str = "complain_category") -> str:
    return _rule(c, COMPLAINT_CATEGORY_ALIASES, "upper")


def nid(c: str) -> str:
    return f"upper({strip(c)})"


def any_null(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


PRODUCTION_COLS = ["date", "line_number", "shift", "product_id", "product_name", "production_volume"]
DOWNTIME_COLS = ["date", "downtime_id", "line_number", "shift", "reason", "duration_minutes"]
HOLD_COLS = [
    "hold_id", "hold_category", "name", "hold_date", "production_date", "product_id", "product_name",
    "hold_qty", "hold_reason", "hold_close_date", "hold_duration_days",
]
COMPLAIN_COLS = [
    "complain_id", "complained_date", "production_date", "complain_category", "product_id", "product_name",
    "line_number", "complain_reason",
]


def key_of(c: str, text: bool) -> str:
    return fold(c) if text else c


def clean_production_sql() -> str:
    """The cleaned production log: standardized, then the first row of each group kept."""
    std = (
        f"SELECT {production_date('date')} AS date, {production_line('line_number')} AS line_number, "
        "shift, product_id, product_name, production_volume FROM production_log"
    )
    keys = ", ".join(
        [ "date", fold("line_number"), fold("shift"), "product_id", fold("product_name"), "production_volume"]
    )
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in PRODUCTION_COLS)
    return (
        f"SELECT {', '.join(PRODUCTION_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY {order}) AS rn FROM ({std})) WHERE rn = 1"
    )


def standardized_production_sql() -> str:
    return (
        f"SELECT {production_date('date')} AS date, {production_line('line_number')} AS line_number, "
        "shift, product_id, product_name, production_volume FROM production_log"
    )


def clean_downtime_sql() -> str:
    return (
        f"SELECT {ymd('date')} AS date, downtime_id, {downtime_line('line_number')} AS line_number, shift, reason, "
        "abs(duration_minutes)::INTEGER AS duration_minutes FROM downtime_register"
    )


def suggestions_sql() -> str:
    """Name spelling suggestions of the hold register."""
    last = "string_split(trim(lower({}), ' '), ' ')[-1]"
    return f"""
WITH g AS (
  SELECT {fold('name')} AS k, min(name) AS name, count(*) AS n
  FROM hold_register WHERE name IS NOT NULL GROUP BY 1),
p AS (
  SELECT a.name, a.n, b.name AS sname, b.n AS sn
  FROM g a JOIN g b ON a.k <> b.k
   AND {last.format('a.name')} = {last.format('b.name')}
   AND levenshtein(lower(a.name), lower(b.name)) = 1 AND b.n > a.n),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY sn DESC, sname) AS rn FROM p)
SELECT name, n::BIGINT AS n_rows, sname AS suggestion, sn::BIGINT AS suggestion_rows FROM r WHERE rn = 1"""


def clean_hold_sql() -> str:
    valid = f"(CASE WHEN {ymd(hyphen())} IS NOT NULL THEN 'Valid' ELSE 'Unclear' END)"
    return f"""
WITH s AS ({suggestions_sql()}),
m AS (SELECT {fold('name')} AS k, min(suggestion) AS suggestion FROM s GROUP BY 1),
h AS (
  SELECT {nid('hold_id')} AS hold_id, hold_category, coalesce(m.suggestion, r.name) AS name,
         {hyphen('r.hold_date')} AS hold_date, {ymd('r.production_date')} AS production_date, product_id,
         {strip('product_name')} AS product_name, hold_qty, {strip('hold_reason')} AS hold_reason,
         {ymd('r.hold_close_date')} AS hold_close_date, hold_duration_days,
         {valid.replace('hold_date', 'r.hold_date')} AS v
  FROM hold_register r LEFT JOIN m ON {fold('r.name')} = m.k)
SELECT hold_id, hold_category, name, hold_date, production_date, product_id, product_name, hold_qty, hold_reason,
       hold_close_date, hold_duration_days,
       CASE WHEN v = 'Valid' AND date_diff('day', {ymd('hold_date')}, hold_close_date) <> hold_duration_days
            THEN 'Unclear' ELSE v END AS hold_date_validation
FROM h"""


def clean_complain_sql() -> str:
    return (
        f"SELECT {nid('complain_id')} AS complain_id, {ymd('complained_date')} AS complained_date, "
        f"{ymd('production_date')} AS production_date, {complaint_category()} AS complain_category, product_id, "
        f"{strip('product_name')} AS product_name, {complaint_line()} AS line_number, "
        f"{strip('complain_reason')} AS complain_reason FROM complain_register"
    )
