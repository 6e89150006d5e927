"""Audits: each returns the offending rows and changes nothing.

A NULL operand never matches unless the audit is about NULLs. Predicates are plain
comparisons so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.text import col_of, fold, fold_text, key_of, strip


def _any(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def is_null_any(cols: Sequence[str]) -> Column:
    return _any(F.col(c).isNull() for c in cols)


def find_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where any listed column (default: all) is NULL; an empty string is not NULL."""
    return df.filter(is_null_any(cols or df.columns))


def find_zeros(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column equals 0 (negative zero included)."""
    return df.filter(_any(F.col(c) == 0 for c in cols))


def find_negatives(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is below 0."""
    return df.filter(F.col(col) < 0)


def find_null_or_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below 0, for columns where 0 is legal."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def find_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-insensitive LIKE with '%' and '_' wildcards; accents must match."""
    return df.filter(F.col(col).ilike(pattern))


def find_bad_shape(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Non-null rows whose value does not match the LIKE pattern."""
    return df.filter(~F.col(col).ilike(pattern))


def find_spaces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column contains a space (U+0020)."""
    return df.filter(_any(F.col(c).contains(" ") for c in cols))


def find_unparseable_dates(df: DataFrame, col: str, fmt: str = ISO, distinct: bool = False) -> DataFrame:
    """Rows whose value does not read as a date in `fmt`, NULL included."""
    out = df.filter(read_date(col, fmt).isNull())
    return out.select(col).distinct() if distinct else out


def find_bad_length(df: DataFrame, col: str | Column, n: int) -> DataFrame:
    """Rows whose value is not `n` bytes long in UTF-8; NULL is not reported."""
    return df.filter(F.octet_length(col_of(col)) != n)


def lookup_rows(df: DataFrame, col: str, values: Iterable[str] | DataFrame) -> DataFrame:
    """Rows whose value matches a listed value after stripping spaces, ignoring case and accents.

    `values` is a Python list or a one-column DataFrame of ids (for example the output
    of a repeated-id audit); a DataFrame is matched with a semi join.
    """
    key = fold(strip(col))
    if isinstance(values, DataFrame):
        wanted = values.select(fold(strip(values.columns[0])).alias("_lookup_key")).distinct()
        return df.join(wanted, key == F.col("_lookup_key"), "left_semi")
    keys = sorted({fold_text(v.strip(" ")) for v in values if v is not None})
    return df.filter(key.isin(keys))


def find_chronology_violations(df: DataFrame, earlier: Column, later: Column) -> DataFrame:
    """Rows where `later` falls strictly before `earlier`; the same day is legal."""
    return df.filter(later < earlier)


def calculated_duration(start: Column, end: Column) -> Column:
    """Whole days from start to end, NULL when either is NULL."""
    return F.datediff(end, start)


def find_duration_mismatches(
    df: DataFrame, start: Column, end: Column, stored: str, where: Column | None = None
) -> DataFrame:
    """Adds calculated_duration; keeps rows where it is NULL or differs from `stored`.

    A NULL stored duration with a non-null calculation is not reported. `where`
    restricts the check, for example to rows flagged 'Valid'.
    """
    out = df if where is None else df.filter(where)
    out = out.withColumn("calculated_duration", calculated_duration(start, end))
    calc = F.col("calculated_duration")
    return out.filter(calc.isNull() | (calc != F.col(stored)))


def find_unmatched(child: DataFrame, parent: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows with no parent row equal on all `on` columns.

    Text keys compare ignoring case and accents; a NULL key never matches. The parent
    side is reduced to its distinct keys before the anti join, and adaptive execution
    broadcasts it when its measured size is small.
    """
    ctypes = dict((f.name, f.dataType) for f in child.schema.fields)
    ptypes = dict((f.name, f.dataType) for f in parent.schema.fields)
    keys = parent.select(*[key_of(ptypes[c], c).alias(f"_p{i}") for i, c in enumerate(on)]).distinct()
    cond = reduce(
        lambda a, b: a & b,
        [key_of(ctypes[c], child[c]) == F.col(f"_p{i}") for i, c in enumerate(on)],
    )
    return child.join(keys, cond, "left_anti")
