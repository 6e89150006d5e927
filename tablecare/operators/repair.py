"""Repairs: transformations that fix only what is certain and never touch the input table.

Each returns a new DataFrame; only `delete_where` changes the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.dates import DAY_FIRST_SLASH, ISO, read_date, to_date_checked
from tablecare.functions.labels import standardize
from tablecare.functions.text import col_of, fold, fold_text, strip
from tablecare.functions.text import normalize_id as normalized


def preview_change(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Original and proposed value side by side, one row per input row."""
    return df.select(F.col(col).alias("original"), expr.alias("preview"))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove helper columns."""
    return df.drop(*cols)


def update_where(df: DataFrame, col: str, value: Column, cond: Column) -> DataFrame:
    """Set `col` to `value` where `cond` is true; false and NULL keep the old value."""
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(col)))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where `cond` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def fix_negative_sign(df: DataFrame, col: str) -> DataFrame:
    """Treat a negative number as a sign typo: absolute value, nothing imputed or deleted."""
    return df.withColumn(col, F.abs(F.col(col)))


def reformat_day_first(
    c: str | Column, marker: str = "/", on_error: str = "raise", fmt: str = DAY_FIRST_SLASH
) -> Column:
    """ISO text for values containing `marker`, read in layout `fmt`; other values unchanged."""
    v = col_of(c)
    parsed = read_date(v, fmt)
    iso = F.date_format(parsed, "yyyy-MM-dd")
    if on_error == "raise":
        bad = F.raise_error(F.concat(F.lit("unreadable day-first date: '"), v, F.lit("'")))
        iso = F.when(parsed.isNull(), bad).otherwise(iso)
    return F.when(v.contains(marker), iso).otherwise(v)


def reformat_dates(
    df: DataFrame, col: str, marker: str = "/", on_error: str = "raise", fmt: str = DAY_FIRST_SLASH
) -> DataFrame:
    """Rewrite `marker` dates (day first by default) as yyyy-MM-dd text, leaving other values alone."""
    return df.withColumn(col, reformat_day_first(col, marker, on_error, fmt))


def unify_date_separator(df: DataFrame, col: str) -> DataFrame:
    """Replace every '/' by '-' without reordering day, month and year."""
    return df.withColumn(col, F.replace(F.col(col), F.lit("/"), F.lit("-")))


def convert_to_date(df: DataFrame, cols: Sequence[str], fmt: str = ISO, on_error: str = "raise") -> DataFrame:
    """Retype text date columns; a non-null value that does not read raises or becomes NULL."""
    return df.withColumns({c: to_date_checked(c, fmt, on_error) for c in cols})


def date_validity(c: str | Column, fmt: str = ISO) -> Column:
    return F.when(read_date(c, fmt).isNotNull(), F.lit("Valid")).otherwise(F.lit("Unclear"))


def flag_date_validity(df: DataFrame, col: str, flag: str, fmt: str = ISO) -> DataFrame:
    """Add `flag`: 'Valid' when the text reads in `fmt`, else 'Unclear' (NULL too). Text is kept."""
    return df.withColumn(flag, date_validity(col, fmt))


def flag_duration_mismatch(
    df: DataFrame, flag: str, start: Column, end: Column, stored: str
) -> DataFrame:
    """Downgrade 'Valid' to 'Unclear' where end minus start differs from the stored duration.

    Never upgrades a flag and never edits the duration; NULLs leave the flag alone.
    """
    differs = F.coalesce(F.datediff(end, start) != F.col(stored), F.lit(False))
    return df.withColumn(
        flag, F.when((F.col(flag) == "Valid") & differs, F.lit("Unclear")).otherwise(F.col(flag))
    )


def standardize_labels(df: DataFrame, col: str, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Map aliases to canonical labels; unmapped values are stripped."""
    return df.withColumn(col, standardize(col, dict(aliases), "strip"))


def standardize_categories(df: DataFrame, col: str, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Map aliases to canonical labels; unmapped values are stripped and upper-cased."""
    return df.withColumn(col, standardize(col, dict(aliases), "upper"))


def normalize_id(df: DataFrame, col: str) -> DataFrame:
    """Strip spaces and upper-case an identifier."""
    return df.withColumn(col, normalized(col))


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces; tabs, no-break spaces and case stay."""
    return df.withColumns({c: strip(c) for c in cols})


def replace_value(df: DataFrame, col: str, old: str, new: str) -> DataFrame:
    """Replace one whole value, ignoring case and accents but not spaces."""
    return df.withColumn(col, F.when(fold(col) == fold_text(old), F.lit(new)).otherwise(F.col(col)))


def replace_values(df: DataFrame, col: str, pairs: DataFrame, old: str = "name", new: str = "suggestion") -> DataFrame:
    """Replace values by a table of (old, new) pairs, matching ignoring case and accents.

    The pairs table is reduced to one replacement per key and joined on the key;
    adaptive execution broadcasts it when its measured size is small.
    """
    mapping = (
        pairs.select(fold(old).alias("_old_key"), F.col(new).alias("_new_value"))
        .groupBy("_old_key")
        .agg(F.min("_new_value").alias("_new_value"))
    )
    joined = df.join(mapping, fold(df[col]) == F.col("_old_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_new_value"), F.col(col))).drop("_old_key", "_new_value")


def changed_values(raw: DataFrame, clean: Callable[..., DataFrame]) -> DataFrame:
    """What a cleaning function changes: column_name, old_value, new_value and n_rows, the rows that held the old value.

    `clean` takes the raw rows and `keep`, names of columns to pass on. The stored values
    travel beside the cleaned ones through one pass, and only those that differ by code
    point become rows, which are counted before they are shuffled. NULL is never a change.
    """
    stored = {f"_stored_{k}": F.col(f"`{name}`").cast("string") for k, name in enumerate(raw.columns)}
    both = clean(raw.withColumns(stored), keep=list(stored))
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(old).alias("old_value"), F.col(name).cast("string").alias("new_value"))
        for old, name in zip(stored, raw.columns)
    ])
    changes = both.select(F.explode(F.filter(pairs, lambda x: x["old_value"] != x["new_value"])).alias("change")).select("change.*")
    return changes.groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("n_rows"))
