"""Reviews: listings, statistics, ordering and tallies that read data and change nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.functions.dates import DAY_FIRST_DASH, ISO, MONTH_FIRST_DASH, read_date
from tablecare.functions.text import col_of, fold
from tablecare.operators.duplicates import write_out
from tablecare.sources.tables import work_dir


def distinct_values(df: DataFrame, col: str, exact: bool = False) -> DataFrame:
    """A column's values with their row counts; NULL is one value.

    Folded (default): case and accent variants collapse into one group shown by its
    smallest spelling, with n_variants exact spellings; only these are sorted, not the rows.
    Exact: one row per spelling.
    """
    if exact:
        return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = distinct_values(df, col, exact=True)
    return spellings.groupBy(fold("value").alias("_key")).agg(
        F.min("value").alias("value"),
        F.count("value").alias("n_variants"),
        F.sum("n_rows").alias("n_rows"),
    ).drop("_key")


def column_mean(df: DataFrame, col: str) -> DataFrame:
    """Global mean ignoring NULLs; one row, NULL for no values."""
    return df.agg(F.avg(col).alias("mean"))


def column_range(df: DataFrame, col: str | Column) -> DataFrame:
    """Global minimum and maximum; one row, NULLs for no values."""
    c = col_of(col)
    return df.agg(F.min(c).alias("min"), F.max(c).alias("max"))


def find_dependency_violations(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Non-null determinant values with more than one distinct non-null dependent value.

    Dependents compare ignoring case and accents but not spaces. Columns: the
    determinant and n_names.
    """
    return (
        df.filter(F.col(determinant).isNotNull())
        .groupBy(determinant)
        .agg(F.count_distinct(fold(dependent)).alias("n_names"))
        .filter(F.col("n_names") > 1)
    )


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving all rows into one task.

    The rows are range-partitioned and sorted; each partition's rows get their local
    index from monotonically_increasing_id, and a partition's offset comes from the
    row counts of the partitions before it (one small row per partition). The sorted
    rows are checkpointed first so both passes see the same partitions.
    """
    work_dir(df.sparkSession)
    mask = (1 << 33) - 1
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", 33)
    counts = sorted_rows.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("_p"))
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
        .drop("_p", "_off", "_mid")
    )


def with_position_of_copies(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order of which many may be identical.

    Identical rows would all be sorted into one task. So they are counted, the different
    rows are ordered and add up the counts before them, and each is then written out again
    as often as it was there.
    """
    work_dir(df.sparkSession)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = counted.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = rows.withColumn("_p", F.shiftright("_mid", 33))
    earlier = lambda window: F.coalesce(F.sum("_copies").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("_p").agg(F.sum("_copies").alias("_copies")).select("_p", earlier(Window.orderBy("_p")).alias("_off"))
    placed = rows.join(F.broadcast(parts), "_p").withColumn("_before", earlier(Window.partitionBy("_p").orderBy("_mid")))
    return write_out(placed, "_copies", "_n").select(*df.columns, (F.col("_off") + F.col("_before") + F.col("_n")).alias(name))


def sort_for_review(df: DataFrame, col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Ascending case-insensitive sort on a text column, NULLs first; text dates sort as text."""
    order = [fold(col).asc_nulls_first(), F.col(col).asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in tiebreak]
    return df.orderBy(*order)


def verify_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Post-conditions that must return no rows: (check_name, n_violations, passed)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_violations")).select(
            F.lit(name).alias("check_name"), "n_violations"
        )
        for name, df in checks.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("n_violations") == 0)


def cleaning_summary(df: DataFrame, rules: Mapping[str, Column], name: str = "rule", value: str = "n_rows") -> DataFrame:
    """Count rows matching each rule in one scan; returns (rule, n_rows), one row per rule.

    Every rule is a boolean column over the same rows; a NULL rule does not count.
    """
    cols = {f"_r{i}": F.count_if(F.coalesce(cond, F.lit(False))) for i, cond in enumerate(rules.values())}
    wide = df.agg(*[c.alias(k) for k, c in cols.items()])
    pairs = [F.struct(F.lit(n).alias(name), F.col(k).alias(value)) for n, k in zip(rules.keys(), cols.keys())]
    return wide.select(F.explode(F.array(*pairs)).alias("_t")).select(f"_t.{name}", f"_t.{value}")


def assess_ambiguous_dates(df: DataFrame, col: str, end: str, stored: str) -> DataFrame:
    """For dates that do not read year first, which day/month reading agrees with the evidence.

    The evidence is `end` (read year first) minus `stored` days. Adds dmy_date,
    mdy_date, evidence_date and verdict ('both', 'dmy', 'mdy' or 'neither', also when
    the evidence is NULL). Only non-null values that do not read year first are kept.
    """
    h = F.trim(F.col(col))
    dmy, mdy = read_date(h, DAY_FIRST_DASH), read_date(h, MONTH_FIRST_DASH)
    evidence = F.date_sub(read_date(end, ISO), F.col(stored))
    dmy_ok = F.coalesce(dmy == evidence, F.lit(False))
    mdy_ok = F.coalesce(mdy == evidence, F.lit(False))
    verdict = (
        F.when(dmy_ok & mdy_ok, "both").when(dmy_ok, "dmy").when(mdy_ok, "mdy").otherwise("neither")
    )
    return (
        df.filter(F.col(col).isNotNull() & read_date(col, ISO).isNull())
        .withColumns({"dmy_date": dmy, "mdy_date": mdy, "evidence_date": evidence})
        .withColumn("verdict", verdict)
    )
