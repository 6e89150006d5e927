"""Whole-row duplicates and repeated identifiers.

Rows are equal when every column is equal, NULL equal to NULL and text compared
ignoring case and accents but not spaces. A repeated identifier is not a duplicate
row: ids are reported and classified, never removed.

Equal rows are brought together by a hash of their comparison keys and then grouped on
the keys themselves, so every row is shuffled once, however many copies a table has, and
a task holds one partition at a time. The hash leaves out measured numbers, so rows that
differ in nothing else travel side by side and take few bytes. A group of copies may hold a
large share of all rows: such crowds are counted where they are read, before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegerType, LongType, StringType

from tablecare.functions.text import fold, key_of

# Identical rows are written out again in chunks of at most this many.
EXPANDED_ROWS = 10_000
# Copies of one row that are too many for one task to receive, and the share of rows looked at to notice them.
CROWD = 100_000
NOTICED = 0.01
# Rows that a task receives on average when equal rows are gathered: the first figure, or up to the second before tasks have to hold the rows they send.
ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_500_000


def _key(kind, c: Column) -> Column:
    if isinstance(kind, (DoubleType, FloatType)):
        # one value for 0.0 and -0.0 and for every NaN, as grouping treats them
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return key_of(kind, c)


def row_keys(df: DataFrame, cols: Sequence[str] | None = None, prefix: str = "_k") -> list[Column]:
    """Comparison keys of the listed columns (default: all), aliased `<prefix><i>`."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [_key(types[c], F.col(f"`{c}`")).alias(f"{prefix}{i}") for i, c in enumerate(cols or df.columns)]


def with_key_hash(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add `_h`, a 64-bit hash of the comparison keys."""
    return df.withColumn("_h", F.xxhash64(*row_keys(df, cols)))


def gathered(df: DataFrame, cols: Sequence[str], work: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """What `work` makes of all rows, given to it with equal rows in one partition and their key hash in `_h`.

    `work` has to group by `_h` first, which then needs no further shuffle. The hash covers
    the columns that are not floating-point numbers, if there are any. Rows of crowds,
    noticed in a sample, come in a second call with True, still where they were read: grouping
    them reduces them before they are shuffled. The sample only decides on the way a row takes
    and on the number of partitions, which grows with the rows: well compressed rows would
    otherwise be put together by their bytes until a task has too many.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    named = [c for c in cols if not isinstance(types[c], (DoubleType, FloatType))]
    hashed = df.withColumn("_h", F.hash(*row_keys(df, named or cols)))
    seen = hashed.select("_h").sample(NOTICED, 1).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    crowd = F.when(F.col("_n") >= CROWD * NOTICED, F.col("_h"))
    n_seen, crowds = seen.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.collect_list(crowd)).first()
    size = partitions_for(df.sparkSession, n_seen / NOTICED)
    if not crowds:
        return work(hashed.repartition(*size, "_h"), False)
    crowded = F.col("_h").isin(crowds)
    return work(hashed.filter(~crowded).repartition(*size, "_h"), False).unionByName(work(hashed.filter(crowded), True))


def partitions_for(spark: SparkSession, n_rows: float) -> list[int]:
    """The number of partitions to shuffle so many rows into, as an argument of `repartition`; none where few rows need no number.

    Up to `spark.shuffle.sort.bypassMergeThreshold` partitions, rows are written as they are
    read. Beyond, a task holds all the rows that it reads, and one split of a well compressed
    file can have tens of millions. So tasks receive more rows before there are more partitions.
    """
    direct = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(math.ceil(n_rows / ROWS_PER_TASK), max(direct, math.ceil(n_rows / MOST_ROWS_PER_TASK)))
    return [max(tasks, spark.sparkContext.defaultParallelism)] if tasks > 1 else []


def split_by_key_hash(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (certainly unique, possibly repeated) by a 64-bit hash of their keys.

    Rows whose key hash occurs once cannot equal any other row. Only the hashes are
    counted (eight bytes per row after partial aggregation); the set of repeated
    hashes is small when copies are rare, and adaptive execution then broadcasts it,
    so the unique rows are never shuffled. Hash collisions only move a few unique
    rows to the second part, where they are grouped exactly.

    The rows are read three times. Where they are costly to make, write them once with
    their hash (`with_key_hash`), which is then used as it stands.
    """
    hashed = df if "_h" in df.columns else with_key_hash(df, cols)
    shared = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    unique = hashed.join(shared, "_h", "left_anti").drop("_h")
    repeated = hashed.join(shared, "_h", "left_semi").drop("_h")
    return unique, repeated


def first_row(cols: Sequence[str]) -> Column:
    """The group's first row in order of all columns by code point, NULLs first."""
    return F.min(F.struct(*[F.col(f"`{c}`") for c in cols]))


def grouping_keys(df: DataFrame, cols: Sequence[str] | None = None) -> list[Column]:
    """Comparison keys ordered for grouping: fixed-width columns first, text last.

    The sort behind a string-valued aggregate compares a fixed-width prefix of the
    first key; a numeric first key settles most comparisons without reading text.
    The order of grouping keys does not change which rows form a group.
    """
    cols = list(cols or df.columns)
    keys = row_keys(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    rank = {DoubleType: 0, LongType: 1, IntegerType: 2, DateType: 3}
    order = sorted(range(len(cols)), key=lambda i: rank.get(type(types[cols[i]]), 9))
    return [keys[i] for i in order]


def equal_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per group of equal rows: `first` (the group's first row as a struct) and `n_copies`.

    Groups are sorted for their first rows. Identical rows of crowds are counted by hash before that.
    """
    cols = list(cols or df.columns)

    def reduced(rows: DataFrame, crowded: bool) -> DataFrame:
        one = F.lit(1).cast("bigint").alias("_n")
        counted = rows.groupBy("_h", *[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n")) if crowded else rows.select("*", one)
        return counted.groupBy("_h", *grouping_keys(counted, cols)).agg(first_row(cols).alias("first"), F.sum("_n").alias("n_copies"))

    return gathered(df.select(*[F.col(f"`{c}`") for c in cols]), cols, reduced).select("first", "n_copies")


def drop_duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of equal rows: the first in order of all columns."""
    cols = list(cols or df.columns)
    return equal_rows(df, cols).select(*[F.col("first").getField(c).alias(c) for c in cols])


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per group of equal rows with more than one copy: `first` and `n_copies`, as in `equal_rows`."""
    return equal_rows(df, cols).filter(F.col("n_copies") > 1)


def row_text(first: Column, df: DataFrame, cols: Sequence[str] | None = None, sep: str = "|") -> Column:
    """A row's columns as text joined by `sep`, NULL written as \\N and dates as yyyy-MM-dd."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols or df.columns:
        v = first.getField(c)
        if isinstance(types[c], DateType):
            text = F.date_format(v, "yyyy-MM-dd")
        elif isinstance(types[c], StringType):
            text = v
        else:
            text = v.cast("string")
        parts.append(F.coalesce(text, F.lit("\\N")))
    return F.concat_ws(sep, *parts)


def number_duplicates(
    df: DataFrame, cols: Sequence[str] | None = None, name: str = "row_num", order: Sequence[str] | None = None
) -> DataFrame:
    """Add `name` = 1..n within each group of rows equal on `cols`, in order of `order`.

    `cols` defaults to all columns and `order` to `cols`; rows are numbered by their
    `order` values by code point, NULLs first, then by all columns. Identical rows of crowds
    are counted, a window over the different rows of each group gives every count its offset,
    and each count is then written out again as rows, in chunks of EXPANDED_ROWS that are
    spread over the cluster. So a group of millions of identical rows never lands in one task.
    """
    cols = list(cols or df.columns)
    order = list(order or cols)
    order += [c for c in df.columns if c not in order]
    types = {f.name: f.dataType for f in df.schema.fields}

    def numbered(rows: DataFrame, crowded: bool) -> DataFrame:
        columns = [F.col(f"`{c}`") for c in df.columns]
        group = Window.partitionBy("_h", *[_key(types[c], F.col(f"`{c}`")) for c in cols]).orderBy(*[F.col(f"`{c}`") for c in order])
        if not crowded:
            return rows.select(*columns, F.row_number().over(group).alias(name))
        counts = rows.groupBy("_h", *columns).agg(F.count(F.lit(1)).alias("_c"))
        offset = F.coalesce(F.sum("_c").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        written = write_out(counts.withColumn("_off", offset), "_c", "_n")
        return written.select(*columns, (F.col("_off") + F.col("_n")).cast("int").alias(name))

    return gathered(df, cols, numbered)


def write_out(df: DataFrame, count: str, name: str) -> DataFrame:
    """Each row as often as its column `count` says, numbered from 1 in `name`.

    The copies are made in chunks of EXPANDED_ROWS that are spread over the cluster.
    """
    step = F.lit(EXPANDED_ROWS).cast("bigint")
    chunks = df.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count), step)))
    last = F.least(F.col(count), F.col("_from") + EXPANDED_ROWS - 1)
    return chunks.hint("rebalance").withColumn(name, F.explode(F.sequence("_from", last))).drop("_from")


def find_duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Surplus copies of whole rows: n - 1 rows per group of n equal rows."""
    return number_duplicates(df, cols).filter(F.col("row_num") > 1)


def find_duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Surplus rows per identifier: n - 1 rows for each group of n rows sharing `cols`.

    Within a group the first row in order of all columns is kept out; the others,
    with their row_num, are returned. Nothing is removed from the table.
    """
    return number_duplicates(df, cols, order=list(cols) + [c for c in df.columns if c not in cols]).filter(
        F.col("row_num") > 1
    )


def repeated_ids(df: DataFrame, id_expr: Column) -> DataFrame:
    """Ids on more than one row, compared ignoring case and accents; NULL is one group.

    Columns: id (the smallest spelling by code point) and n_rows.
    """
    ids = df.select(id_expr.alias("id"))
    return (
        ids.groupBy(fold("id").alias("_key"))
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select("id", "n_rows")
    )


def classify_repeated_ids(df: DataFrame, id_col: str, id_expr: Column | None = None) -> DataFrame:
    """Per non-null id on two or more rows: n_rows, n_variants and kind.

    n_variants counts distinct rows over the other columns (text ignoring case and
    accents, NULL equal to NULL); kind is 'true_duplicate' for one variant, else
    'id_collision'.
    """
    id_expr = F.col(id_col) if id_expr is None else id_expr
    others = [c for c in df.columns if c != id_col]
    rows = df.select(id_expr.alias("_id"), F.struct(*row_keys(df, others)).alias("_rest")).filter(
        F.col("_id").isNotNull()
    )
    return (
        rows.groupBy(fold("_id").alias("_key"))
        .agg(
            F.min("_id").alias("id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_rest").alias("n_variants"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            "id",
            "n_rows",
            "n_variants",
            F.when(F.col("n_variants") == 1, F.lit("true_duplicate")).otherwise(F.lit("id_collision")).alias("kind"),
        )
    )


def count_groups(df: DataFrame, *keys: Column) -> DataFrame:
    """The sizes `n_copies` of the groups of rows with equal keys, NULL equal to NULL."""
    named = df.select(*[key.alias(f"k{i}") for i, key in enumerate(keys)])
    counted = lambda rows, crowded: rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return gathered(named, named.columns, counted).select("n_copies")


def count_surplus(df: DataFrame, *keys: Column, name: str = "n_surplus") -> DataFrame:
    """One row: how many rows there are beyond the first of each group of equal keys, NULL equal to NULL."""
    return count_groups(df, *keys).agg(F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).alias(name))


def find_surplus_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per surplus copy (n - 1 per group of n equal rows)."""
    groups = count_groups(df, *row_keys(df, cols)).filter(F.col("n_copies") > 1)
    return groups.select(F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("n_copies"))).alias("copy"))
