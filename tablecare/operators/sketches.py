"""Bounded-memory estimates built on Spark's mergeable sketches.

Every estimate is a partial aggregate: each task folds its rows into a sketch of
fixed size and only sketches are shuffled, so a hot key or a huge table costs no
more memory per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small sets are counted exactly.
HLL_LG_K = 14
# Frequent-items sketch: counters kept per task; the count error is at most a few rows per this many.
FREQUENT_ITEMS_TRACKED = 32768


def _hll_input(df: DataFrame, c: str) -> Column:
    kind = df.schema[c].dataType
    if isinstance(kind, (DoubleType, FloatType)):
        v = F.col(c)
        return F.when(v == 0, F.lit(0.0)).otherwise(v).cast("string")
    if isinstance(kind, StringType):
        # The sketch skips empty strings, so every text gets one letter in front.
        return F.concat(F.lit("="), F.col(c))
    return F.col(c).cast("bigint")


def approx_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, approx_distinct) for each column, from one aggregation of HLL sketches.

    NULLs are not counted; text is compared by code point.
    """
    cols = list(cols or df.columns)
    wide = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_hll_input(df, c), HLL_LG_K)).alias(f"_d{i}") for i, c in enumerate(cols)]
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("approx_distinct")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*pairs)).alias("_t")).select("_t.*")


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group: n (non-null values) and the quantiles of `value`, each an actual value of the group.

    The rank error of every quantile is at most n / accuracy.
    """
    est = F.percentile_approx(value, list(qs), accuracy)
    return df.groupBy(*by).agg(F.count(value).alias("n"), est.alias("_q"))


def frequent_values(df: DataFrame, col: str, min_share: float, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Values holding at least `min_share` of all rows, NULL being one value: (value, est_rows).

    One pass with a frequent-items sketch per task. The estimate never undercounts
    and overcounts by at most about 3.5 / tracked of the rows, so every value at the
    threshold is found and values far below it are not.
    """
    k = int(1.0 / min_share) * 2
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("_top"),
    )
    items = agg.select("_rows", F.explode("_top").alias("_t")).select(
        "_rows", F.col("_t.item").alias("value"), F.col("_t.count").cast("bigint").alias("est_rows")
    )
    return items.filter(F.col("est_rows") >= F.col("_rows") * F.lit(min_share)).filter(F.col("est_rows") > 0).drop("_rows")
