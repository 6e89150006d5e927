"""Helpers for one-pass tallies: many counts from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_true(cond: Column) -> Column:
    """Rows where `cond` is true; NULL does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def to_rules(wide: DataFrame, order: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into (rule, n_rows) rows in the given order."""
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in order]
    return wide.select(F.explode(F.array(*pairs)).alias("_t")).select("_t.rule", "_t.n_rows")
