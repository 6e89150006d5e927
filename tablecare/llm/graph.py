"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.sources.tables import new_run_path, stage_table


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Hang each edge's larger end on the least neighbour of its smaller end."""
    return edges.join(least, "low").select(F.col("high"), F.col("least").alias("low")).filter("high > low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of a graph with the least node that it is connected to.

    `edges` has two bigint columns, `high` and `low`; edges with a NULL end or equal ends
    connect nothing. Returns (node, component) for every node that is not itself the
    least of its component. Each round links all larger neighbours of a node to its least
    neighbour, then all smaller ones, until only stars are left; the rounds needed grow
    with the logarithm of the graph. A node with very many neighbours is only ever
    aggregated or joined, so no task holds its neighbours together.
    """
    spark = edges.sparkSession
    ends = edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    current = stage_table(ends.filter("high > low").distinct(), new_run_path(spark, "components"))
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = current.union(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.groupBy(F.col("high").alias("low")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
        large = _star(current, around).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        )
        current = stage_table(small.select("e.*").filter("high > low").distinct(), new_run_path(spark, "components"))
