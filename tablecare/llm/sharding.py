"""Contiguous shards of equal size, from global prefix sums.

Documents are put in doc_id order by a range partitioning. Each partition's total size
gives the size of all rows before it, so a row's position on the global byte scale is
known without gathering rows anywhere, and equal cuts of that scale are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.sources.tables import new_run_path, stage_table

ROW_OVERHEAD = 16


def balanced_shards(docs: DataFrame, shards: int, overhead: int = ROW_OVERHEAD) -> DataFrame:
    """Assign every row to one of `shards` shards of near equal bytes, in doc_id order.

    A row's size is the UTF-8 length of its text (NULL: none) plus `overhead`, and the
    row belongs to the shard in which its middle byte falls, so shards differ by no more
    than their largest rows. Returns doc_id, size, text_crc32 (of the UTF-8 bytes; a NULL
    text counts as empty), shard (from 0) and slot (place in the shard, from 0). Rows
    without doc_id come first; rows that share one are ordered by checksum and size.
    Every row of the input gives one row; an empty table gives none.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    order = ["doc_id", "text_crc32", "size"]
    sized = docs.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    ranged = stage_table(
        sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
        new_run_path(docs.sparkSession, "shards"),
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy("part")
        .agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("part_size").over(Window.partitionBy()).alias("total"),
        )
    )
    within = Window.partitionBy("part").orderBy(*order)
    upto = F.col("size_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        ranged.join(totals, "part")
        .withColumn("middle", upto * 2 - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(within) - 1)
        .withColumn("shard", F.expr(f"cast(middle * cast({shards} as decimal(20)) div (2 * total) as int)"))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )
