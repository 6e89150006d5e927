"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which `run` writes as
Parquet and reads again for the next. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.contamination import without_benchmark_items
from tablecare.llm.near_duplicates import near_duplicates
from tablecare.llm.packing import pack_documents
from tablecare.llm.quality import train
from tablecare.llm.queries import QUALITY_THRESHOLD, VOCABULARY
from tablecare.llm.suffix_index import remove_repeated_strings
from tablecare.sources.tables import new_run_path, stage_table

PASSAGE_WORDS = 35


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    while name in docs.columns:
        name += "_"
    return name


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """A working copy of the documents with a number for each row, as doc_id may be repeated or missing."""
    spark = docs.sparkSession
    return stage_table(docs.withColumn(key, F.monotonically_increasing_id()), new_run_path(spark, "row-keys"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares at least 80 % of its five-word shingles: the one of the least doc_id.

    Rows that share a doc_id or have none are documents of their own. A second copy left in
    here would make the removal of repeated strings take the text out of both.
    """
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, key)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(least.alias("least")).select(f"least.{key}")
    return rows.join(kept, key, "left_semi").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove every string of 400 bytes and every passage of 35 words that occurs more than once; documents left blank go.

    Most passages of 50 or 60 words have fewer than 400 bytes, so strings alone would leave them in.

    n_chars is counted again, and all other columns stay as they are.
    """
    others = {f"kept_{k}": name for k, name in enumerate(docs.columns) if name not in ("doc_id", "text", "n_chars")}
    left = remove_repeated_strings(
        docs.select("doc_id", "text", *[F.col(f"`{name}`").alias(k) for k, name in others.items()]),
        carry=tuple(others), as_text=True, passage_words=PASSAGE_WORDS,
    )
    cut = left.filter("n_removed = 0 or content rlike '[^ \\\\s]'")
    own = {"doc_id": F.col("doc_id"), "text": F.col("content"), "n_chars": F.length("content").cast("bigint")}
    return cut.select(*[(own | {name: F.col(k) for k, name in others.items()})[name].alias(name) for name in docs.columns])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences of equal lengths."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage_table(stage(spark, docs, data_dir), f"{root}/stage={k}")
    return docs
