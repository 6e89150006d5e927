"""The corpus operations over a folder of tables, each `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.centroids import cluster_vectors
from tablecare.llm.chat import format_chats, read_chats
from tablecare.llm.contamination import find_benchmark_items
from tablecare.llm.near_duplicates import near_duplicates
from tablecare.llm.packing import pack_documents
from tablecare.llm.passages import remove_repeated_passages
from tablecare.llm.quality import held_out, train
from tablecare.llm.sharding import balanced_shards
from tablecare.llm.suffix_index import remove_repeated_strings
from tablecare.llm.token_files import read_token_files, write_token_files
from tablecare.llm.variants import group_variants
from tablecare.llm.vector_search import top_k
from tablecare.sources.tables import new_run_path

VOCABULARY = "word_bpe_49k.json"
SHARDS = 40
QUALITY_THRESHOLD = 0.3
FINITE = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token files and list where each document lies in them, as read back."""
    path = new_run_path(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and describe each piece."""
    return pack_documents(_table(spark, data_dir, "documents"), _vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the documents into contiguous shards of near equal bytes."""
    return balanced_shards(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 80 % of their word pairs."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 35 words that occurs more than once from the documents."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), width=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once from the documents."""
    return remove_repeated_strings(_table(spark, data_dir, "documents"), width=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, in steps of 1/64."""
    vectors = _table(spark, data_dir, "embeddings").filter(FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("weights")
    )
    return top_k(vectors, "vec_id % 20 = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents' quality with a model learned from those labelled good."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold a benchmark item, also a slightly edited one."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the embeddings of 64 components, in steps of 1/256, into 40 clusters."""
    vectors = _table(spark, data_dir, "embeddings").filter(FINITE).filter("size(embedding) = 64").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights")
    )
    return cluster_vectors(vectors)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of the documents' words under their most frequent form."""
    return group_variants(_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Write conversations as training text, read them back, and describe what each one holds."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read_chats(format_chats(conversations)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.col("n_chars").cast("bigint").alias("formatted_chars"),
    )
