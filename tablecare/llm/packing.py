"""Packing by power-of-two decomposition: sequences that never cross documents.

A document's ids are cut into pieces whose lengths are the powers of two that add up to
its length, the longest first. Every piece is a sequence of its own, and sequences of one
length are numbered together, so that a trainer can draw batches of equal length. Nothing
is padded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.arrays import bound_batches, row_blocks, utf8
from tablecare.llm.tokens import word_encoder
from tablecare.sources.tables import new_run_path, stage_table

LONGEST = 2048
END_ID = 1
_PIECE = "doc_id bigint, start bigint, length int, doc_tokens bigint, part int, place bigint, ids binary"


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """The piece lengths of a document: as many of the longest as fit, then the bits of the rest."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, end it with `end_id` and cut it into sequences.

    `longest` is a power of two. Returns a row for each piece: doc_id, start (ids of its
    document before it), length, ids (little-endian unsigned 32-bit integers), doc_tokens
    (ids of the document), sequence_id and offset in that sequence, always 0 since a piece
    fills its sequence. Sequence ids run from 0 without gaps, the longest sequences first.
    A NULL or empty text gives one piece holding `end_id`; each of several rows with one
    doc_id, or with none, is packed by itself. An empty table gives no sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        placed: Counter[int] = Counter()
        names = ["doc_id", "start", "length", "doc_tokens", "part", "place", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        for batch in row_blocks(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            raw, rows = data.tobytes(), []
            for k, owner in enumerate(batch.column("doc_id").to_pylist()):
                ids = encoder(raw[offsets[k] : offsets[k + 1]], end_id).astype("<u4")
                start = 0
                for length in binary_lengths(len(ids), longest):
                    rows.append((owner, start, length, len(ids), part, placed[length], ids[start : start + length].tobytes()))
                    placed[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    spark, path = docs.sparkSession, new_run_path(docs.sparkSession, "packed")
    bound_batches(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows.mapInArrow(pieces, _PIECE).write.option("compression", "zstd").parquet(path)
    cut = spark.read.parquet(path)
    before = Window.orderBy(F.desc("length"), "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # Written first, so that Spark knows the size of this small table before it plans the join
    # and sends it to the pieces, rather than moving all ids to it.
    bases = stage_table(
        counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), new_run_path(spark, "packed-counts")
    )
    return cut.join(bases, ["length", "part"]).select(
        "doc_id", "start", F.col("length").cast("bigint").alias("length"), "ids", "doc_tokens",
        (F.col("base") + F.col("place")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"),
    )
