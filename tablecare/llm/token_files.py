"""Token files: all documents' ids as one long array, with Elias-Fano coded boundaries.

The array is cut into segments, each a row of a Parquet folder that any Spark reader can
open: `ids` holds a stretch of whole documents as little-endian integers, `ends` where
each document ends in it and `doc_ids` whose they are. Both are non-decreasing, so both
are Elias-Fano coded, and any document's ids are found with two selects. Partitions hold
ascending ranges of doc_id; a second small folder tells how many ids lie before each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.llm.arrays import bound_batches, row_blocks, utf8
from tablecare.llm.elias_fano import EliasFano, encode
from tablecare.llm.tokens import word_encoder

SEGMENT_IDS = 1 << 20
END_ID = 1
_SEGMENT = "part int, first_id bigint, nulls int, doc_ids binary, start bigint, n_ids bigint, ends binary, width int, ids binary"
_DOCUMENT = "doc_id bigint, part int, start_in_part bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every whole text and write the token files to a new folder.

    `vocabulary` is a tokenizer file that every executor can open. Documents follow one
    another by doc_id, those without one first; a NULL or empty text gives `end_id`
    alone. Rows that share a doc_id are kept as documents of their own, in the order of
    their texts. A segment ends with the first document that takes it to `segment_ids`
    ids, so a very long document has a segment to itself. An empty table gives empty files.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        owners: list[int | None] = []
        found: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            known = [x for x in owners if x is not None]
            first = known[0] if known else 0
            ids = np.concatenate(found)
            row = {
                "part": part, "first_id": first, "nulls": len(owners) - len(known),
                "doc_ids": encode(np.array(known, np.int64) - first), "start": before, "n_ids": len(ids),
                "ends": encode(np.cumsum([len(x) for x in found])), "width": ids.itemsize, "ids": ids.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_arrow(_SEGMENT))

        for batch in row_blocks(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            raw = data.tobytes()
            for k, owner in enumerate(batch.column("doc_id").to_pylist()):
                found.append(encoder(raw[offsets[k] : offsets[k + 1]], end_id))
                owners.append(owner)
                held += len(found[-1])
                if held >= segment_ids:
                    yield segment()
                    before, held, owners, found = before + held, 0, [], []
        if owners:
            yield segment()

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENT).write.option("compression", "zstd").parquet(f"{path}/segments")
    spark = docs.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: doc_id, start in the long array, and its ids.

    `ids` are little-endian unsigned 32-bit integers, the end id last.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                s = batch.slice(row, 1).to_pylist()[0]
                ids = np.frombuffer(s["ids"], f"<u{s['width']}").astype("<u4")
                ends = EliasFano(s["ends"]).all()
                owners = [None] * s["nulls"] + (EliasFano(s["doc_ids"]).all() + s["first_id"]).tolist()
                starts = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array(owners, pa.int64()), pa.array(np.full(len(ends), s["part"], np.int32)), pa.array(s["start"] + starts),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start_in_part", "ids"])

    return _placed(spark, path, spark.read.parquet(f"{path}/segments").mapInArrow(documents, _DOCUMENT))


def fetch_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """The given documents of token files, as `read_token_files` returns them, without decoding the others.

    Each segment is searched for the documents with selects in its coded doc_ids, and two
    more selects in its boundaries tell where their ids lie. Documents that share a doc_id
    all come; one that is not there gives no row.
    """
    wanted = sorted({int(x) for x in doc_ids})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                owners, ends = EliasFano(s["doc_ids"]), EliasFano(s["ends"])
                rows = []
                for owner in wanted[bisect_left(wanted, s["first_id"]) : bisect_right(wanted, s["first_id"] + owners.top)]:
                    at = bisect_left(range(owners.size), owner - s["first_id"], key=owners.select)
                    while at < owners.size and owners.select(at) == owner - s["first_id"]:
                        place = s["nulls"] + at
                        start, end = ends.select(place - 1) if place else 0, ends.select(place)
                        ids = np.frombuffer(s["ids"], f"<u{s['width']}", end - start, start * s["width"]).astype("<u4")
                        rows.append({"doc_id": owner, "part": s["part"], "start_in_part": s["start"] + start, "ids": ids.tobytes()})
                        at += 1
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_arrow(_DOCUMENT))

    last = max(wanted, default=None)
    segments = spark.read.parquet(f"{path}/segments").filter(F.col("first_id") <= F.lit(last))
    return _placed(spark, path, segments.mapInArrow(documents, _DOCUMENT))


def _placed(spark: SparkSession, path: str, found: DataFrame) -> DataFrame:
    """Count the documents' starts from the beginning of the long array."""
    return found.join(spark.read.parquet(f"{path}/parts"), "part").select(
        "doc_id", (F.col("ids_before") + F.col("start_in_part")).alias("start"), "ids"
    )


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])
