"""Removal of long repeated strings with a logarithmic family of suffix arrays.

Documents arrive in batches. Each batch gets a suffix array of its own: the starts of
sampled suffixes, sorted by a hash of their first bytes, so that suffixes with a common
beginning are neighbours. Arrays are kept on levels of doubling size. Where a new array
meets one of its own size, the two are merged in one scan that compares neighbours, and
the result moves a level up. Every suffix is so rewritten only a logarithmic number of
times, and any two suffixes with a long match meet in some merge.

Suffixes are sampled so that a repeated string of the wanted length always holds one at
the same place in all of its copies. A merge passes on one suffix of each beginning and
reports the others: as repeated where their surroundings agree as well, or else for a
comparison of the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecare.llm.arrays import row_blocks, run_starts, utf8
from tablecare.llm.passages import covered_bytes, repeated_passages
from tablecare.llm.windows import FORK, KEY, OPEN, SPAN, WITNESS, Units, covered, keyed, match_seeds, repeated_windows, seeds
from tablecare.sources.tables import new_run_path, stage_table

SEED_BYTES = 96
BATCHES = 2
MOST_CONTEXTS = 1 << 12


class SuffixIndex:
    """Suffix arrays of all batches added so far, on levels of doubling size under `path`."""

    def __init__(self, spark: SparkSession, path: str, scheme: Units):
        self._spark, self._path, self._scheme = spark, path, scheme
        self._levels: dict[int, DataFrame] = {}
        self._written: list[str] = []

    def _write(self, array: DataFrame) -> DataFrame:
        self._written.append(f"{self._path}/array={len(self._written)}")
        return stage_table(array, self._written[-1])

    def _merge(self, one: DataFrame, other: DataFrame) -> DataFrame:
        """Scan two arrays together; what earlier merges have settled stays where it was written."""
        return self._write(match_seeds(one.union(other).filter(F.col("kind").isin(OPEN, WITNESS))))

    def add(self, texts: DataFrame) -> None:
        """Index a batch of texts, and merge levels of equal size."""
        array, level = self._write(seeds(texts, self._scheme)), 0
        while level in self._levels:
            array = self._merge(self._levels.pop(level), array)
            level += 1
        self._levels[level] = array

    def matches(self) -> DataFrame:
        """What the merges have found, once the arrays that are left have met as well."""
        while len(self._levels) > 1 or len(self._written) == 1:
            low, *rest = sorted(self._levels)
            one = self._levels.pop(low)
            other = self._levels.pop(rest[0]) if rest else one.limit(0)
            self._levels[rest[0] + 1 if rest else low + 1] = self._merge(one, other)
        return self._spark.read.parquet(*self._written).filter(F.col("kind").isin(SPAN, FORK))


def whole_characters(content: pa.Array) -> pa.Array:
    """Text from UTF-8 bytes, without what is left of characters that a cut has parted."""
    try:
        return content.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "ignore") for x in content.to_pylist()], pa.string())


def remove_repeated_strings(
    docs: DataFrame, width: int = 400, carry: Sequence[str] = (), batches: int = BATCHES, seed: int = SEED_BYTES,
    most: int = MOST_CONTEXTS, as_text: bool = False, passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a string of `width` bytes that also starts anywhere else.

    Texts are compared as UTF-8 bytes, and strings never cross documents. A string may
    start elsewhere in the same text, starts may overlap, and all copies are removed, not
    all but one; strings are judged on the input, not on what is left. Returns for every
    row doc_id, content (the bytes that are left), n_bytes, n_removed and n_spans (the
    longest runs of removed bytes), then the input's columns named in `carry`. A cut may
    part a character whose bytes differ between copies; with `as_text`, content is a
    string without what is left of such characters.

    With `passage_words`, every run of that many words that also starts anywhere else goes
    as well, with the white space after its words, so that passages of fewer than `width`
    bytes are found too. Both are judged on the input.

    A NULL text counts as empty, and texts of fewer than `width` bytes lose nothing. A
    repeated row is a copy like any other, so all of a repeated text of at least `width`
    bytes goes. Rows without doc_id are treated like others. An empty table gives an empty
    result. `batches` is the number of parts in which the table is indexed, and `most`
    bounds how many contexts of one suffix a task compares at once; neither changes the
    result.
    """
    scheme = Units(width, min(seed, (width + 1) // 2), words=False)
    texts = keyed(docs, carry)
    index = SuffixIndex(docs.sparkSession, new_run_path(docs.sparkSession, "suffixes"), scheme)
    for part in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part))
    lists = repeated_windows(texts, index.matches(), scheme, most)
    if passage_words:
        passages, runs_of_words = repeated_passages(texts, passage_words)
        lists = lists.join(passages.withColumnRenamed("spans", "word_spans"), KEY, "full")

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(rows, "text"):
            data, first = utf8(batch.column("text"))
            gone = covered(batch, first, width)
            if passage_words:
                gone |= covered_bytes(batch, runs_of_words)
            left = np.concatenate([[0], np.cumsum(~gone)])[first]
            runs = run_starts(gone, np.repeat(np.arange(len(batch)), np.diff(first)))
            spans = np.bincount(np.searchsorted(first, runs[gone[runs]], side="right") - 1, minlength=len(batch))
            kept = data[~gone].tobytes()
            content = pa.array([kept[a:z] for a, z in zip(left[:-1], left[1:])], pa.binary())
            columns = [
                batch.column("doc_id"), whole_characters(content) if as_text else content,
                pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(left)), pa.array(spans), *map(batch.column, others),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *others])

    joined = texts.join(lists, KEY, "left").select(*texts.columns, *[name for name in lists.columns if name not in KEY])
    schema = StructType.fromDDL(f"doc_id bigint, content {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint")
    names, others = schema.fieldNames(), [f"carried_{k}" for k in range(len(carry))]
    result = joined.mapInArrow(remove, StructType([*schema, *(texts.schema[name] for name in others)]))
    return result.toDF(*names, *carry)
