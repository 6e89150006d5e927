"""Removal of long repeated passages with a compacted de Bruijn graph of the corpus's words.

The edges of the graph are all runs of `width` words. A passage that several texts share
is a path of edges that are each walked more than once. Storing every edge would take more
room than the texts, so the graph is built compacted: edges that picked the same seed, a
few words with the least hash, form one stretch of a path. A stretch whose seed always has
the same surroundings does not branch, so all of its edges are walked equally often and
one comparison settles them. Where paths branch, the edges are followed back to their
source coordinates and compared word for word in their texts. Stretches are then joined
to their documents, where neighbouring ones make up the repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import row_blocks, utf8
from tablecare.llm.windows import FORK, KEY, SPAN, Units, covered, keyed, match_seeds, repeated_windows, seeds
from tablecare.sources.tables import new_run_path, stage_table

SEED_WORDS = 8
MOST_CONTEXTS = 1 << 14


def _kept_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    counts = np.concatenate([[0], np.cumsum(keep)])[first]
    size = (end - start)[keep] + 1
    upto = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(upto[-1]) + np.repeat(start[keep] - upto[:-1], size)
    joined = data[np.minimum(place, len(data) - 1)] if len(data) else np.zeros(0, np.uint8)
    joined[upto[1:] - 1] = 32
    raw, low, high = joined.tobytes(), upto[counts[:-1]], upto[counts[1:]]
    return pa.array([raw[a : max(a, z - 1)] for a, z in zip(low, high)], pa.binary()).cast(pa.string())


def repeated_passages(texts: DataFrame, width: int, seed: int = SEED_WORDS, most: int = MOST_CONTEXTS) -> tuple[DataFrame, Units]:
    """The repeated runs of `width` words of each keyed text, as lists `spans` of first and last starts, and their units."""
    scheme = Units(width, min(seed, (width + 1) // 2), words=True)
    matched = match_seeds(seeds(texts, scheme)).filter(F.col("kind").isin(SPAN, FORK))
    settled = stage_table(matched, new_run_path(texts.sparkSession, "passages"))
    return repeated_windows(texts, settled, scheme, most), scheme


def covered_bytes(batch: pa.RecordBatch, scheme: Units) -> np.ndarray:
    """Which bytes of a batch's texts belong to a repeated run of words, from its column `word_spans`, or to white space after one."""
    _, first, start, _, data = scheme.read(batch.column("text"))
    gone = covered(batch, first, scheme.width, "word_spans")
    _, ends = utf8(batch.column("text"))
    after = np.append(start[1:], len(data))
    last = first[1:][np.diff(first) > 0] - 1
    after[last] = ends[1:][np.diff(first) > 0]
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, start[gone], 1)
    np.add.at(change, after[gone], -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, width: int = 35, seed: int = SEED_WORDS, most: int = MOST_CONTEXTS) -> DataFrame:
    """Remove every word covered by a run of `width` words that also starts anywhere else.

    Words are runs of anything but ASCII white space, compared as they stand. A run may
    start elsewhere in the same text, and all copies are removed, not all but one; runs are
    judged on the input, not on what is left. Returns for every row doc_id, text (the kept
    words joined by one space), n_words and n_removed.

    A NULL text, one without words or one shorter than `width` words loses nothing; NULL
    gives an empty text. A repeated row is a copy like any other, so all of a repeated text
    of at least `width` words goes. Rows without doc_id are treated like others. An empty
    table gives an empty result. `most` bounds how many contexts of one branching seed a
    task compares at once.
    """
    texts = keyed(docs)
    lists, scheme = repeated_passages(texts, width, seed, most)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            _, first, start, end, data = scheme.read(batch.column("text"))
            gone = covered(batch, first, width)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            columns = [batch.column("doc_id"), _kept_words(data, start, end, first, ~gone), pa.array(np.diff(first)), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    joined = texts.join(lists, KEY, "left").select(*texts.columns, "spans")
    return joined.mapInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
