"""Benchmark items found inside documents, also where they were slightly edited.

Edit distance is hard to index, Hamming distance is not. A random walk over a text's words
turns the one into the other: at each step it writes the word it stands on, and a random
bit drawn for that step and word decides whether it moves on. Two texts that differ by few
edits fall back into step soon, so their outputs differ in few places. A random sample of
places is then equal with a high probability, and equal samples are found by looking up.

Each repetition draws new bits and samples, and starts at another part of the item. Every
word of a document is taken as the place where that part may start; since the sample is
read in order, nearly all places drop out after one or two of its words. What is left is
aligned with the whole item, and the exact edit distance decides.

A short item leaves walks no room to start elsewhere. It is cut into one part more than the
edits it may have, so that one part at least is unchanged, and all parts are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import LOWER_CODES, bound_batches, mix, row_blocks, utf8, words
from tablecare.sources.tables import new_run_path, stage_table

STEPS, SAMPLED, REPETITIONS = 14, 5, 12
SHORT = 2 * STEPS
ITEM_BYTES = 16 << 20
_TABLE = 1 << 18
_PAIRS = 1 << 15
#: More places than a text has words.
_PLACES = 1 << 30


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least number of word edits that turn `item` into a part of `text`, and that part's start and end."""
    places = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), places.copy()
    for word in item:
        # Least cost first, then the latest start, in one number.
        above = (cost + 1) * _PLACES - start
        beside = np.append(_PLACES << 30, (cost[:-1] + (text != word)) * _PLACES - start[:-1])
        best = np.minimum(above, beside)
        best = np.minimum.accumulate(best - places * _PLACES) + places * _PLACES
        cost = -(-best // _PLACES)
        start = cost * _PLACES - best
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class ItemIndex:
    """Parts of short benchmark items and samples of walks over long ones, for finding near copies in documents."""

    def __init__(self, ids: list[int], texts: list[str | None], repetitions: int, percent: int = 80, seed: int = 11):
        hashes, _, _, first = words(*utf8(pa.array(texts, pa.string())), LOWER_CODES)
        parts = [(i, hashes[a:z]) for i, a, z in zip(ids, first[:-1], first[1:]) if z > a]
        self.ids, self.items = [i for i, _ in parts], [w for _, w in parts]
        self._size = np.array([len(w) for w in self.items], np.int64)
        self.slack = self._size * (100 - percent) // 100
        self._flat, self._first = hashes, np.cumsum(self._size) - self._size
        self._parts = self._cut(np.flatnonzero(self._size < SHORT))
        draw = np.random.default_rng(seed)
        self._walks = []
        members = np.flatnonzero(self._size >= SHORT)
        for turn in range(repetitions if len(members) else 0):
            later = np.sort(draw.permutation(np.arange(1, STEPS))[: SAMPLED - 1])
            salt = draw.integers(0, 1 << 63, STEPS, dtype=np.uint64)
            offset = (self._size[members] - STEPS) * turn // max(1, repetitions - 1)
            _, keys = self._walk(self._flat, self._first[members] + offset, salt, later, None)
            self._walks.append((salt, later, members, offset, keys, [self._seen(k) for k in keys]))

    def _cut(self, short: np.ndarray) -> list[tuple]:
        """The parts of short items by their length: length, items, offsets in them, hashes in order, and a table of these."""
        pieces = np.minimum(self.slack[short] + 1, self._size[short])
        item, turn = np.repeat(short, pieces), np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size, pieces = self._size[item], np.repeat(pieces, pieces)
        offset = size * turn // pieces
        length = size * (turn + 1) // pieces - offset
        found = []
        for n, runs in self._runs(self._flat, set(length.tolist())):
            rows = np.flatnonzero(length == n)
            keys = runs[self._first[item[rows]] + offset[rows]]
            order = np.argsort(keys, kind="stable")
            found.append((n, item[rows][order], offset[rows][order], keys[order], self._seen(keys)))
        return found

    @staticmethod
    def _runs(units: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
        """For each of the lengths, in order, the hashes of all runs of so many words."""
        keys = mix(units)
        for n in range(1, min(max(lengths, default=0), len(units)) + 1):
            if n > 1:
                keys = mix(keys[:-1] * np.uint64(31) + units[n - 1 :])
            if n in lengths:
                yield n, keys

    @staticmethod
    def _seen(keys: np.ndarray) -> np.ndarray:
        table = np.zeros(_TABLE, bool)
        table[(keys & np.uint64(_TABLE - 1)).astype(np.int64)] = True
        return table

    @staticmethod
    def _walk(units: np.ndarray, begin: np.ndarray, salt: np.ndarray, later: np.ndarray, seen: list[np.ndarray] | None):
        """Walk from every `begin`; drop those whose sample so far is in no item. Returns begins and the samples' hashes."""
        key = mix(units[begin] + salt[0])
        keys, at = [key], begin
        for step in range(1, len(salt)):
            if seen is not None and len(keys) and (step == 1 or step - 1 in later):
                stay = seen[len(keys) - 1][(key & np.uint64(_TABLE - 1)).astype(np.int64)]
                begin, at, key = begin[stay], at[stay], key[stay]
            at = np.minimum(at + (mix(units[at] ^ salt[step]) >> np.uint64(63)).astype(np.int64), len(units) - 1)
            if step in later:
                key = mix(key * np.uint64(31) + units[at])
                keys.append(key)
        return begin, keys if seen is None else [key]

    def _near(self, units: np.ndarray, place: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether as many words of the item lie about their places as the most edits leave there."""
        near = np.zeros(len(place), bool)
        for size in np.unique(self._size[item]).tolist():
            rows = np.flatnonzero(self._size[item] == size)
            slack, step = int(self.slack[item[rows[0]]]), np.arange(size)
            at, own = place[rows, None] + step, self._flat[self._first[item[rows], None] + step]
            same = np.zeros(at.shape, bool)
            for shift in range(-slack, slack + 1):
                same |= units[np.clip(at + shift, 0, len(units) - 1)] == own
            near[rows] = same.sum(axis=1) >= size - slack
        return near

    def _by_parts(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """Places and numbers of short items, a bounded number of pairs at a time."""
        tables = {n: rest for n, *rest in self._parts}
        for n, runs in self._runs(units, set(tables)):
            item, offset, keys, seen = tables[n]
            begin = np.flatnonzero(seen[(runs & np.uint64(_TABLE - 1)).astype(np.int64)])
            low, high = (np.searchsorted(keys, runs[begin], side=side) for side in ("left", "right"))
            ends = np.cumsum(high - low)
            for start in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
                pair = np.arange(start, min(start + _PAIRS, int(ends[-1])))
                owner = np.searchsorted(ends, pair, side="right")
                which = high[owner] - ends[owner] + pair
                place = begin[owner] - offset[which]
                near = self._near(units, place, item[which])
                yield np.stack([place[near], item[which][near]], axis=1)

    def candidates(self, units: np.ndarray) -> np.ndarray:
        """Pairs of a place in `units` where an item may start, which may lie before 0, and the item's number."""
        found = [np.zeros((0, 2), np.int64), *self._by_parts(units)]
        for salt, later, members, offset, keys, seen in self._walks:
            begin, (key,) = self._walk(units, np.arange(len(units)), salt, later, seen)
            order = np.argsort(keys[-1], kind="stable")
            low, high = (np.searchsorted(keys[-1][order], key, side=side) for side in ("left", "right"))
            n = high - low
            which = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            found.append(np.stack([np.repeat(begin, n) - offset[which], members[which]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _matches(index: ItemIndex, batch: pa.RecordBatch) -> list[tuple]:
    """The closest match of each item in each text: text, item, edits, first word and the word after it."""
    hashes, _, _, first = words(*utf8(batch.column("text")), LOWER_CODES)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for place, item in index.candidates(hashes).tolist() if len(hashes) else []:
        size, slack = len(index.items[item]), int(index.slack[item])
        text = int(np.searchsorted(first, min(max(place + size // 2, 0), len(hashes) - 1), side="right")) - 1
        low, high = max(first[text], place - 2 * slack), min(first[text + 1], place + size + 2 * slack)
        if np.isin(index.items[item], hashes[low:high]).sum() < size - slack:  # then more words than that were edited
            continue
        edits, start, end = best_alignment(index.items[item], hashes[low:high])
        match = (edits, int(low + start - first[text]), int(low + end - first[text]))
        if edits <= slack and match < best.get((text, item), (size + 1,)):
            best[text, item] = match
    return [(*pair, *match) for pair, match in sorted(best.items())]


def _indexes(benchmark: DataFrame, percent: int, repetitions: int, item_bytes: int) -> Iterator[ItemIndex]:
    """The items in parts of at most about `item_bytes` of text; one part at least."""
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // item_bytes) + 1
    for turn in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id", "text").collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], repetitions, percent)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, repetitions: int = REPETITIONS, item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """Find the documents that hold a benchmark item with at most 100 - `percent` % of its words edited.

    Words are runs of anything but ASCII white space, with A-Z in lower case; an edit adds,
    drops or replaces one. `benchmark` has item_id and text. Returns a row for each document
    and item found: doc_id, item_id, edits, first_word and end_word of the closest match.
    An unchanged item is always found, and so is every edited one of fewer than 28 words. A
    longer one with a tenth of its words edited is found with a probability of over 99 %.
    Nothing above the edit limit is ever reported.

    NULL texts and texts without words hold nothing and are no items. Rows that share a
    doc_id are searched one by one and may give a row each, as do rows without doc_id. The
    items are sent to every task, at most about `item_bytes` of text at a time; a larger
    benchmark is searched for in several passes.
    """
    ddl = "doc_id bigint, item_id bigint, edits int, first_word int, end_word int"
    bound_batches(docs.sparkSession)

    def finder(index: ItemIndex):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_blocks(batches, "text"):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[text], index.ids[item], *match) for text, item, *match in _matches(index, batch)]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in ddl.split(", ")])

        return find

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # What a pass finds is written before the next one starts, so the driver never holds the items of all passes.
    paths = []
    for index in _indexes(benchmark, percent, repetitions, item_bytes):
        paths.append(new_run_path(docs.sparkSession, "benchmark-items"))
        texts.mapInArrow(finder(index), ddl).write.parquet(paths[-1])
    return docs.sparkSession.read.schema(ddl).parquet(*paths)


def without_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, repetitions: int = REPETITIONS, item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """Drop the rows whose text holds a benchmark item, as `find_benchmark_items` finds them.

    Each row is judged by its own text, whether its doc_id is repeated or missing, and
    nothing is joined or shuffled.
    """
    bound_batches(docs.sparkSession)

    def cleaner(index: ItemIndex):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_blocks(batches, "text"):
                keep = np.ones(len(batch), bool)
                keep[np.array([text for text, *_ in _matches(index, batch)], np.int64)] = False
                yield batch.filter(pa.array(keep))

        return clean

    left = None
    for index in _indexes(benchmark, percent, repetitions, item_bytes):
        # What earlier passes left is written first, so the driver never holds the items of all passes.
        rows = docs if left is None else stage_table(left, new_run_path(docs.sparkSession, "without-items"))
        left = rows.mapInArrow(cleaner(index), docs.schema)
    return left
