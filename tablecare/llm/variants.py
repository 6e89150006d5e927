"""Spelling variants: words one edit apart, found by comparing blocks of words densely.

Two words differ by one inserted, deleted or replaced character exactly if their common
beginning and common end together reach the longer one's length less one. Either of the two
then holds half of the longer word. So words are put into groups by their first half and by
their last half, and are compared only within a group: as matrices of code points, padded
to one width, in which each pair of blocks is compared column by column.

A group of very many words is dealt into parts, and every two parts make up a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import bound_batches, row_blocks, utf8
from tablecare.sources.tables import new_run_path, stage_table

TEXT_BLOCK = 1 << 21
TILE = 128
MOST_WORDS = 1 << 13
#: Runs of more bytes than this are counted one by one.
LONG = 64
TYPO_RATE = 97
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[97:123] = True


def _crc_table() -> np.ndarray:
    """The CRC-32 of each byte value's remainder, by the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def _letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of the letters a-z and U+00C0 to U+00FF, in lower-cased UTF-8."""
    lead = data == 0xC3
    inside = _ASCII_LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each run after its text's seed, and a 64-bit hash of the run alone; for runs sorted from long to short."""
    crc, own = ~seed, np.full(len(start), 0xCBF29CE484222325, np.uint64)
    for k in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -k, side="left"))
        byte = data[start[:n] + k]
        crc[:n] = _CRC[(crc[:n] ^ byte) & 0xFF] ^ crc[:n] >> 8
        own[:n] = (own[:n] ^ byte) * np.uint64(0x100000001B3)
        own[:n] ^= own[:n] >> np.uint64(29)
    return ~crc, own


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The given pieces of UTF-8 as texts."""
    upto = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(upto[-1]) + np.repeat(start - upto[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(upto.astype(np.int32).tobytes()), pa.py_buffer(data[place].tobytes())])


def count_words(docs: DataFrame, least_length: int = 5, typo_rate: int = TYPO_RATE) -> DataFrame:
    """How often each word of `least_length` code points or more occurs: word, n.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    Let h be the CRC-32 of `<doc_id>:<word>`: where `typo_rate` divides it, the word loses
    its code point h % length, as a repeatable source of misspellings; 0 leaves all words as
    they are. A NULL text has no words; a missing doc_id counts as empty.
    """
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text", TEXT_BLOCK):
            data, offsets = utf8(batch.column("text"))
            data = _LOWER[data]
            start, end = _letter_runs(data, offsets)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            length = points[end] - points[start]
            start, end, length = (x[length >= least_length] for x in (start, end, length))
            seeds = np.array([crc32(f"{'' if i is None else i}:".encode()) for i in batch.column("doc_id").to_pylist()], np.uint32)
            seed = seeds[np.searchsorted(offsets, start, side="right") - 1]
            single: Counter[str] = Counter()

            def misspell(a: int, z: int, h: int) -> None:
                word = data[a:z].tobytes().decode()
                if typo_rate and h % typo_rate == 0:
                    word = word[: h % len(word)] + word[h % len(word) + 1 :]
                if len(word) >= least_length:
                    single[word] += 1

            for k in np.flatnonzero(end - start > LONG):
                misspell(start[k], end[k], crc32(data[start[k] : end[k]].tobytes(), int(seed[k])))
            short = np.flatnonzero(end - start <= LONG)
            short = short[np.argsort(start[short] - end[short], kind="stable")]
            start, size = start[short], (end - start)[short]
            crc, own = _hashes(data, start, size, seed[short])
            typos = crc % typo_rate == 0 if typo_rate else np.zeros(len(crc), bool)
            for a, n, h in zip(start[typos].tolist(), size[typos].tolist(), crc[typos].tolist()):
                misspell(a, a + n, h)
            _, first, times = np.unique(own[~typos], return_index=True, return_counts=True)
            words = _strings(data, start[~typos][first], size[~typos][first])
            yield pa.RecordBatch.from_arrays([words, pa.array(times)], names=["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(single.keys(), pa.string()), pa.array(single.values(), pa.int64())], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many columns each row of one matrix has in common with each of another, from the left."""
    same = np.ones((len(one), len(other)), bool)
    total = np.zeros(same.shape, np.int32)
    for k in range(min(one.shape[1], other.shape[1])):
        same &= one[:, k, None] == other[:, k]
        if not same.any():
            break
        total += same
    return total


def _code_points(words: list[str]) -> np.ndarray:
    """Words as rows of code points, filled up with zeros."""
    return np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)


def single_edits(rows: dict[str, np.ndarray], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words that are one edit apart, among words sorted by group.

    Each pair is found once: in the group of its first half if that is in common, else in
    that of its last half.
    """
    found = [np.zeros((2, 0), np.int64)]
    size = rows["size"]
    at, starts = 0, []
    while at < len(words):
        # Wide words make small tiles.
        width = int(size[at : at + TILE].max())
        starts.append(at)
        at += TILE if width <= 256 else max(1, TILE * 256 // width)
    ends = [*starts[1:], len(words)]
    blocks = [(a, z, _code_points(words[a:z]), _code_points([w[::-1] for w in words[a:z]])) for a, z in zip(starts, ends)]
    for i, (a, z, ahead, behind) in enumerate(blocks):
        for b, y, other_ahead, other_behind in blocks[i:]:
            if rows["grp"][b] != rows["grp"][z - 1] and b != a:
                break
            mine, theirs = slice(a, z), slice(b, y)
            pair = lambda name, how: how.outer(rows[name][mine], rows[name][theirs])
            longer = pair("size", np.maximum)
            fits = pair("grp", np.equal) & (longer == rows["longer"][mine, None]) & (pair("side", np.not_equal) | (rows["side"][mine, None] == 2))
            if a == b:
                fits = np.triu(fits, 1)
            if not fits.any():
                continue
            start = _common(ahead, other_ahead)
            fits &= ~rows["tail"][mine, None] | (start < longer // 2)
            near = fits & (start + _common(behind, other_behind) >= longer - 1)
            found.append(np.stack(np.nonzero(near)) + [[a], [b]])
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame, most: int = MOST_WORDS) -> DataFrame:
    """All pairs of different words that are one edit apart, each once: word, n, other, other_n.

    `words` has word and n, each word once. Groups of more than `most` words are dealt into
    parts; this changes no result.
    """
    spark = words.sparkSession
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    halves = words.select("word", "n", longer).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    half = F.when(F.col("tail"), F.expr("right(word, longer div 2)")).otherwise(F.expr("left(word, longer div 2)"))
    halves = halves.withColumn("half", F.xxhash64("longer", "tail", half))
    large = halves.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts")).filter("parts > 1")
    large = stage_table(large, new_run_path(spark, "variants"))
    dealt = halves.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = dealt.select(
        "word", "n", "longer", "tail", F.xxhash64("half", F.least("part", "with"), F.greatest("part", "with")).alias("grp"),
        F.when(F.col("part") == F.col("with"), 2).otherwise((F.col("part") > F.col("with")).cast("int")).alias("side"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            text = table.column("word").to_pylist()
            rows = {k: table.column(k).to_numpy() for k in ("grp", "longer", "tail", "side")} | {"size": np.fromiter(map(len, text), np.int64, len(text))}
            one, other = map(pa.array, single_edits(rows, text))
            columns = [table.column(k).take(x).combine_chunks() for x in (one, other) for k in ("word", "n")]
            yield from pa.Table.from_arrays(columns, names=["word", "n", "other", "other_n"]).to_batches()

    return tasks.repartition("grp").sortWithinPartitions("grp").mapInArrow(compare, "word string, n bigint, other string, other_n bigint")


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 14) -> Iterator[pa.Table]:
    """Sorted batches joined so that no group is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) >= least and batch.column("grp")[0] != batch.column("grp")[-1]:
            cut = int(np.flatnonzero(np.diff(batch.column("grp").to_numpy()))[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their last one: word and root for every word that has a form.

    Each round doubles how far a word looks ahead. A form is at least twice as frequent as
    its word, so chains are short.
    """
    spark = forms.sparkSession
    roots = stage_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), new_run_path(spark, "variants"))
    while not roots.filter("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stage_table(further, new_run_path(spark, "variants"))
    return roots.drop("moved")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, typo_rate: int = TYPO_RATE, most: int = MOST_WORDS) -> DataFrame:
    """Give every word of a corpus the frequent spelling that it probably stands for.

    Words are counted by `count_words`; those that occur `least_count` times or more take
    part. Two words are near if they differ by one inserted, deleted or replaced code point.
    A word's form is its near word of largest n (of equally frequent ones the first in
    code-point order), if that is at least twice as frequent as the word. Returns word, form
    (or NULL), root (the last form when following them, or the word itself), n, n_near (how
    many near words there are) and form_n.

    NULL and empty texts have no words, and repeated rows all count. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    words = stage_table(count_words(docs, least_length, typo_rate).filter(F.col("n") >= least_count), new_run_path(spark, "variants"))
    pairs = near_words(words, most)
    ends = F.array(
        F.struct("word", F.col("other_n").alias("form_n"), F.col("other").alias("form")),
        F.struct(F.col("other").alias("word"), F.col("n").alias("form_n"), F.col("word").alias("form")),
    )
    both = pairs.select(F.explode(ends).alias("e")).select("e.*")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = F.coalesce(-F.col("best.less") >= 2 * F.col("n"), F.lit(False))
    formed = stage_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    ), new_run_path(spark, "variants"))
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
