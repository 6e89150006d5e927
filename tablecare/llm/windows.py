"""Every window of a corpus that occurs more than once, found from sampled seeds.

A window is a fixed number of consecutive units (words or bytes) of one text. In each
window the seed with the least hash is picked, so equal windows pick the same seed at the
same place, and neighbouring windows mostly share one. Only seeds are shuffled:

1. `seeds` lists each text's picked seeds, with a hash of the seed itself and one of all
   that its windows can cover, its surroundings. Where one task sees a seed twice, it
   settles both there and passes a single witness on, so a passage held by very many
   texts reaches the shuffle once per task.
2. `match_seeds` reads the seeds in sorted order. Equal surroundings prove all windows of
   a seed repeated. A seed that occurs in different surroundings is a fork: its windows
   have to be compared themselves.
3. `fork_contexts` fetches the text around forks, and `match_contexts` compares all their
   windows. Contexts of very frequent forks are dealt over several tasks, which then
   exchange the hashes of their windows.

All decisions rest on equal hashes of at least 64 bits over the whole content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.arrays import BYTE_CODES, RangeHash, bound_batches, mix, row_blocks, run_starts, utf8, words

CHUNK = 1 << 18
HELD = 150_000
CONTEXTS_AT_ONCE = 1 << 9
#: What a row of seeds is: open to be settled, a settled span, a settled fork, or the witness of settled forks.
OPEN, SPAN, FORK, WITNESS = 0, 1, 2, 3
KEY = ["doc_key", "text_key"]
SEEDS = "to bigint, seed bigint, around bigint, doc_key bigint, text_key int, place int, low int, high int, n int, kind int"
_NAMES = [field.split()[0] for field in SEEDS.split(", ")]


@dataclass(frozen=True)
class Units:
    """What windows are made of: `width` words or bytes, sampled by seeds of `seed` units."""

    width: int
    seed: int
    words: bool

    @property
    def reach(self) -> int:
        """How far before a seed a window that picked it can start."""
        return self.width - self.seed

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """The units of texts end to end as hashes, each text's first unit, and each unit's first byte and end."""
        data, offsets = utf8(texts)
        if self.words:
            hashes, start, end, first = words(data, offsets)
            return hashes, first, start, end, data
        return BYTE_CODES[data], offsets, np.arange(len(data)), np.arange(1, len(data) + 1), data


def keyed(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Texts with the key that tells rows apart: doc_id (or a hash of the text, without one) and a check of the text.

    The columns named in `carry` come along as `carried_0`, `carried_1` and so on.
    """
    bound_batches(docs.sparkSession)
    own = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    others = [F.col(name).alias(f"carried_{k}") for k, name in enumerate(carry)]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *others, own.alias("doc_key"), F.hash("text").alias("text_key"))


def _least_in_reach(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each `span` consecutive values."""
    padded = np.full(-(-len(values) // span) * span, 0xFFFFFFFFFFFFFFFF, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - span + 1
    return np.minimum(behind[:last], ahead[span - 1 : span - 1 + last])


def pick_seeds(units: np.ndarray, first: np.ndarray, scheme: Units) -> dict[str, np.ndarray]:
    """The picked seeds of texts: text, place, first and last window that picked it, and both hashes."""
    found = []
    for start in range(0, max(0, len(units) - scheme.width + 1), CHUNK):
        base = max(0, start - scheme.reach)
        part = units[base : start + CHUNK + scheme.width + scheme.reach]
        ranges = RangeHash(part)
        order = ranges.all_of(scheme.seed) & ~np.uint64((1 << 22) - 1) | np.arange(len(part) - scheme.seed + 1, dtype=np.uint64)
        picked = (_least_in_reach(order, scheme.reach + 1) & np.uint64((1 << 22) - 1)).astype(np.int64)
        window = np.arange(start - base, min(len(picked), start - base + CHUNK))
        text = np.searchsorted(first, window + base, side="right") - 1
        whole = window + base + scheme.width <= first[text + 1]
        window, text = window[whole], text[whole]
        seed = picked[window]
        new = run_starts(seed, text)
        last = np.append(new[1:], len(window)) - 1
        low, high, seed, text = window[new], window[last], seed[new], text[new]
        left = np.maximum(seed - scheme.reach, first[text] - base)
        right = np.minimum(seed + scheme.width, first[text + 1] - base)
        sides = (seed - left).astype(np.uint64) * np.uint64(1 << 32) + (right - seed).astype(np.uint64)
        found.append((text, seed + base, low + base, high + base, ranges(seed, seed + scheme.seed), mix(ranges(left, right) ^ mix(sides))))
    if not found:
        return {}
    text, place, low, high, own, around = map(np.concatenate, zip(*found))
    new = run_starts(text, place)
    high = high[np.append(new[1:], len(high)) - 1]
    shift = first[text[new]]
    return {
        "text": text[new], "place": place[new] - shift, "low": low[new] - shift, "high": high - shift,
        "seed": own[new].view(np.int64), "around": around[new].view(np.int64),
    }


def _settle(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Settle the seeds that occur more than once, and leave one row of each seed for others to meet."""
    order = np.lexsort((rows["kind"], rows["around"], rows["seed"]))
    rows = {k: v[order] for k, v in rows.items()}
    total = len(order)
    own, same = run_starts(rows["seed"]), run_starts(rows["seed"], rows["around"])
    in_own, in_same = np.diff(np.append(own, total)), np.diff(np.append(same, total))
    rows["n"] = np.repeat(np.add.reduceat(rows["n"], same), in_same)
    kinds = np.diff(np.append(np.searchsorted(same, own), len(same)))
    witnessed = np.add.reduceat((rows["kind"] == WITNESS).astype(np.int64), own) > 0
    forked = np.repeat((kinds > 1) | witnessed, in_own)
    opened = rows["kind"] == OPEN
    # Open rows sort before witnesses, so the first of equal surroundings is open if any is.
    leads, heads = np.zeros((2, total), bool)
    leads[same], heads[own] = True, True
    spread = mix((rows["doc_key"] ^ rows["place"]).view(np.uint64)).view(np.int64)
    parts = [
        {k: v[mask] for k, v in rows.items()} | {"to": to[mask], "kind": np.full(mask.sum(), kind)}
        for mask, kind, to in (
            (opened & (rows["n"] > 1), SPAN, spread),
            (opened & forked & leads, FORK, spread),
            (forked & heads, WITNESS, rows["seed"]),
            (~forked & leads, OPEN, rows["seed"]),
        )
    ]
    return {k: np.concatenate([p[k] for p in parts]) for k in _NAMES}


def _batch(rows: dict[str, np.ndarray], ddl: str) -> pa.RecordBatch:
    fields = [field.split() for field in ddl.split(", ")]
    kinds = {"int": pa.int32(), "bigint": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(rows[k], kinds[t]) for k, t in fields], names=[k for k, _ in fields])


def seeds(texts: DataFrame, scheme: Units) -> DataFrame:
    """The picked seeds of all texts, settled as far as one task can."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        for batch in row_blocks(batches, "text"):
            units, first, *_ = scheme.read(batch.column("text"))
            if rows := pick_seeds(units, first, scheme):
                text = rows.pop("text")
                fresh = {"n": np.ones(len(text), np.int64), "kind": np.full(len(text), OPEN)}
                held.append(rows | fresh | {k: batch.column(k).to_numpy().astype(np.int64)[text] for k in KEY})
            if sum(len(x["seed"]) for x in held) >= HELD:
                yield _batch(_settle({k: np.concatenate([x[k] for x in held]) for k in held[0]}), SEEDS)
                held = []
        if held:
            yield _batch(_settle({k: np.concatenate([x[k] for x in held]) for k in held[0]}), SEEDS)

    return texts.select(*KEY, "text").mapInArrow(find, SEEDS)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal keys are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < least or batch.column(key)[0] == batch.column(key)[-1]:
            continue
        cut = int(np.flatnonzero(np.diff(batch.column(key).to_numpy()))[-1]) + 1
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def group_slices(table: pa.Table, key: str, size: int) -> Iterator[pa.Table]:
    """Cut a sorted table into pieces of about `size` rows that never part rows with equal keys."""
    starts = np.append(run_starts(table.column(key).to_numpy()), len(table))
    at = 0
    while at < len(table):
        end = int(starts[min(np.searchsorted(starts, at + size), len(starts) - 1)])
        yield table.slice(at, end - at)
        at = end


def _window_hashes(contexts: pa.ChunkedArray, scheme: Units) -> tuple[np.ndarray, np.ndarray]:
    """How many windows each context has, and the hashes of all; some contexts at a time, since units take much room."""
    counts, hashes = [], []
    for start in range(0, len(contexts), CONTEXTS_AT_ONCE):
        units, first, *_ = scheme.read(contexts.slice(start, CONTEXTS_AT_ONCE).combine_chunks())
        count = np.maximum(np.diff(first) - scheme.width + 1, 0)
        at = np.repeat(first[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
        counts.append(count)
        hashes.append(RangeHash(units)(at, at + scheme.width))
    return np.concatenate(counts), np.concatenate(hashes)


def match_seeds(found: DataFrame) -> DataFrame:
    """Bring equal seeds together and settle them.

    Rows of kind SPAN are windows proven repeated, rows of kind FORK have to be compared;
    `n` tells how often a fork's surroundings occur. The other rows, one for each seed,
    stand for all seeds seen so far when more are to be matched.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "to", 1 << 16):
            rows = {k: table.column(k).to_numpy().astype(np.int64) for k in _NAMES}
            settled = (rows["kind"] == SPAN) | (rows["kind"] == FORK)
            yield _batch({k: v[settled] for k, v in rows.items()}, SEEDS)
            if not settled.all():
                yield _batch(_settle({k: v[~settled] for k, v in rows.items()}), SEEDS)

    return found.repartition("to").sortWithinPartitions("to").mapInArrow(match, SEEDS)


def fork_contexts(texts: DataFrame, forks: DataFrame, scheme: Units, most: int) -> DataFrame:
    """The text under the windows of each fork; forks that occur over `most` times are dealt into several groups."""
    sizes = forks.groupBy("seed").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > most)
    groups = F.coalesce(F.ceil(F.col("size") / most).cast("int"), F.lit(1))
    dealt = forks.join(sizes, "seed", "left").withColumn("groups", groups).withColumn(
        "grp", F.xxhash64("seed", F.pmod(F.xxhash64("doc_key", "place"), F.col("groups")))
    )
    lists = dealt.groupBy(*KEY).agg(F.collect_list(F.struct("grp", "low", "high", "n", "groups")).alias("forks"))
    ddl = "grp bigint, doc_key bigint, text_key int, low int, n int, groups int, context binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            _, first, start, end, data = scheme.read(batch.column("text"))
            lists = batch.column("forks")
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            fork = {k: v.to_numpy() for k, v in zip(("grp", "low", "high", "n", "groups"), lists.flatten().flatten())}
            low = first[owner] + fork["low"]
            contexts = [data[a:z].tobytes() for a, z in zip(start[low], end[first[owner] + fork["high"] + scheme.width - 1])]
            own = {k: batch.column(k).to_numpy()[owner] for k in KEY}
            columns = [fork["grp"], own["doc_key"], own["text_key"], fork["low"], fork["n"], fork["groups"], pa.array(contexts, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[f.split()[0] for f in ddl.split(", ")])

    return texts.join(lists, KEY).select(*texts.columns, "forks").mapInArrow(cut, ddl)


def match_contexts(contexts: DataFrame, scheme: Units, at_once: int = CONTEXTS_AT_ONCE) -> DataFrame:
    """First and last start of each run of repeated windows among contexts.

    A task compares about `at_once` contexts together, or a whole group if that is larger.
    """
    ddl = "doc_key bigint, text_key int, low int, high int, hash bigint, n int"

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (part for table in whole_groups(batches, "grp", at_once) for part in group_slices(table, "grp", at_once))
        for table in tables:
            rows = {k: table.column(k).to_numpy() for k in ("doc_key", "text_key", "low", "n", "groups")}
            count, hashes = _window_hashes(table.column("context"), scheme)
            owner = np.repeat(np.arange(len(count)), count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            order = np.argsort(hashes, kind="stable")
            lead = run_starts(hashes[order])
            size = np.diff(np.append(lead, len(order)))
            seen = np.add.reduceat(rows["n"][owner[order]], lead) if len(lead) else size
            n = np.empty(len(order), np.int64)
            n[order] = np.repeat(seen, size)
            repeated = n > 1
            new = run_starts(owner, repeated)
            last = np.append(new[1:], len(owner)) - 1
            new, last = new[repeated[new]], last[repeated[new]]
            who = owner[new]
            spans = {"low": rows["low"][who] + at[new], "high": rows["low"][who] + at[last], "n": np.zeros(len(new), np.int64)} | {k: rows[k][who] for k in KEY}
            yield _batch(spans | {"hash": mix((spans["doc_key"] ^ spans["low"]).view(np.uint64)).view(np.int64)}, ddl)
            # One row for each different window of a fork that several tasks share.
            shared = order[lead][rows["groups"][owner[order[lead]]] > 1]
            who, place = owner[shared], rows["low"][owner[shared]] + at[shared]
            yield _batch({"low": place, "high": place, "hash": hashes[shared].view(np.int64), "n": n[shared]} | {k: rows[k][who] for k in KEY}, ddl)

    found = contexts.repartition("grp").sortWithinPartitions("grp").mapInArrow(match, ddl)
    total = F.sum("n").over(Window.partitionBy("hash"))
    return found.withColumn("total", total).filter("n = 0 or n = 1 and total > 1").select(*KEY, "low", "high")


def repeated_windows(texts: DataFrame, settled: DataFrame, scheme: Units, most: int) -> DataFrame:
    """The repeated windows of each text, from settled seeds: a list `spans` of first and last starts."""
    contexts = fork_contexts(texts, settled.filter(F.col("kind") == FORK), scheme, most)
    proven = settled.filter(F.col("kind") == SPAN).select(*KEY, "low", "high")
    spans = proven.union(match_contexts(contexts, scheme))
    return spans.groupBy(*KEY).agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def covered(batch: pa.RecordBatch, first: np.ndarray, width: int, spans: str = "spans") -> np.ndarray:
    """Which units of a batch's texts lie in a repeated window, from its column of `spans`."""
    lists = batch.column(spans)
    change = np.zeros(int(first[-1]) + 1, np.int64)
    owner = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    if len(owner):
        low, high = (x.to_numpy() for x in lists.flatten().flatten())
        np.add.at(change, first[owner] + low, 1)
        np.add.at(change, np.minimum(first[owner] + high + width, first[owner + 1]), -1)
    return np.cumsum(change)[:-1] > 0
