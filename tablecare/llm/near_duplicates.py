"""Groups of near-duplicate documents: similarity sketches, banding, exact verification.

A document is the set of its word shingles. Each distinct set gets a sketch by rounds of
hashed bin placement: in a round every shingle falls into one random bin with a random
value, and a bin keeps the least value of the earliest round that reached it. Later rounds
only run while bins are empty, and the last ones visit every bin in turn, so all bins
fill. Two sets agree on a bin with a probability equal to their similarity, and the
share of agreeing bins concentrates around it as for independent samples.

Sets that agree on a whole band of bins are candidates. Candidates connected with each
other form a cluster, whose sets are then compared exactly. Copies of one set take part
once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import LOWER_CODES, bound_batches, mix, row_blocks, run_starts, utf8, words
from tablecare.llm.graph import connected_components
from tablecare.sources.tables import new_run_path, stage_table

BANDS, ROWS = 40, 6
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of each text, sorted and distinct, end to end, and where each text's start.

    A text of fewer than `size` words has one shingle, all its words; one without words has none.
    """
    data, offsets = utf8(texts)
    hashes, _, _, first = words(data, offsets, LOWER_CODES)
    counts = np.diff(first)
    length = np.minimum(counts, size)
    n = np.where(counts > 0, counts - length + 1, 0)
    starts = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], n) + np.repeat(first[:-1], n)
    long = np.repeat(length, n)
    found = mix(long.astype(np.uint64))
    for k in range(size):
        found = np.where(k < long, mix(found * np.uint64(31) + hashes[np.minimum(place + k, len(hashes) - 1)]), found)
    for a, z in zip(starts[:-1], starts[1:]):
        found[a:z].sort()
    keep = run_starts(found, np.repeat(np.arange(len(n)), n))
    return found[keep], np.searchsorted(keep, starts)


def sketches(shingles: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """A sketch of `bins` values for each non-empty set; rows of empty sets stay unfilled."""
    n = np.diff(starts)
    result = np.full((len(n), bins), _EMPTY)
    rows = np.flatnonzero(n)
    values, owner = shingles, np.repeat(np.arange(len(rows)), n[rows])
    part = np.full((len(rows), bins), _EMPTY)
    for turn in range(2 * bins):
        x = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        to = (x >> np.uint64(40)).astype(np.int64) * bins >> 24 if turn < bins else turn - bins
        score = np.uint64(turn << 53) | (mix(x) >> np.uint64(11))
        np.minimum.at(part.reshape(-1), owner * bins + to, score)
        full = (part != _EMPTY).all(axis=1)
        if full.any():
            result[rows[full]] = part[full]
            left = ~full[owner]
            values, owner = values[left], (np.cumsum(~full) - 1)[owner[left]]
            rows, part = rows[~full], part[~full]
            if not len(rows):
                break
    return result


def _describe(size: int, bands: int, rows: int):
    """A row for each document: size and fingerprint of its set, and the hash of each band of its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            found, starts = shingle_sets(batch.column("text"), size)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mix(found), mix(found ^ np.uint64(0x5851F42D4C957F2D)))]
            a, b = ((s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums)
            sketch = sketches(found, starts, bands * rows).reshape(len(batch), bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(batch), bands))
            for k in range(rows):
                keys = mix(keys * np.uint64(31) + sketch[:, :, k])
            flat = pa.array(keys.reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.__len__() + 1, bands, dtype=np.int32)), flat)
            columns = [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(a), pa.array(b), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return describe


def _sets(size: int):
    """The full set of each candidate, as packed 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            found, starts = shingle_sets(batch.column("text"), size)
            packed = pa.array([found[a:z].tobytes() for a, z in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("node"), packed], names=["cluster", "node", "shingles"])

    return sets


def _links(percent: int):
    """Compare the queries of a group with all its rows; link what is similar to the least node of its kind."""

    def links(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        size = np.array([len(s) for s in sets])
        queries = np.flatnonzero(group.column("query").to_numpy())
        tokens = np.concatenate([sets[q] for q in queries])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], np.repeat(np.arange(len(queries)), size[queries])[order]
        parent = np.arange(len(nodes))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, own in enumerate(sets):
            low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
            n = high - low
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            shared = np.bincount(owners[at], minlength=len(queries))
            for q in queries[100 * shared >= percent * (size[queries] + size[i] - shared)]:
                a, b = root(i), root(q)
                if a != b:
                    parent[a if nodes[a] > nodes[b] else b] = b if nodes[a] > nodes[b] else a
        roots = np.array([root(i) for i in range(len(nodes))])
        apart = nodes != nodes[roots]
        return pa.table({"high": nodes[apart], "low": nodes[roots[apart]]})

    return links


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links found in each group of rows; `query` tells the rows that are compared with all others."""
    keys = ["cluster", "chunk", "block"]
    return rows.groupBy(*keys).applyInArrow(_links(percent), "high bigint, low bigint")


def _exact_links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links that connect, within each cluster, all sets that chains of similar sets connect.

    First about `block` sets of each cluster are compared with all its sets; for most
    clusters that is every pair. In a larger cluster most sets are then in one component,
    and pairs inside it can add nothing. All sets outside it are compared with the whole
    cluster, block by block. So no pair that could connect two components is left out,
    and no task holds more than a block and a chunk of four blocks.
    """
    spark = sets.sparkSession
    sizes = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    dealt = sets.join(sizes, "cluster").withColumns({
        "blocks": F.ceil(F.col("n") / block).cast("int"), "chunks": F.ceil(F.col("n") / (4 * block)).cast("int"),
    }).withColumns({
        "own_block": F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"),
        "own_chunk": F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int"),
    })
    row = ["cluster", "chunk", "block", "node", "shingles", "query"]
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    targets = dealt.withColumns({"chunk": F.col("own_chunk"), "block": F.lit(0), "query": F.col("own_block") == 0})
    others = dealt.filter("own_block = 0 and chunks > 1").withColumn("chunk", F.explode(every)).filter("chunk != own_chunk")
    first = stage_table(
        _compare(targets.select(*row).union(others.withColumns({"block": F.lit(0), "query": F.lit(True)}).select(*row)), percent),
        new_run_path(spark, "links"),
    )
    large = dealt.filter("blocks > 1")
    if large.isEmpty():
        return first
    labels = connected_components(first)
    placed = large.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (
        placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("members"))
        .groupBy("cluster").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    )
    outside = placed.join(largest, "cluster").filter("component != largest and own_block != 0")
    queries = outside.withColumns({"chunk": F.explode(every), "block": F.col("own_block"), "query": F.lit(True)})
    wanted = outside.select("cluster", F.col("own_block").alias("block")).distinct()
    rows = large.join(wanted, "cluster").withColumns({"chunk": F.col("own_chunk"), "query": F.lit(False)})
    return first.union(_compare(queries.select(*row).union(rows.select(*row)), percent))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS, block: int = 256
) -> DataFrame:
    """Group documents connected by links of at least `percent` % shared shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Returns for
    every row doc_id, n_shingles (size of its set), component_id (the least doc_id that
    links lead to, its own included) and kept (whether it is that document). With the
    default bands, a pair at exactly 80 % is missed with a probability of 5 in a million,
    and more similar pairs less often still; nothing below `percent` is ever linked.

    A NULL text or one without words has no shingles and is linked with nothing. Rows that
    share a doc_id count as one document with several texts. Rows without doc_id cannot be
    named: they join the group of an equal text that has one and are dropped from it, and
    else have no component_id and are kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stage_table(
        texts.mapInArrow(
            _describe(shingle_words, bands, rows), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>"
        ),
        new_run_path(spark, "sketches"),
    )
    fingerprint = ["n_shingles", "set_a", "set_b"]
    nodes = described.filter("n_shingles > 0 and doc_id is not null").groupBy(*fingerprint).agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    least = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    near = members.join(least.select("bucket", "low"), "bucket").select(F.col("node").alias("high"), "low")
    clusters = connected_components(near)
    in_cluster = clusters.select("node", F.col("component").alias("cluster"))
    in_cluster = in_cluster.union(in_cluster.select("cluster", "cluster").distinct())
    # Texts are shuffled whatever the number of candidates, so the cost grows evenly with the corpus.
    candidates = texts.join(in_cluster.hint("merge"), F.col("doc_id") == F.col("node")).select("cluster", "node", "text")
    sets = stage_table(
        candidates.mapInArrow(_sets(shingle_words), "cluster bigint, node bigint, shingles binary"), new_run_path(spark, "sets")
    )
    groups = connected_components(_exact_links(sets, percent, block))
    owners = nodes.select(*fingerprint, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return described.join(owners, fingerprint, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
