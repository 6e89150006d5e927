"""Clustering around centroids, with Orchard's search for the nearest one.

Every centroid has a list of the others, nearest first. A vector starts at some centroid
and walks down its list. Where it meets a closer centroid, it jumps to that one's list, and
it leaves out those that it has visited. By the triangle inequality, a centroid farther
than twice the current distance from the current one can't be closer, so the walk stops
there. All distances are whole numbers, so results are exact.

The vectors stay where they are: a round sends them the centroids and brings back sums for
each cluster, which a task adds up before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import run_starts
from tablecare.sources.tables import new_run_path, stage_table

#: Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
_ROWS = 4096


class NearestCentroid:
    """The nearest of some centroids by squared distance; of equally near ones, that of the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        self._apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self._lists = np.argsort(self._apart, axis=1, kind="stable")
        self._start = int(self._apart.sum(axis=1, dtype=np.float64).argmin())

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid number and squared distance of each row."""
        count, k = len(rows), len(self._centroids)
        nearest = np.full(count, self._start)
        distance = ((rows - self._centroids[self._start]) ** 2).sum(axis=1)
        visited = np.zeros((count, k), bool)
        visited[:, self._start] = True
        place = np.zeros(count, np.int64)
        walking = np.arange(count)
        while len(walking):
            here = nearest[walking]
            there = self._lists[here, place[walking]]
            # Distances are squared, so twice the distance is four times its square.
            within = self._apart[here, there] <= 4 * distance[walking]
            walking, there = walking[within], there[within]
            place[walking] += 1
            fresh = ~visited[walking, there]
            asking, asked = walking[fresh], there[fresh]
            visited[asking, asked] = True
            found = ((rows[asking] - self._centroids[asked]) ** 2).sum(axis=1)
            closer = (found < distance[asking]) | (found == distance[asking]) & (asked < nearest[asking])
            moved = asking[closer]
            nearest[moved], distance[moved], place[moved] = asked[closer], found[closer], 0
            walking = walking[place[walking] < k]
        return nearest, distance


def _matrices(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column("weights").flatten().to_numpy().reshape(-1, dimension).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    dimension = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, rows in _matrices(batches, dimension):
            nearest, _ = search(rows)
            order = np.argsort(nearest, kind="stable")
            first = run_starts(nearest[order])
            sums[nearest[order][first]] += np.add.reduceat(rows[order], first)
            sizes += np.bincount(nearest, minlength=len(sizes))
        having = np.flatnonzero(sizes)
        columns = [pa.array(having), pa.array(sizes[having]), pa.array(list(sums[having]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "size", "sums"])

    each = vectors.mapInArrow(add_up, "cluster bigint, size bigint, sums array<bigint>")
    totals = each.select("cluster", "size", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col"), F.sum("size"))
    result = centroids.copy()
    # One row for each component of a centroid, however many vectors there are.
    for cluster, place, total, size in totals.collect():
        result[cluster, place] = total // size
    return result


def cluster_vectors(vectors: DataFrame, centroids: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Put vectors of whole numbers into clusters around `centroids` centres.

    `vectors` has vec_id and weights, arrays of one length whose values are smaller than
    2^26; a larger value stops the job. The centroids start as the vectors with the least
    SHA-256 of `<seed>:<vec_id>`, in that order. Each round assigns every vector to the
    nearest centroid and moves the centroids to the means of their vectors, rounded down.
    Then the vectors are assigned once more. Returns vec_id, cluster, distance (squared),
    cluster_inertia and inertia (the distances of a cluster and of all added up), and
    centroid_sha256, of the final components joined by commas.

    Vectors that are NULL or hold a NULL take no part. Rows with one vec_id are vectors of
    their own; rows without vec_id are clustered, but start no centroid unless there are too
    few others. With fewer vectors than centroids, each vector starts one. Equal vectors
    share the smaller number, and an empty centroid stays where it is. An empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    valid = vectors.filter("weights is not null and forall(weights, w -> w is not null)")
    fits = f"if(forall(weights, w -> abs(w) < {LARGEST}), cast(weights as array<int>), raise_error('a component is too large'))"
    rows = stage_table(valid.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.expr(fits).alias("weights")), new_run_path(spark, "clusters"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vec_id", "weights").limit(centroids).select("weights").collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centres = np.array([row.weights for row in first], np.int64)
    for _ in range(rounds):
        centres = _moved(rows, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centres)
        for part, weights in _matrices(batches, centres.shape[1]):
            nearest, distance = search(weights)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stage_table(rows.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), new_run_path(spark, "clusters"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    known = [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
