"""Exact top-k search by inner product, one term at a time.

Queries and candidates are dealt into blocks, and each pair of blocks is one task. There
every dimension is a term whose posting list holds the candidates' weights. A query adds
each of its non-zero weights times the posting list to a dense array of scores, so all
candidates are scored in full. The best of each block are selected by partition and then
merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
_TILE = 64


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Weights by row and term; rows that end early have zeros."""
    lists = rows.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    size = np.diff(lists.offsets.to_numpy())
    result = np.zeros((len(size), max(int(size.max(initial=0)), 1)), np.int64)
    result[np.arange(result.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return result


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, candidate id and score of each query's `k` best candidates, smaller ids first among equals."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(rows[order].T)
    terms = min(queries.shape[1], len(postings))
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(postings).max(initial=0)) * terms
    kind = np.int32 if bound < 2**31 else np.int64
    queries, postings = queries.astype(kind), postings.astype(kind)
    found = []
    for start in range(0, len(queries), _TILE):
        tile, own = queries[start : start + _TILE], query_ids[start : start + _TILE]
        scores = np.zeros((len(tile), len(ids)), kind)
        for term in range(terms):
            having = np.flatnonzero(tile[:, term])
            if len(having) == len(tile):
                scores += tile[:, term, None] * postings[term]
            else:
                scores[having] += tile[having, term, None] * postings[term]
        # One key orders by score and then by smaller id; a query's own row comes last and is left out.
        keys = scores.astype(np.int64) * len(ids) + np.arange(len(ids) - 1, -1, -1)
        low = np.iinfo(np.int64).min
        keys[own[:, None] == ids] = low
        best = np.argpartition(-keys - 1, min(k, len(ids)) - 1, axis=1)[:, :k]
        line = np.repeat(np.arange(len(tile)), best.shape[1])
        best = best.ravel()
        real = keys[line, best] != low
        found.append((own[line[real]], ids[best[real]], scores[line[real], best[real]].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The `k` candidates with the highest inner product for each query, or all if there are fewer.

    `vectors` has vec_id and weights, an array of integers whose inner products fit 64 bits
    by a factor of the block size; `is_query` is an SQL condition on vec_id. Every vector
    but the query's own is a candidate. Returns query_id, rank (from 1), vec_id and score;
    equal scores are ranked by smaller vec_id.

    Vectors that are NULL or hold a NULL, and those without vec_id, take no part. A shorter
    vector counts as ending in zeros. Of several rows with one vec_id, that with the least
    weights counts. Without queries or candidates the result is empty.
    """
    valid = vectors.filter("vec_id is not null and weights is not null and forall(weights, w -> w is not null)")
    rows = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.col("weights").cast("array<bigint>")).alias("weights"))
    n, m = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    query_blocks, blocks = max(1, -(-m // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    queries = rows.filter(is_query).select("vec_id", "weights", F.lit(True).alias("query"), own(query_blocks).alias("asked"), every(blocks).alias("block"))
    candidates = rows.select("vec_id", "weights", F.lit(False).alias("query"), every(query_blocks).alias("asked"), own(blocks).alias("block"))

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("query").to_numpy()
        ids, weights = group.column("vec_id").to_numpy(), _matrix(group.column("weights"))
        if asks.all() or not asks.any():
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        found = best_in_block(weights[asks], ids[asks], weights[~asks], ids[~asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    best = queries.union(candidates).groupBy("asked", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
