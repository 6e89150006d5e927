"""A quality classifier learned from trusted positives and unlabelled text.

Known good documents are the positives; the rest of the corpus is unlabelled, a mixture in
which good documents have an estimated share, the class prior. The risk of calling a bad
document good is what remains of the unlabelled documents' risk once the positives' part
is taken out. That difference can fall below zero where a model overfits, so steps that take it
there are taken back: the non-negative estimate of the risk. The model is linear over the shapes of a
text: which kinds of bytes follow each other, and how much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrays import bound_batches, row_blocks, run_starts, utf8, words
from tablecare.sources.tables import new_run_path, stage_table

MOST_POSITIVES = 6000
MERGES = 16
DECAY = 1e-2
_ROWS = 4096
#: Kinds of bytes: each ASCII punctuation mark and white space by itself, vowels, other letters, capitals, digits, the rest.
KINDS = np.full(256, 0)
KINDS[list(b"bcdfghjklmnpqrstvwxyz")] = 1
KINDS[list(b"aeiou")] = 2
KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 3
KINDS[list(b"0123456789")] = 4
_MARKS = b" \n\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS[list(_MARKS)] = np.arange(5, 5 + len(_MARKS))
N_KINDS = 5 + len(_MARKS)
_PIECE = 1 << 17


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each whole text."""
    data, first = utf8(texts)
    kinds = KINDS[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    size = np.maximum(np.diff(first), 1)[:, None]
    single = np.bincount(owner * N_KINDS + kinds, minlength=len(texts) * N_KINDS).reshape(len(texts), N_KINDS) / size
    coarse = np.minimum(kinds, 7)
    pairs = owner[1:] * 64 + coarse[:-1] * 8 + coarse[1:]
    double = np.bincount(pairs[owner[1:] == owner[:-1]], minlength=len(texts) * 64).reshape(len(texts), 64) / size
    hashes, start, end, word = words(data, first)
    count = np.diff(word)
    whose = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((hashes, whose))
    distinct = np.bincount(whose[order][run_starts(whose[order], hashes[order])], minlength=len(texts))
    length = np.bincount(whose, end - start, minlength=len(texts)) / np.maximum(count, 1)
    again = whose[1:][(hashes[1:] == hashes[:-1]) & (whose[1:] == whose[:-1])]
    stutter = np.bincount(again, minlength=len(texts)) / np.maximum(count, 1)
    rest = np.stack([distinct / np.maximum(count, 1), np.sqrt(stutter), np.log1p(count), length / 10], axis=1)
    return np.hstack([np.sqrt(single), np.sqrt(double), rest]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A trained model; `score` turns texts into probabilities of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.centre) / self.scale @ self.weights + self.bias, -30, 30)))

    def score(self, text: str) -> Column:
        """The score of a column of texts, 0 to 1; a NULL text counts as empty."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            _, first = utf8(texts)
            parts, start = [np.zeros(0)], 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(first, first[start] + _PIECE, side="right")) - 1)
                parts.append(self.predict(features(texts.slice(start, end - start))).astype(np.float64))
                start = end
            return pa.array(np.concatenate(parts))

        return scored(F.col(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def whole_sum(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what `part` makes of blocks of feature rows, over a whole table.

    Each task adds up its own rows, and MERGES tasks add up the tasks' sums, so the driver
    gets a bounded number of them whatever the size of the table.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (batch.slice(k, _ROWS) for batch in batches for k in range(0, len(batch), _ROWS))
        yield from _one_row(part(np.frombuffer(utf8(x.column("row"))[0], np.float32).reshape(len(x), -1).astype(np.float64)) for x in blocks)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(np.frombuffer(x.as_py()) for batch in batches for x in batch.column("total"))

    totals = rows.mapInArrow(each, "total binary").repartition(MERGES).mapInArrow(again, "total binary").collect()
    return sum((np.frombuffer(row["total"]) for row in totals), np.zeros(1))


def _one_row(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for value in values:
        total = value if total is None else total + value
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])


def fit(positive: np.ndarray, add_up: Callable[[Callable], np.ndarray], steps: int = 10, decay: float = DECAY) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; `add_up` sums a function of the unlabelled rows.

    With logistic loss the risk is convex: the unlabelled rows' loss as bad ones, less the
    class prior times the positives' mean score. Newton's method needs few passes over the
    corpus. Where a step makes the risk of bad documents negative, or the whole risk larger,
    the model goes half the way back.

    The class prior is estimated from the same two samples. A first model tells positives
    from unlabelled text. Above any of its scores there can't be a smaller share of all
    text than the prior times the share of positives, so the least ratio of the two is taken.
    """
    n, *moments = add_up(lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    mean, square = np.array(moments).reshape(2, -1) / n
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3
    shape = lambda x: np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    good = shape(positive.astype(np.float64))
    ridge = np.append(np.full(len(mean), decay), 1e-9)

    def descend(theta: np.ndarray, prior: float) -> np.ndarray:
        before, least = theta, np.inf
        for _ in range(steps):

            def part(x: np.ndarray, at: np.ndarray = theta) -> np.ndarray:
                x = shape(x)
                p = _sigmoid(x @ at)
                return np.concatenate([[np.logaddexp(0, x @ at).sum()], p @ x, ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

            loss, *rest = add_up(part) / n
            slope, curve = np.array(rest[: len(theta)]), np.array(rest[len(theta) :]).reshape(len(theta), -1)
            risk = loss - prior * (good @ theta).mean() + ridge @ theta**2 / 2
            if risk > least or loss < prior * np.logaddexp(0, good @ theta).mean():
                theta = (before + theta) / 2
                continue
            before, least = theta, risk
            step = np.linalg.solve(curve + np.diag(ridge), slope - prior * good.mean(axis=0) + ridge * theta)
            theta = theta - step
            if np.abs(step).max() < 1e-3:
                break
        return before

    first = descend(np.zeros(good.shape[1]), 0.5)
    shares = np.linspace(0.5, 0.95, 10)
    cuts = np.quantile(good @ first, 1 - shares)
    above = add_up(lambda x: (shape(x) @ first >= cuts[:, None]).sum(axis=1).astype(np.float64)) / n
    theta = descend(first, float(np.clip((above / shares).min(), 0.01, 0.99)))
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]))


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth that is never learned from; false without doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_POSITIVES) -> QualityModel:
    """Learn from documents labelled good and from the whole corpus, outside the held-out fifth.

    `labels` has doc_id and quality; only those with quality 1 are used, as positives, and
    at most `most` of them, those with the least hash of their doc_id. All documents count as
    unlabelled text. Without positives or documents, every text scores 0.5.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = labels.filter(~held_out("doc_id") & (F.col("quality") == 1)).select(F.col("doc_id").alias("id"))
    chosen = known.distinct().orderBy(F.xxhash64("id"), "id").limit(most)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text", _PIECE):
            found = features(batch.column("text"))
            rows = pa.Array.from_buffers(pa.binary(found.shape[1] * 4), len(found), [None, pa.py_buffer(found.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows.cast(pa.binary())], names=["doc_id", "row"])

    texts = docs.filter(~held_out("doc_id")).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = stage_table(texts.mapInArrow(describe, "doc_id bigint, row binary"), new_run_path(spark, "features"))
    positive = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left_semi").select("row").collect()
    size = features(pa.array([""])).shape[1]
    if not positive:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    good = np.frombuffer(b"".join(row["row"] for row in positive), np.float32).reshape(-1, size)
    return fit(good, lambda part: whole_sum(rows.select("row"), part))
