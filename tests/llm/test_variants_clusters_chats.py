"""Spelling variants, centroid clusters and chat formatting against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecare.llm.centroids import NearestCentroid, cluster_vectors
from tablecare.llm.chat import format_chats, read_chats, whole_text
from tablecare.llm.queries import chat_digests
from tablecare.llm.variants import count_words, group_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _counts(rows: list[tuple], rate: int) -> Counter:
    found: Counter = Counter()
    for doc_id, text in rows:
        for word in RUN.findall(text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if rate and h % rate == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            found[word] += 1
    return found


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def _variants(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.fixture(scope="module")
def word_rows():
    r = random.Random(5)
    stems = ["naïveté", "Señora", "kitten", "kittens", "sitten", "Mitten", "aaaaa", "aaaaaa", "aaaab", "Ünder", "x×y÷zz", "abcdf", "abcde"]
    rows = [(i, " ".join(r.choices(stems, range(1, 14), k=r.randint(0, 60)))) for i in range(60)]
    long = "z" * 90 + "é"
    odd = [(None, "kitten kitten"), (7, None), (8, ""), (9, "一二 abĀcdefg 1kitten2"), (10, f"{long} {long[1:]} {long} {long[1:]} {long}"), rows[0], rows[0]]
    return rows + odd


@pytest.mark.parametrize("rate,most", [(97, 1 << 13), (3, 4), (0, 2)])
def test_variants_equal_brute_force(spark, word_rows, rate, most):
    docs = spark.createDataFrame([(*row, 1, "x") for row in word_rows], "doc_id bigint, text string, n int, word string").repartition(4)
    counts = _counts(word_rows, rate)
    assert {r.word: r.n for r in count_words(docs, 5, rate).collect()} == {w: n for w, n in counts.items() if len(w) >= 5}
    want = _variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 2})
    got = group_variants(docs, least_count=2, typo_rate=rate, most=most)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert got.count() == len(want) and any(v[0] for v in want.values())


def test_forms_are_followed_to_the_last(spark):
    rows = [(1, " ".join(["abcde"] * 3 + ["abcdf"] * 6 + ["abcgf"] * 12 + ["abhgf"] * 24))]
    got = {r.word: r.root for r in group_variants(spark.createDataFrame(rows, "doc_id int, text string"), typo_rate=0).collect()}
    assert got == dict.fromkeys(["abcde", "abcdf", "abcgf", "abhgf"], "abhgf")


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(1, None), (2, "ab")], "doc_id int, text string")).count() == 0


def _clusters(vectors: list[tuple], k: int, rounds: int) -> set[tuple]:
    order = sorted(vectors, key=lambda v: (v[0] is None, hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    rows, centres = np.array([v for _, v in vectors]), np.array([v for _, v in order[:k]])
    apart = lambda: ((rows[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = apart().argmin(axis=1)
        for c in set(nearest.tolist()):
            centres[c] = rows[nearest == c].sum(axis=0) // (nearest == c).sum()
    nearest, least = apart().argmin(axis=1), apart().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return {(i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(vectors, nearest, least)}


@pytest.mark.parametrize("k,size", [(7, 200), (40, 12), (1, 5)])
def test_clusters_equal_brute_force(spark, k, size):
    r = random.Random(k)
    # Few different values, so that there are equal vectors and equal distances.
    vectors = [(i, [r.randint(-3, 3) for _ in range(4)]) for i in range(size)] + [(None, [9, 9, 9, 9])]
    rows = [(i, v, 0) for i, v in vectors] + [(500, None, 0), (501, [1, None, 2, 3], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, weights array<bigint>, cluster int").repartition(3)
    assert {tuple(x) for x in cluster_vectors(df, k, 3).collect()} == _clusters(vectors, k, 3)


def test_nearest_centroid_with_ties():
    r = np.random.default_rng(3)
    centres, rows = r.integers(-4, 5, (30, 3)), r.integers(-6, 7, (2000, 3))
    apart = ((rows[:, None] - centres) ** 2).sum(axis=2)
    nearest, distance = NearestCentroid(centres)(rows)
    assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_of_nothing_and_of_large_values(spark):
    schema = "vec_id bigint, weights array<bigint>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1 << 40])], schema))


# Made up for the test: texts that hold the template's own marks, some with backslashes already.
HOSTILE = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\/INST]", "<s><s>[ROLE]", "[END]", "[", "<", "\\", "[[INST]]", "</s", " ", "\n</s>\n", "[/ROLE]x[END]", "$1 \\1"]


def test_chats_are_read_back(spark):
    r = random.Random(2)
    turns = []
    for conv in range(40):
        for turn in range(r.randint(1, 9)):
            role = r.choice(["user", "assistant", "system", "tool [/ROLE]", None])
            turns.append((conv, r.choice([turn, turn, None]), role, r.choice([*HOSTILE, None, "", "Grüße"]), 1))
    turns += [turns[0], (None, 1, "user", "no id", 1)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, segments int").repartition(3)
    said: dict = {}
    for conv, turn, role, text, _ in turns:
        said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    back = {x.conv_id: x for x in read_chats(format_chats(df)).collect()}
    assert back.keys() == said.keys()
    for conv, rows in said.items():
        rows.sort()
        assert [tuple(t) for t in back[conv].turns] == [(role, text) for *_, role, text in rows]
        assert back[conv].trained == [text for *_, role, text in rows if role == "assistant"]
    digests = {x.conv_id: x for x in chat_digests(df).collect()}
    for conv, rows in said.items():
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        assert digests[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert digests[conv].n_turns == len(rows)


def test_chat_marks_loss_and_faults(spark):
    # Made-up turns: the second conversation has two answers in a row and an unknown role.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"),
        (2, 0, "assistant", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c"), (2, 3, "assistant", "d"), (2, 4, "tool", "e"), (2, 5, "user", "f"),
    ]
    df = format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    one, two = df.select("segments", "faults", whole_text().alias("written")).orderBy("conv_id").collect()
    assert one.written == "<s>[SYS] Be brief. [/SYS]<s>[INST] Hi [/INST] Hello </s><s>[INST] Bye [/INST]"
    assert [s.text for s in one.segments if s.trained] == ["Hello"] and one.faults == []
    assert two.faults == [0, 3, 4]


def test_chat_formatting_needs_no_python_workers(spark):
    df = spark.createDataFrame([(1, 1, "user", "x")], "conv_id int, turn int, role string, text string")
    plan = chat_digests(df.select("*", F.lit(1).alias("x")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert chat_digests(df.limit(0)).count() == 0
