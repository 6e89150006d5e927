"""Corpus operations against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablecare.llm.contamination import best_alignment, find_benchmark_items, without_benchmark_items
from tablecare.llm.elias_fano import EliasFano, encode
from tablecare.llm.graph import connected_components
from tablecare.llm.near_duplicates import near_duplicates
from tablecare.llm.packing import binary_lengths, pack_documents
from tablecare.llm.passages import remove_repeated_passages
from tablecare.llm.quality import held_out, train, whole_sum
from tablecare.llm.revisits import canonical_url, resolve_revisits
from tablecare.llm.sharding import balanced_shards
from tablecare.llm.suffix_index import remove_repeated_strings
from tablecare.llm.token_files import fetch_documents, read_token_files, write_token_files
from tablecare.llm.tokens import word_encoder
from tablecare.llm.vector_search import top_k
from tablecare.llm.windows import Units, match_contexts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# A column that every operation also uses as a name of its own.
SCHEMA = "doc_id bigint, text string, node bigint, spans string, size int"


def _texts(seed: int) -> list[tuple]:
    """Random texts that share passages, with copies, near copies, a NULL, blanks, a long text and no id."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "naïve", "它", "A", "b."]
    line = lambda n: [r.choice(vocabulary) for _ in range(n)]
    shared = [line(30) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One"]
    for _ in range(40):
        words = line(r.randint(0, 40)) + r.choice(shared)[r.randint(0, 12):] + line(r.randint(0, 30))
        texts.append(r.choice([" ", "  ", "\n"]).join(words))
        if r.random() < 0.5:
            near = list(words)
            near[r.randrange(len(near))] = "edited"
            texts.append(" ".join(near))
        if r.random() < 0.3:
            texts.append(texts[-1])
    texts.append(" ".join(line(6000)))
    rows = [(i, t, 7, "x", 1) for i, t in enumerate(texts)]
    r.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return _texts(1)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("size, block", [(2, 256), (5, 2)])
def test_near_duplicates(docs, rows, size, block):
    sets = {}
    for i, text, *_ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        n = min(size, len(words))
        sets[i] = frozenset(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else frozenset()
    want = {(i, len(sets[i]), c, i == c) for i, c in _components(sets, 80).items()}
    assert {tuple(r) for r in near_duplicates(docs, size, block=block).collect()} == want


def test_near_duplicates_without_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, "x y z"), (4, None)], "doc_id bigint, text string")
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(df).collect()}
    assert got == {(None, 3, False), (3, 3, True), (None, None, True), (4, 4, True)}


def _uncovered(units: list, width: int, counts: Counter) -> list[bool]:
    gone = [False] * len(units)
    for i in range(len(units) - width + 1):
        if counts[tuple(units[i : i + width])] > 1:
            gone[i : i + width] = [True] * width
    return gone


def _windows(all_units, width: int) -> Counter:
    return Counter(tuple(u[i : i + width]) for u in all_units for i in range(len(u) - width + 1))


@pytest.mark.parametrize("most", [1 << 14, 2])
def test_repeated_passages(docs, rows, most):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    counts = _windows(words.values(), 9)
    want = set()
    for i, w in words.items():
        gone = _uncovered(w, 9, counts)
        want.add((i, " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone)))
    assert {tuple(r) for r in remove_repeated_passages(docs, 9, most=most).collect()} == want


@pytest.mark.parametrize("batches, most", [(1, 1 << 13), (2, 2), (3, 1 << 13)])
def test_repeated_strings(docs, rows, batches, most):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    counts = _windows(data.values(), 40)
    want = set()
    for i, b in data.items():
        gone = _uncovered(b, 40, counts)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.add((i, bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), runs, "x"))
    got = remove_repeated_strings(docs, 40, ("spans",), batches, most=most).collect()
    assert {(r[0], bytes(r[1]), *r[2:]) for r in got} == want


def test_repeated_strings_and_passages(docs, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    found = {i: list(re.finditer(rb"[^\x20\x09-\x0D]+", b)) for i, b in data.items()}
    strings, passages = _windows(data.values(), 60), _windows([[m[0] for m in w] for w in found.values()], 9)
    want = set()
    for i, b in data.items():
        gone = _uncovered(b, 60, strings)
        words = found[i]
        starts = [*(m.start() for m in words), len(b)]
        for k, repeated in enumerate(_uncovered([m[0] for m in words], 9, passages)):
            if repeated:
                gone[starts[k] : starts[k + 1]] = [True] * (starts[k + 1] - starts[k])
        want.add((i, bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone)))
    got = remove_repeated_strings(docs, 60, passage_words=9).collect()
    assert {(r[0], bytes(r[1]), *r[2:4]) for r in got} == want


def test_elias_fano():
    for values in ([], [0], [5, 5, 5], [0, 1, 2, 3, 1 << 40], np.cumsum(np.random.default_rng(1).integers(0, 900, 1000)).tolist()):
        coded = EliasFano(encode(np.array(values, np.int64)))
        assert coded.all().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_token_files_and_packing(spark, docs, rows, tmp_path):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for i, t, *_ in rows}
    write_token_files(docs, str(tmp_path / "files"), VOCABULARY, segment_ids=500)
    want, start = set(), 0
    for i in sorted(ids):
        want.add((i, start, ids[i]))
        start += len(ids[i]) // 4
    assert {(r[0], r[1], bytes(r[2])) for r in read_token_files(spark, str(tmp_path / "files")).collect()} == want
    some = sorted(ids)[::3]
    fetched = fetch_documents(spark, str(tmp_path / "files"), [*some, -5, 10**12]).collect()
    assert sorted((r[0], r[1], bytes(r[2])) for r in fetched) == sorted(row for row in want if row[0] in some)
    assert fetch_documents(spark, str(tmp_path / "files"), []).count() == 0
    pieces = pack_documents(docs, VOCABULARY, longest=64).collect()
    assert sorted(p["sequence_id"] for p in pieces) == list(range(len(pieces)))
    again: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["length"] in (1, 2, 4, 8, 16, 32, 64) and len(p["ids"]) == 4 * p["length"]
        assert p["start"] * 4 == len(again.get(p["doc_id"], b""))
        again[p["doc_id"]] = again.get(p["doc_id"], b"") + bytes(p["ids"])
    assert again == ids
    by_length = [p["length"] for p in sorted(pieces, key=lambda p: p["sequence_id"])]
    assert by_length == sorted(by_length, reverse=True)
    assert binary_lengths(11, 4) == [4, 4, 2, 1]


def test_shards(docs, rows):
    got = balanced_shards(docs, 4).collect()
    text = {i: (t or "").encode() for i, t, *_ in rows}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {(i, len(b) + 16, zlib.crc32(b)) for i, b in text.items()}
    order = sorted(got, key=lambda r: r["doc_id"])
    assert [r["shard"] for r in order] == sorted(r["shard"] for r in order)
    largest, total = max(r["size"] for r in got), sum(r["size"] for r in got)
    for shard in range(4):
        members = [r for r in order if r["shard"] == shard]
        assert [r["slot"] for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 4) <= largest


def test_top_k(spark):
    r = random.Random(2)
    rows = [(i, [r.randint(-3, 3) for _ in range(r.choice([4, 4, 3]))]) for i in range(60)] + [(90, None), (None, [1]), (80, [1, None])]
    df = spark.createDataFrame(rows, "vec_id bigint, weights array<int>")
    want = set()
    good = [(i, w) for i, w in rows if i is not None and w is not None and None not in w]
    for i, w in good:
        if i % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(w, v)), j) for j, v in good if j != i)[:7]
            want |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    assert {tuple(x) for x in top_k(df, "vec_id % 10 = 0", 7).collect()} == want


def test_alignment_and_benchmark_search(spark):
    assert best_alignment(np.array([1, 2, 3]), np.array([9, 1, 3, 9])) == (1, 1, 3)
    r = random.Random(3)
    words = [f"v{i}" for i in range(500)]
    item = [r.choice(words) for _ in range(40)]
    edited = item[:10] + ["other"] + item[11:30] + item[31:]
    noise = lambda: [r.choice(words) for _ in range(100)]
    texts = [noise() + item + noise(), noise() + [w.upper() for w in edited], noise(), item[:20] + noise(), []]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "short one")], "item_id bigint, text string")
    want = {(0, 1, 0, 100, 140), (1, 1, 2, 100, 139)}
    assert {tuple(x) for x in find_benchmark_items(df, items).collect()} == want
    assert {tuple(x) for x in find_benchmark_items(df, items, item_bytes=100).collect()} == want
    clean = {r["doc_id"] for r in df.collect()} - {x[0] for x in want}
    for size in (100, 1 << 20):
        assert {r["doc_id"] for r in without_benchmark_items(df, items, item_bytes=size).collect()} == clean


def test_fetching_repeated_and_unnamed_documents(spark, tmp_path):
    rows = [(None, "a"), (None, "b c"), (5, "one"), (5, "two words"), (5, None), (9, "last"), (-3, "first")]
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "files"), VOCABULARY, segment_ids=3)
    every = {(r[0], r[1], bytes(r[2])) for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    got = {(r[0], r[1], bytes(r[2])) for r in fetch_documents(spark, str(tmp_path / "files"), [5, -3, 7]).collect()}
    assert len(got) == 4 and got == {row for row in every if row[0] in (5, -3)}


def test_benchmark_search_by_length_and_place_of_the_edit(spark):
    r = random.Random(4)
    line = lambda n: [f"v{r.randrange(3000)}" for _ in range(n)]
    items, texts, want = [], [], {}
    for n in range(5, 41):
        item = line(n)
        items.append((n, " ".join(item)))
        most = n // 5
        edits = [[]] + [[p] for p in range(n)] + [sorted(r.sample(range(1, n), most - 1) + [0]) for _ in range(10) if 1 < most and n < 28]
        for places in edits:
            for change in ([], ["other"], ["other", None]):
                text = list(item)
                for p in reversed(places):
                    text[p : p + 1] = [x or item[p] for x in change]
                want[len(texts), n] = len(places)
                texts.append((len(texts), " ".join(line(9) + text + line(9))))
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = find_benchmark_items(df, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    got = {(x["doc_id"], x["item_id"]): x["edits"] for x in found}
    assert set(got) == set(want)
    assert all(got[k] <= want[k] for k in want)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = train(documents, labels)
    scored = documents.join(labels, "doc_id").filter(held_out("doc_id")).select("quality", model.score("text").alias("score")).collect()
    good, bad = ([r["score"] for r in scored if r["quality"] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    assert sum(g >= 0.3 for g in good) > 0.97 * len(good)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string").select(model.score("text")).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_revisits(spark):
    at = lambda day: f"2025-01-{day:02d} 00:00:00"
    tag = lambda value: [("ETag", value), ("X-Own", "1")]
    rows = [
        (1, "http://www.Made-Up.example/a/#x", at(1), "response", 200, tag('"v1"'), "first"),
        (2, "https://made-up.example:443/a", at(5), "response", 200, tag('"v2"'), "second"),
        (3, "http://made-up.example/a", at(3), "revisit", 304, [("etag", 'W/"v1"'), ("X-Own", "2")], None),
        (4, "http://made-up.example/a", at(9), "revisit", 304, tag('"v1"'), None),
        (5, "http://made-up.example/a?q", at(9), "revisit", 304, tag('"v1"'), None),
        (6, None, None, "revisit", 304, None, None),
        (7, "http://made-up.example/a", at(9), "revisit", 304, None, None),
    ]
    df = spark.createDataFrame(
        rows, "record_id bigint, url string, at string, kind string, status int, headers array<struct<name:string,value:string>>, body string"
    ).withColumn("captured_at", F.to_timestamp("at"))
    got = {r["record_id"]: r for r in resolve_revisits(df).collect()}
    assert {i: (r["outcome"], r["source_id"], r["body"]) for i, r in got.items()} == {
        1: ("full", 1, "first"), 2: ("full", 2, "second"), 3: ("resolved", 1, "first"), 4: ("changed", None, None),
        5: ("missing", None, None), 6: ("missing", None, None), 7: ("unverified", None, None),
    }
    assert sorted(map(tuple, got[3]["headers"])) == [("X-Own", "1"), ("etag", 'W/"v1"')]
    assert df.select(canonical_url("url")).first()[0] == "made-up.example/a"


def test_components(spark):
    edges = [(i + 1, i) for i in range(30)] + [(50, 60), (60, 70), (80, 80), (None, 1)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "high bigint, low bigint")).collect()}
    assert got == {(i, 0) for i in range(1, 31)} | {(60, 50), (70, 50)}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(none, str(tmp_path / "none"), VOCABULARY)
    items = none.withColumnRenamed("doc_id", "item_id")
    results = [
        near_duplicates(none), remove_repeated_passages(none), remove_repeated_strings(none), balanced_shards(none, 3),
        pack_documents(none, VOCABULARY), read_token_files(spark, str(tmp_path / "none")), find_benchmark_items(none, items),
        top_k(spark.createDataFrame([], "vec_id bigint, weights array<int>"), "true"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert train(none, spark.createDataFrame([], "doc_id bigint, quality int")).predict(np.zeros((1, 1)))[0] == 0.5


def test_pipeline_handles_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs.unionByName(docs.limit(1)), odd_dir).cache()
        assert docs.count() > 0, name
        assert docs.columns == columns or name == "packing"


def test_pipeline_keeps_one_of_repeated_rows(spark, tmp_path):
    r = random.Random(8)
    text = lambda: " ".join(f"w{r.randrange(9000)}" for _ in range(120))
    repeated, unnamed, half_named, single = (text() for _ in range(4))
    texts = [(5, repeated), (5, repeated), (None, unnamed), (None, unnamed), (None, half_named), (7, half_named), (8, half_named), (9, single)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in texts], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, text())], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near duplicates", "repeated strings", "benchmark items"):
        docs = stages[name](spark, docs, str(tmp_path))
    got = sorted(((x["doc_id"], x["text"]) for x in docs.collect()), key=str)
    assert got == sorted([(5, repeated), (None, unnamed), (7, half_named), (9, single)], key=str)


def test_pipeline_removes_short_repeated_passages(spark):
    r = random.Random(9)
    line = lambda n: " ".join(f"w{r.randrange(900)}" for _ in range(n))
    passage, parts = line(55), [(line(80), line(80)) for _ in range(3)]
    assert len(passage) < 400
    texts = [f"{parts[0][0]}\n{passage}\n{parts[0][1]}", f"{parts[1][0]} {passage}  {parts[1][1]}", "  ".join(parts[2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = dict(map(tuple, corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()))
    assert got == {0: "\n".join(parts[0]), 1: " ".join(parts[1]), 2: texts[2]}


def test_pipeline_drops_benchmark_items_without_doc_id(spark, tmp_path):
    item = " ".join(f"v{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"before {item} after"), (None, "clean"), (2, item), (2, "also clean"), (3, None)], "doc_id bigint, text string")
    got = corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, "clean"), (2, "also clean"), (3, None)], key=str)


def test_quality_learns_from_every_unlabelled_document(spark):
    # Made-up texts: every sum over the corpus must see all rows, however they are dealt.
    rows = spark.range(5000).select(F.lit(np.float32(2).tobytes() * 2).alias("row")).repartition(9)
    assert whole_sum(rows, lambda x: np.array([len(x), x.sum()], float)).tolist() == [5000.0, 20000.0]


def test_clashing_columns(spark):
    # Made-up documents with columns that the operations use as names of their own.
    texts = [(i, "word " * (i % 7 + 3) + str(i), i, True, 1) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, id bigint, good boolean, row bigint")
    model = train(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert docs.select(model.score("text")).count() == 40


def test_other_vocabularies_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "  Two  words,\n\nand More "
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert word_encoder(path)(text.encode(), 1).tolist() == [*want, 1]


def test_alignment_far_into_long_texts():
    # A text of more than 2^18 words, with the item at its end and one word replaced.
    text = np.arange(300_000)
    item = text[-5:].copy()
    item[2] = -1
    assert best_alignment(item, text) == (1, 299_995, 300_000)


def test_repeated_windows_do_not_depend_on_how_many_are_compared_at_once(spark):
    # Made-up contexts in 30 groups; in each group the first two share a passage.
    r = random.Random(8)
    rows = []
    for group in range(30):
        shared = bytes(r.choices(range(97, 123), k=40))
        for k in range(r.randint(2, 9)):
            text = bytes(r.choices(range(97, 123), k=20)) + (b"%d%b%d" % (k, shared, k) if k < 2 else b"") + bytes(r.choices(range(97, 123), k=20))
            rows.append((group, group * 10 + k, 0, 0, 1, 1, text))
    ddl = "grp bigint, doc_key bigint, text_key int, low int, n int, groups int, context binary"
    contexts, scheme = spark.createDataFrame(rows, ddl), Units(25, 12, words=False)
    found = [sorted(map(tuple, match_contexts(contexts, scheme, size).collect())) for size in (1, 7, 10_000)]
    assert found[0] == found[1] == found[2] == sorted((g * 10 + k, 0, 21, 36) for g in range(30) for k in (0, 1))
