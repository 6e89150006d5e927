"""Edge cases of the operators on small rows built here; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.labels import complaint_category, complaint_line, downtime_line, production_line
from tablecare.functions.text import fold, fold_text
from tablecare.operators import audit, duplicates, repair, review, spelling
from tablecare.plans import downtime, hold, production
from tablecare.sources.schemas import PRODUCTION_RAW
from tablecare.sources.tables import read_register
from tablecare.streaming import read_register_stream, start_dedupe_production


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Líne 1",), ("LINE 1",), ("Line 1 ",), (None,)], "s string")
    assert rows(df.select(fold("s"))) == [("line 1",), ("line 1",), ("line 1 ",), (None,)]
    assert fold_text("Líne 1") == "line 1"


def test_find_nulls_ignores_empty_string(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "s string")
    assert audit.find_nulls(df).count() == 1


def test_bad_shape(spark):
    df = spark.createDataFrame([("05-01-2025",), ("1-12-2025",), (None,)], "d string")
    assert rows(audit.find_bad_shape(df, "d", "____-%")) == [("05-01-2025",)]


def test_unparseable_dates(spark):
    ok = ["2025-1-5", "2025-01-05 "]
    bad = ["2025-02-30", "25-01-05", "2025-01-05 x", None]
    df = spark.createDataFrame([(v,) for v in ok + bad], "d string")
    assert sorted(rows(audit.find_unparseable_dates(df, "d")), key=str) == sorted([(v,) for v in bad], key=str)


def test_bad_length_counts_bytes(spark):
    df = spark.createDataFrame([("C12345",), ("C1234",), ("C1234é",), (None,)], "id string")
    assert sorted(rows(audit.find_bad_length(df, "id", 6))) == [("C1234",), ("C1234é",)]


def test_chronology(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(d(2025, 1, 4), d(2025, 1, 5)), (d(2025, 1, 5), d(2025, 1, 5)), (None, d(2025, 1, 5))],
        "complained date, produced date",
    )
    out = audit.find_chronology_violations(df, F.col("produced"), F.col("complained"))
    assert rows(out) == [(d(2025, 1, 4), d(2025, 1, 5))]


def test_update_and_delete_keep_rows_on_null_condition(spark):
    df = spark.createDataFrame([(1, None), (2, True), (3, False)], "x int, c boolean")
    upd = repair.update_where(df, "x", F.lit(0), F.col("c"))
    assert sorted(rows(upd, "x")) == [(0,), (1,), (3,)]
    assert sorted(rows(repair.delete_where(df, F.col("c")), "x")) == [(1,), (3,)]


def test_fix_negative_sign(spark):
    df = spark.createDataFrame([(-12,), (0,), (None,)], "d int")
    assert rows(repair.fix_negative_sign(df, "d")) == [(12,), (0,), (None,)]


def test_reformat_dates(spark):
    df = spark.createDataFrame([("05/01/2025",), ("5/1/2025",), ("2025-01-05",), (None,)], "d string")
    assert rows(repair.reformat_dates(df, "d")) == [("2025-01-05",)] * 3 + [(None,)]


def test_reformat_and_convert_raise_on_unreadable(spark):
    df = spark.createDataFrame([("01/13/2025",)], "d string")
    with pytest.raises(Exception, match="unreadable"):
        repair.reformat_dates(df, "d").collect()
    assert rows(repair.reformat_dates(df, "d", on_error="null")) == [(None,)]
    bad = spark.createDataFrame([("2025-13-01",), (None,)], "d string")
    with pytest.raises(Exception, match="unreadable"):
        repair.convert_to_date(bad, ["d"]).collect()
    assert rows(repair.convert_to_date(bad, ["d"], on_error="null")) == [(None,), (None,)]


def test_separator_and_validity(spark):
    df = spark.createDataFrame([("2025/01/05",), ("05/01/2025",), (None,), ("2025-02-29",)], "d string")
    out = repair.flag_date_validity(repair.unify_date_separator(df, "d"), "d", "v")
    assert rows(out) == [
        ("2025-01-05", "Valid"), ("05-01-2025", "Unclear"), (None, "Unclear"), ("2025-02-29", "Unclear")
    ]


def test_line_rules_per_register(spark):
    df = spark.createDataFrame([(" l2 ",), ("Line1",), (None,), ("Líne 1",), (" L2",), ("l1",), ("LINE 3",)], "s string")
    got = rows(df.select(production_line("s"), downtime_line("s"), complaint_line("s")))
    assert got == [
        ("Line 2", "l2", "L2"),
        ("Line1", "Line 1", "LINE1"),
        (None, None, None),
        ("Line 1", "Line 1", "Line 1"),
        ("Line 2", "L2", "L2"),
        ("Line 1", "Line 1", "L1"),
        ("Line 3", "Line 3", "Line 3"),
    ]


def test_complaint_categories(spark):
    df = spark.createDataFrame([(" high",), ("urgent",), ("Critical ",), ("MID",), (None,)], "c string")
    assert rows(df.select(complaint_category("c"))) == [("High",), ("URGENT",), ("CRITICAL",), ("Mid",), (None,)]


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([("\ta ",)], "s string")
    assert rows(repair.trim_text(df, ["s"])) == [("\ta",)]


def test_replace_value(spark):
    df = spark.createDataFrame([("Sara Kim",), ("sara kim",), ("Sara Kim ",)], "n string")
    assert rows(repair.replace_value(df, "n", "Sara Kim", "Sarah Kim")) == [
        ("Sarah Kim",), ("Sarah Kim",), ("Sara Kim ",)
    ]


def test_duration_audit_and_downgrade(spark):
    d = dt.date
    df = spark.createDataFrame(
        [
            ("a", d(2025, 3, 1), d(2025, 3, 4), 3),
            ("b", d(2025, 3, 1), d(2025, 3, 1), 0),
            ("c", d(2025, 3, 1), d(2025, 3, 4), 5),
            ("d", d(2025, 3, 1), None, 2),
            ("e", d(2025, 3, 1), d(2025, 3, 4), None),
        ],
        "id string, s date, e date, stored int",
    ).withColumn("flag", F.lit("Valid"))
    found = rows(audit.find_duration_mismatches(df, F.col("s"), F.col("e"), "stored"), "id")
    assert sorted(found) == [("c",), ("d",)]
    flagged = dict(rows(repair.flag_duration_mismatch(df, "flag", F.col("s"), F.col("e"), "stored"), "id", "flag"))
    assert flagged == {"a": "Valid", "b": "Valid", "c": "Unclear", "d": "Valid", "e": "Valid"}
    assert rows(audit.find_null_or_negative(df, "stored"), "id") == [("e",)]


def test_distinct_values(spark):
    df = spark.createDataFrame([("Line 1",), ("line 1",), (None,)], "s string")
    folded = sorted(rows(review.distinct_values(df, "s"), "value", "n_rows"), key=str)
    assert folded == [("Line 1", 2), (None, 1)]
    assert review.distinct_values(df, "s", exact=True).count() == 3


def test_dependency_violations_before_trim(spark):
    df = spark.createDataFrame(
        [(1, "Soup"), (1, "soup"), (1, None), (2, "Soup"), (2, "Soup ")], "pid int, name string"
    )
    assert rows(review.find_dependency_violations(df, "pid", "name")) == [(2, 2)]


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([("a", None)] * 3 + [("b", 1)], "x string, y int")
    assert duplicates.find_duplicate_rows(df).count() == 2
    assert sorted(rows(duplicates.drop_duplicate_rows(df)), key=str) == [("a", None), ("b", 1)]


def test_production_rows_collapse_after_standardizing(spark):
    raw = spark.createDataFrame(
        [("05/01/2025", "L1", "DS", 7, "Soup", 1.0), ("2025-01-05", "Line 1", "DS", 7, "Soup", 1.0)],
        PRODUCTION_RAW,
    )
    assert rows(production.clean_production_log(raw)) == [(dt.date(2025, 1, 5), "Line 1", "DS", 7, "Soup", 1.0)]


def test_dedupe_keeps_first_by_code_point(spark):
    df = spark.createDataFrame([("line 1", "ds"), ("Line 1", "ds"), ("Line 1", "DS")], "l string, s string")
    assert rows(duplicates.drop_duplicate_rows(df)) == [("Line 1", "DS")]


def test_unmatched(spark):
    d = dt.date(2025, 1, 2)
    down = spark.createDataFrame([(d, "Line 1"), (d, "line 3"), (None, "Line 3")], "date date, line_number string")
    prod = spark.createDataFrame([(d, "Line 3")], "date date, line_number string")
    out = rows(audit.find_unmatched(down, prod, ["date", "line_number"]))
    assert sorted(out, key=str) == sorted([(d, "Line 1"), (None, "Line 3")], key=str)


def test_classify_repeated_ids(spark):
    df = spark.createDataFrame(
        [("A", 1), ("a", 2), ("B", 5), ("B", 5), ("C", 1), (None, 1), (None, 1)], "id string, v int"
    )
    got = sorted(rows(duplicates.classify_repeated_ids(df, "id")))
    assert got == [("A", 2, 2, "id_collision"), ("B", 2, 1, "true_duplicate")]


def test_repeated_ids_keep_null_group(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,), (None,), ("C",)], "id string")
    assert sorted(rows(duplicates.repeated_ids(df, F.col("id"))), key=str) == sorted([("A", 2), (None, 2)], key=str)


def test_suggest_spellings(spark):
    df = spark.createDataFrame([("Anna Lee",)] * 5 + [("Ana Lee",)], "name string")
    assert rows(spelling.suggest_spellings(df, "name")) == [("Ana Lee", 1, "Anna Lee", 5)]
    tie = spark.createDataFrame([("Anna Lee",), ("Ana Lee",)], "name string")
    assert spelling.suggest_spellings(tie, "name").count() == 0


def test_suggestions_need_same_last_word(spark):
    df = spark.createDataFrame([("Ann Lee",)] * 3 + [("Ann Lea",)], "name string")
    assert spelling.suggest_spellings(df, "name").count() == 0


def test_resolve_chains(spark):
    s = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "d")], "name string, suggestion string")
    got = sorted(rows(spelling.resolve_chains(s)))
    assert got == [("a", "d", 3), ("b", "d", 2), ("c", "d", 1), ("x", "d", 1)]


def test_connected_components_match_brute_force(spark):
    words = ["soup", "soap", "snap", "slap", "bread", "breed", "bred", "tea", "cake"]
    forms = spark.createDataFrame([(w,) for w in words], "form string")
    edges = spelling.near_pairs(forms, "form").select(F.col("a_form").alias("src"), F.col("b_form").alias("dst"))
    got = dict(rows(spelling.connected_components(forms.select(F.col("form").alias("node")), edges)))

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    comp = {w: w for w in words}
    changed = True
    while changed:
        changed = False
        for a in words:
            for b in words:
                if a != b and lev(a, b) <= 1 and comp[b] < comp[a]:
                    comp[a] = comp[b]
                    changed = True
    assert got == comp


def test_assess_ambiguous_dates(spark):
    df = spark.createDataFrame(
        [("05-01-2025", "2025-01-08", 3), ("05-01-2025", "2025-01-08", 9), ("2025-01-05", "2025-01-08", 3)],
        "h string, close string, stored int",
    )
    out = review.assess_ambiguous_dates(df, "h", "close", "stored")
    assert rows(out, "verdict") == [("dmy",), ("neither",)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "x int")
    assert rows(review.column_mean(empty, "x")) == [(None,)]
    assert rows(review.column_range(empty, "x")) == [(None, None)]
    assert rows(review.verify_checks({"c": empty})) == [("c", 0, True)]
    assert rows(review.cleaning_summary(empty, {"zero": F.col("x") == 0})) == [("zero", 0)]
    raw = spark.createDataFrame([], PRODUCTION_RAW)
    assert production.clean_production_log(raw).count() == 0
    assert all(n == 0 for _, n in rows(production.production_summary(raw)))


def test_number_duplicates_spreads_hot_group(spark):
    hot = [("x", 1)] * 500 + [("X", 1)] * 3 + [("y", 2), ("y", 2), ("z", None)]
    df = spark.createDataFrame(hot, "s string, v int").repartition(7)
    df = spark.createDataFrame(df.collect(), df.schema)
    got = rows(duplicates.number_duplicates(df), "s", "v", "row_num")
    by_group: dict = {}
    for s, v, n in got:
        by_group.setdefault((s.lower(), v), []).append((s, n))
    for members in by_group.values():
        assert sorted(n for _, n in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda m: m[1])
        assert [s for s, _ in ordered] == sorted(s for s, _ in members)


def test_with_position_is_a_total_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    out = review.with_position(df, [F.col("k").asc()])
    got = sorted(rows(out, "position", "k"))
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_read_date_is_strict(spark):
    df = spark.createDataFrame([("2025-1-5",), ("20250-01-05",), ("+2025-01-05",), ("2025-01-05T00",)], "d string")
    assert rows(df.select(read_date("d", ISO))) == [(dt.date(2025, 1, 5),), (None,), (None,), (None,)]


def test_schema_of_cleaned_production(spark):
    raw = spark.createDataFrame([], PRODUCTION_RAW)
    out = production.clean_production_log(raw)
    assert isinstance(out.schema, StructType)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["date", "string", "string", "int", "string", "double"]


def test_find_duplicate_keys(spark):
    df = spark.createDataFrame([("D1", 5), ("d1", 3), ("D1", 9), ("D2", 1), (None, 1), (None, 2)], "id string, v int")
    got = sorted(rows(duplicates.find_duplicate_keys(df, ["id"])), key=str)
    assert got == sorted([("D1", 9, 2), ("d1", 3, 3), (None, 2, 2)], key=str)


def test_duration_mismatches_where(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("a", d(2025, 3, 1), d(2025, 3, 4), 5, "Valid"), ("b", d(2025, 3, 1), d(2025, 3, 4), 5, "Unclear")],
        "id string, s date, e date, stored int, flag string",
    )
    out = audit.find_duration_mismatches(df, F.col("s"), F.col("e"), "stored", where=F.col("flag") == "Valid")
    assert rows(out, "id") == [("a",)]


def test_replace_table_is_all_or_nothing(spark):
    from tablecare.sources.tables import replace_table

    spark.createDataFrame([(1,)], "x int").write.saveAsTable("replaced_copy")

    def refuse(written):
        raise RuntimeError(f"{written.count()} rows refused")

    with pytest.raises(RuntimeError, match="2 rows refused"):
        replace_table(spark, "replaced_copy", spark.createDataFrame([(2,), (3,)], "x int"), refuse)
    with pytest.raises(Exception):
        replace_table(spark, "replaced_copy", spark.createDataFrame([(2,)], "x int").select(F.raise_error(F.lit("broken")).cast("int").alias("x")))
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark, "replaced_copy", spark.createDataFrame([(2,)], "y int"))
    assert rows(spark.table("replaced_copy")) == [(1,)]
    before = {t.name for t in spark.catalog.listTables()}
    replace_table(spark, "replaced_copy", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(rows(spark.table("replaced_copy"))) == [(2,), (3,)]
    assert {t.name for t in spark.catalog.listTables()} == before


def test_dedupe_hash_prefilter_edge_cases(spark):
    # Made-up rows: NULLs in swapped positions hash alike but differ; -0.0 equals 0.0.
    df = spark.createDataFrame(
        [("a", None, 0.0), (None, "a", 0.0), ("x", "y", -0.0), ("X", "y", 0.0), ("k", "k", 1.5)] + [("h", "h", 2.0)] * 50,
        "p string, q string, v double",
    )
    unique, repeated = duplicates.split_by_key_hash(df)
    assert unique.count() + repeated.count() == df.count()
    kept = sorted(rows(duplicates.drop_duplicate_rows(df)), key=str)
    assert len(kept) == 5
    assert ("X", "y", 0.0) in kept and ("h", "h", 2.0) in kept
    assert ("a", None, 0.0) in kept and (None, "a", 0.0) in kept
    groups = rows(duplicates.duplicate_groups(df), "n_copies")
    assert sorted(groups) == [(2,), (50,)]


def test_increment_holds_only_new_rows(spark):
    # Made-up production rows; the batch repeats one row with another line alias and date layout.
    existing = production.clean_production_log(
        spark.createDataFrame(
            [("2025-01-05", "Line 1", "DS", 7, "Soup", 1.0), ("2025-01-06", None, "NS", 8, None, None)], PRODUCTION_RAW
        )
    )
    batch = spark.createDataFrame(
        [
            ("05/01/2025", "L1", "ds", 7, "SOUP", 1.0),
            ("2025-01-06", None, "NS", 8, None, None),
            ("2025-01-07", "LINE 2", "AS", 9, "Stew", 2.0),
            ("2025-01-07", "Line 2", "AS", 9, "stew", 2.0),
        ],
        PRODUCTION_RAW,
    )
    new = production.increment_rows(existing, batch)
    assert [(r[0].isoformat(), *r[1:]) for r in new.collect()] == [("2025-01-07", "Line 2", "AS", 9, "Stew", 2.0)]
    assert production.increment_rows(existing.unionByName(new), batch).isEmpty()


HOLDS = (
    "hold_id string, name string, hold_date string, production_date string, product_id int, product_name string, "
    "hold_category int, hold_qty int, hold_reason string, hold_close_date string, hold_duration_days int"
)
UPDATES = "update_id bigint, hold_id string, hold_close_date date, hold_duration_days int"


def test_hold_updates_are_applied_where_the_id_names_one_hold(spark):
    # Made-up holds: H1 is shared by two products, H2 is recorded twice, H3 is closed, and one has no id.
    holds = [("H1", 7, None, None), ("H1", 8, None, None), ("h2", 7, None, None), (" H2", 7, None, None), ("H3", 7, "2025-01-02", 1), (None, 9, None, None)]
    raw = spark.createDataFrame([(i, "Ann", "2025-01-01", None, p, "Soup", 1, 5, "seal", c, d) for i, p, c, d in holds], HOLDS)
    cleaned = hold.clean_hold_register(raw)
    day = dt.date(2025, 1, 4)
    updates = spark.createDataFrame(
        [(1, "H1", day, 3), (3, " h2", day, 3), (2, "H2", None, None), (4, "h3", None, None), (5, None, day, 3), (6, "H9", day, 3)], UPDATES
    )
    got = rows(hold.apply_updates(cleaned, updates), "hold_id", "product_id", "hold_close_date", "hold_duration_days")
    want = [("H1", 7, None, None), ("H1", 8, None, None), ("H2", 7, day, 3), ("H2", 7, day, 3), ("H3", 7, None, None), (None, 9, None, None)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(rows(hold.unapplied_updates(cleaned, updates), "update_id")) == [(1,), (5,), (6,)]


def test_version_history_skips_updates_that_change_nothing(spark):
    day = lambda n: dt.date(2025, 1, n)
    raw = spark.createDataFrame([("h1", "Ann", "2025-01-01", None, 7, "Soup", 1, 5, "seal", "2025-01-02", 1)], HOLDS)
    updates = [(9, "H1", None, None), (2, " H1", day(2), 1), (4, "H1", day(3), 2), (5, "H1", day(3), 2), (7, "h1", day(2), 1), (1, "H2", day(2), 1)]
    got = rows(hold.version_history(raw, spark.createDataFrame(updates, UPDATES)))
    assert sorted(got) == [("H1", 0, None, 4, day(2), 1), ("H1", 1, 4, 7, day(3), 2), ("H1", 2, 7, 9, day(2), 1), ("H1", 3, 9, None, None, None)]


def test_surplus_rows_of_repeated_ids(spark, tmp_path):
    # Made-up registers; one id differs only in case, and no id is one group.
    from tablecare.jobs.duplicates import repeated_id_surplus_rows
    from tablecare.sources.schemas import COMPLAIN_RAW, DOWNTIME_RAW, HOLD_RAW

    stops = [("2025-01-02", "D1", "L1", "DS", "jam", 5), ("2025-01-01", "d1", "L1", "DS", "jam", 5), ("2025-01-01", "D2", "L1", "DS", None, 1)]
    spark.createDataFrame(stops, DOWNTIME_RAW).write.parquet(f"{tmp_path}/downtime_register.parquet")
    spark.createDataFrame([], HOLD_RAW).write.parquet(f"{tmp_path}/hold_register.parquet")
    spark.createDataFrame([], COMPLAIN_RAW).write.parquet(f"{tmp_path}/complain_register.parquet")
    assert rows(repeated_id_surplus_rows(spark, str(tmp_path))) == [
        ("downtime_register", "D1", 2, "2025-01-02", "D1", "L1", "DS", "jam", 5, *[None] * 15)
    ]


def test_near_pairs_with_more_edits(spark):
    import random

    from tablecare.operators.spelling import near_pairs

    def edits(a, b):
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, line[0] = line[0], i
            for j, y in enumerate(b, 1):
                last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
        return line[-1]

    r = random.Random(4)
    words = {"", "a", "ab", "abc", "é", "xyz"} | {"".join(r.choices("abcé", k=r.randint(0, 9))) for _ in range(150)}
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for k in (1, 2, 3):
        got = {(a, b): d for a, b, d in near_pairs(df, "w", k).collect()}
        assert got == {(a, b): edits(a, b) for a in words for b in words if a != b and edits(a, b) <= k}


def test_positions_of_many_identical_rows(spark):
    from tablecare.operators.review import with_position_of_copies

    df = spark.createDataFrame([("b",)] * 25_000 + [("a",), ("c",), (None,), (None,)], "x string").repartition(4)
    got = with_position_of_copies(df, [F.col("x").asc_nulls_first()])
    assert rows(got.groupBy("x").agg(F.min("position"), F.max("position"), F.count_distinct("position")).orderBy("x")) == [
        (None, 1, 2, 2), ("a", 3, 3, 1), ("b", 4, 25_003, 25_000), ("c", 25_004, 25_004, 1)
    ]


def test_crowds_of_copies_are_counted_like_other_rows(spark, monkeypatch):
    # Made-up rows: one value on 3,000 rows in two spellings, the others twice each.
    df = spark.range(4000).selectExpr("if(id < 3000, if(id % 2 = 0, 'Jam', 'jam'), cast(id div 2 as string)) as name")
    plain = sorted(rows(duplicates.number_duplicates(df)))
    monkeypatch.setattr(duplicates, "CROWD", 500)
    numbered = duplicates.number_duplicates(df)
    assert "Union" in numbered._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(rows(numbered)) == plain
    assert sorted(n for _, n in plain)[-1] == 3000 and len(plain) == 4000
    assert sorted(rows(duplicates.duplicate_groups(df), "n_copies"))[-2:] == [(2,), (3000,)]
    assert duplicates.find_surplus_rows(df).count() == 2999 + 500


def test_distinct_spellings_are_counted_before_they_are_sorted(spark):
    # Made-up names. Aggregating text needs sorted rows, so the rows have to be counted by hash before.
    df = spark.createDataFrame([("Jam",), ("jam",), ("Jam",), ("Soup",), (None,)], "name string")
    for out in (review.distinct_values(df, "name"), spelling.spelling_groups(df, "name")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortAggregate") < plan.index("HashAggregate")
    assert sorted(rows(review.distinct_values(df, "name")), key=str) == [("Jam", 2, 3), ("Soup", 1, 1), (None, 0, 1)]


def test_tallies_do_not_collect_distinct_rows_where_they_are_read(spark, sf0001):
    tallies = {"production_log": production.production_summary, "downtime_register": downtime.downtime_summary}
    for name, tally in tallies.items():
        plan = tally(read_register(spark, sf0001, name))._jdf.queryExecution().optimizedPlan().toString()
        assert "Expand" not in plan and "distinct" not in plan.lower() and "RepartitionByExpression" in plan


def test_written_rows_are_remembered_on_disk(spark, tmp_path):
    # Made-up production row, arriving twice in different date layouts.
    arrived = [("2025-01-05", "Line 1", "DS", 7, "Soup", 1.0), ("5/1/2025", "line 1", "DS", 7, "soup", 1.0)]
    spark.createDataFrame(arrived, PRODUCTION_RAW).write.parquet(str(tmp_path / "in"))
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    stream = read_register_stream(spark, str(tmp_path / "in"), "production_log")
    start_dedupe_production(stream, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert spark.conf.get(name, None) == before


def test_rows_that_differ_only_in_a_measured_number_travel_together(spark, monkeypatch):
    # Made-up rows: 40 names with 100 volumes each, every row twice.
    df = spark.range(8000).selectExpr("concat('Jam ', id % 40) as name", "cast(id div 40 % 100 as double) as volume")
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 100)
    seen = []

    def look(gathered, crowded):
        seen.append(gathered.rdd.getNumPartitions())
        return gathered.groupBy("name").agg(F.count_distinct("_h").alias("hashes"))

    assert {n for n, in rows(duplicates.gathered(df, df.columns, look), "hashes")} == {1}
    assert seen[0] > 40
    assert {n for _, n in rows(duplicates.equal_rows(df))} == {2} and duplicates.equal_rows(df).count() == 4000
    assert duplicates.find_surplus_rows(df).count() == 4000


def test_tasks_receive_more_rows_before_they_have_to_hold_what_they_send(spark):
    assert duplicates.partitions_for(spark, 100_000) == []
    assert duplicates.partitions_for(spark, 40_000_000) == [160]
    assert duplicates.partitions_for(spark, 480_000_000) == [200]
    assert duplicates.partitions_for(spark, 600_000_000) == [240]


def test_rows_outside_crowds_are_only_sorted(spark):
    df = spark.createDataFrame([("Jam", 1.0), ("jam", 1.0), ("Jam", 1.0), ("Soup", 2.0)], "name string, volume double")
    groups = duplicates.equal_rows(df)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert sorted(rows(groups.select("first.name", "n_copies"))) == [("Jam", 3), ("Soup", 1)]


def test_rows_outside_crowds_are_numbered_where_they_are_sorted(spark):
    df = spark.createDataFrame([("jam", 1.0), ("Jam", 1.0), ("Jam", 1.0), (None, 2.0)], "name string, volume double")
    numbered = duplicates.number_duplicates(df)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan
    assert sorted(rows(numbered, "row_num", "name"), key=str) == [(1, "Jam"), (1, None), (2, "Jam"), (3, "jam")]
