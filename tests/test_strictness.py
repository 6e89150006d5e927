"""Edge cases that must not slip through: line breaks after dates, quotes in CSV, joins without broadcasts."""

from __future__ import annotations

import pytest

from tablecare.functions.dates import read_date
from tablecare.functions.text import fold
from tablecare.jobs import cleaning, duplicates
from tablecare.operators import sketches
from tablecare.sources.schemas import COMPLAIN_RAW
from tablecare.sources.tables import publish_tables, read_published, read_raw_csv, write_raw_csv

BROADCASTS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.fixture
def without_broadcasts(spark):
    before = {key: spark.conf.get(key, None) for key in BROADCASTS}
    for key in BROADCASTS:
        spark.conf.set(key, "-1")
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_no_row_is_lost_without_broadcasts(spark, sf0001, without_broadcasts):
    raw = spark.read.parquet(f"{sf0001}/production_log.parquet").count()
    assert duplicates.number_production_duplicates(spark, sf0001).count() == raw
    card = {r["register"]: r for r in cleaning.register_scorecard(spark, sf0001).collect()}
    assert card["production_log"]["raw_rows"] == raw


@pytest.mark.parametrize("text, reads", [("2025-01-05", True), ("2025-01-05\n", False), ("2025-01-05\r\n", False), (" 2025-1-5 ", True)])
def test_a_line_break_after_a_date_does_not_read(spark, text, reads):
    df = spark.createDataFrame([(text,)], "d string")
    assert (df.select(read_date("d")).first()[0] is not None) == reads


def test_accents_fold_in_every_script(spark):
    df = spark.createDataFrame([("Άλφα",), ("Αλφα",), ("ΆΛΦΑ",)], "s string")
    assert df.select(fold("s")).distinct().count() == 1


def test_csv_keeps_quotes_commas_breaks_and_empty_texts(spark, tmp_path):
    header = ",".join(COMPLAIN_RAW.fieldNames())
    path = tmp_path / "made_up.csv"
    path.write_text(f'{header}\nC1,2025-01-05,2025-01-01,High,7,"a ""b"", c","",\nC2,,,,,"two\nlines",L1,x\n')
    got = {r["complain_id"]: r for r in read_raw_csv(spark, str(path), COMPLAIN_RAW).collect()}
    assert (got["C1"]["product_name"], got["C1"]["line_number"], got["C1"]["complain_reason"]) == ('a "b", c', "", None)
    assert (got["C2"]["product_name"], got["C2"]["complained_date"]) == ("two\nlines", None)
    write_raw_csv(read_raw_csv(spark, str(path), COMPLAIN_RAW), str(tmp_path / "again"))
    again = read_raw_csv(spark, str(tmp_path / "again"), COMPLAIN_RAW)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))


def test_estimates_count_empty_texts_and_null_once(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), (None,)], "s string")
    assert sketches.approx_distinct(df).collect()[0]["approx_distinct"] == 3
    rows = [tuple(r) for r in sketches.frequent_values(df, "s", 0.1).collect()]
    assert sorted(rows, key=str) == sorted([("", 1), ("a", 1), ("b", 1), (None, 2)], key=str)


def test_a_failed_check_leaves_the_published_version(spark, tmp_path):
    root, one, two = str(tmp_path / "published"), spark.range(3), spark.range(5)
    publish_tables(spark, {"t": one}, root)

    def refuse(df, version):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        publish_tables(spark, {"t": two}, root, refuse)
    assert read_published(spark, root, "t").count() == 3
    publish_tables(spark, {"t": two}, root)
    assert read_published(spark, root, "t").count() == 5
