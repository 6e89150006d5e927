"""Tables published by month, exported files and the log of changed values."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tablecare.jobs.tracing import CLEANING
from tablecare.operators.repair import changed_values
from tablecare.plans import production
from tablecare.sources.months import MonthlyTables
from tablecare.sources.schemas import CLEAN_SCHEMAS, PRODUCTION_RAW
from tablecare.sources.tables import read_raw_csv, read_register, write_raw_csv


def _files(root) -> dict[str, float]:
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/log/**/*.parquet", recursive=True)}


@pytest.fixture
def log(spark, tmp_path):
    rows = [(dt.date(2025, month, day), n) for month in (1, 2) for day in (1, 2) for n in (1, 1)] + [(None, 5)]
    tables = MonthlyTables(spark, str(tmp_path))
    tables.publish({"log": (spark.createDataFrame(rows, "day date, n int"), F.col("day"))})
    return tables


def test_months_are_read_and_replaced_alone(spark, log, tmp_path):
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert log.read("log").count() == 9 and log.read("log", [None]).collect() == [(None, 5)]
    assert all("_month=2025-01-01" in name for name in log.read("log", [january]).inputFiles())
    before = _files(tmp_path)
    log.replace_month("log", january, spark.createDataFrame([(dt.date(2025, 1, 9), 7)], "day date, n int"), F.col("day"))
    assert log.read("log", [january]).collect() == [(dt.date(2025, 1, 9), 7)]
    assert log.read("log", [february]).count() == 4
    assert before.items() <= _files(tmp_path).items()
    with pytest.raises(ValueError, match="given for"):
        log.replace_month("log", january, spark.createDataFrame([(february, 7)], "day date, n int"), F.col("day"))
    assert log.read("log").count() == 6


def test_failed_publishing_changes_nothing(spark, log):
    good = spark.createDataFrame([(dt.date(2025, 5, 1), 1)], "day date, n int")
    broken = good.withColumn("n", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        log.publish({"log": (good, F.col("day")), "other": (broken, F.col("day"))})
    assert log.read("log").count() == 9
    with pytest.raises(FileNotFoundError):
        log.read("other")


def test_tables_without_rows(spark, log):
    log.publish({"log": (spark.createDataFrame([], "day date, n int"), F.col("day"))})
    assert log.read("log").columns == ["day", "n"] and log.read("log").isEmpty()
    assert log.append("log", spark.createDataFrame([(None, 1)], "day date, n int"), F.col("day")) == 1
    assert log.read("log").collect() == [(None, 1)]


def test_an_increment_reads_only_its_months(spark, tmp_path):
    # Made-up rows: one is in the log already under another alias, one is new, one has no date.
    tables = MonthlyTables(spark, str(tmp_path))
    rows = [("2025-01-05", "Line 1", "DS", 7, "Soup", 1.0), ("2025-02-05", "Line 1", "DS", 7, "Soup", 1.0), (None, "L1", "DS", 7, "Soup", 1.0)]
    tables.publish({"production_log": (production.clean_production_log(spark.createDataFrame(rows, PRODUCTION_RAW)), F.col("date"))})
    for part in tables.parts():
        if part.month == dt.date(2025, 2, 1):
            for path in glob.glob(f"{part.path}/*.parquet"):
                with open(path, "wb") as file:
                    file.write(b"unreadable, as no other month may be opened")
    batch = spark.createDataFrame([("05/01/2025", "L1", "ds", 7, "SOUP", 1.0), ("2025-01-06", "L2", "DS", 7, "Soup", 2.0), rows[2]], PRODUCTION_RAW)
    assert production.merge_increment(tables, batch) == 1
    assert production.merge_increment(tables, batch) == 0


@pytest.mark.parametrize("register", CLEANING)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_lead_from_raw_to_cleaned(spark, data_root, register, folder):
    raw = read_register(spark, os.path.join(data_root, folder), register)
    log = {(c, old): new for c, old, new, _ in changed_values(raw, CLEANING[register]).collect()}
    text = lambda df: sorted((tuple(row) for row in df.select([F.col(c).cast("string") for c in raw.columns]).collect()), key=str)
    replayed = sorted((tuple(log.get((c, v), v) for c, v in zip(raw.columns, row)) for row in text(raw)), key=str)
    assert replayed == text(CLEANING[register](raw))


@pytest.mark.parametrize("register", CLEANING)
def test_exported_files_give_the_cleaned_rows(spark, data_root, register, tmp_path):
    cleaned = CLEANING[register](read_register(spark, os.path.join(data_root, "odd"), register))
    texts = [c for c, kind in cleaned.dtypes if kind == "string"]
    # Made-up values that need quotes, beside the register's own.
    odd = cleaned.limit(4).withColumns({c: F.element_at(F.array(*map(F.lit, ['a,"b"', "", " x\n y ", "\\"])), F.lit(k % 4 + 1)) for k, c in enumerate(texts)})
    whole = cleaned.union(odd)
    write_raw_csv(whole, f"{tmp_path}/csv")
    back = read_raw_csv(spark, f"{tmp_path}/csv", CLEAN_SCHEMAS[register])
    assert back.exceptAll(whole).isEmpty() and whole.exceptAll(back).isEmpty()
