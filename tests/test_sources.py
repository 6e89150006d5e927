"""Staging, typed loads and CSV round trips keep raw data intact and fail loudly."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablecare.sources.schemas import DOWNTIME_RAW
from tablecare.sources.tables import (
    ingest_csv,
    load_typed_table,
    new_run_path,
    read_register,
    stage_table,
    write_raw_csv,
)


def test_stage_refuses_to_overwrite(spark, sf0001):
    raw = read_register(spark, sf0001, "hold_register")
    target = new_run_path(spark, "test-stage")
    staged = stage_table(raw, target)
    assert staged.count() == raw.count()
    assert staged.schema == raw.schema
    with pytest.raises(Exception):
        stage_table(raw, target)
    assert spark.read.parquet(target).count() == raw.count()


def test_typed_load_matches_by_position_and_stops_on_bad_values(spark):
    schema = StructType([StructField("a", StringType()), StructField("b", IntegerType())])
    good = spark.createDataFrame([("x", "1"), ("y", None)], "first string, second string")
    out = load_typed_table(good, schema, new_run_path(spark, "test-typed"))
    assert sorted((r["a"], r["b"]) for r in out.collect()) == [("x", 1), ("y", None)]
    bad = spark.createDataFrame([("x", "one")], "first string, second string")
    with pytest.raises(Exception):
        load_typed_table(bad, schema).collect()
    with pytest.raises(ValueError):
        load_typed_table(good.select("first"), schema)


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Made-up downtime rows with padding, commas, quotes and NULLs.
    rows = [
        ("2025-01-02", "D1", " Line 4 ", "DS", "Jam, then restart", 5),
        ("2025-01-03", None, "L1", "NS", 'said "stop"', None),
        (None, "D3", "line 1", None, "  padded  ", -7),
    ]
    df = spark.createDataFrame(rows, DOWNTIME_RAW)
    root = new_run_path(spark, "test-csv")
    write_raw_csv(df, f"{root}/csv")
    back = ingest_csv(spark, f"{root}/csv", DOWNTIME_RAW, f"{root}/table")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
