"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablecare.jobs import estimates
from tablecare.plans import downtime
from tablecare.sources.schemas import REGISTERS
from tablecare.sources.tables import read_register


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {(r["register"], r["column_name"]): r["approx_distinct"] for r in estimates.approx_distinct_values(spark, data_dir).collect()}
    for reg in REGISTERS:
        raw = read_register(spark, data_dir, reg)
        exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
        for c, n in exact.items():
            est = got[(reg, c)]
            if n < 100:
                assert est == n, (reg, c, est, n)
            else:
                assert abs(est - n) <= 0.05 * n, (reg, c, est, n)


def test_quantiles_rank_within_one_percent(spark, data_dir):
    cleaned = downtime.clean_downtime_register(read_register(spark, data_dir, "downtime_register"))
    values: dict = {}
    for r in cleaned.select("line_number", "duration_minutes").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    got = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert {r["line_number"] for r in got} == {r[0] for r in cleaned.select("line_number").distinct().collect()}
    for r in got:
        vals = sorted(values.get(r["line_number"], []))
        assert r["n"] == len(vals)
        for q, name in zip(estimates.QUANTILES, ["p25", "p50", "p75", "p95", "p99"]):
            if not vals:
                assert r[name] is None
                continue
            target = math.ceil(q * len(vals))
            lo, hi = target - 0.01 * len(vals), target + 0.01 * len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and any(lo <= k <= hi for k in ranks), (r["line_number"], name)


def test_frequent_labels_bounds(spark, data_dir):
    got = {(r["register"], r["value"]): r["est_rows"] for r in estimates.approx_frequent_labels(spark, data_dir).collect()}
    for reg, col in estimates.FREQUENT_COLUMNS.items():
        raw = read_register(spark, data_dir, reg)
        n = raw.count()
        for row in raw.groupBy(col).count().collect():
            value, true = row[0], row[1]
            share = true / n
            if share >= 0.001:
                est = got[(reg, value)]
                assert true <= est <= true + 0.0005 * n
            elif share < 0.0005:
                assert (reg, value) not in got
