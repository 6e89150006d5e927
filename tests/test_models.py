"""Learned queries checked against brute-force recomputation and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tablecare.functions.labels import complaint_category
from tablecare.jobs import models
from tablecare.operators import learning
from tablecare.plans import production
from tablecare.sources.tables import read_register


def _date(text, order):
    try:
        a, b, y = (int(p) for p in text.split("-"))
        if len(text.split("-")[2]) != 4:
            return None
        d, m = (a, b) if order == "dmy" else (b, a)
        return dt.date(y, m, d)
    except (ValueError, AttributeError):
        return None


def test_learn_date_order_matches_brute_force(spark, sf001):
    got = models.learn_date_order(spark, sf001).toPandas()
    raw = read_register(spark, sf001, "hold_register").toPandas()
    evidence = []
    for _, r in raw.iterrows():
        h = r["hold_date"]
        if h is None:
            continue
        h = h.replace("/", "-").strip(" ")
        parts = h.split("-")
        if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) > 2 or len(parts[1]) > 2 or len(parts[2]) != 4:
            continue
        dmy, mdy = _date(h, "dmy"), _date(h, "mdy")
        if dmy is None and mdy is None:
            continue
        expected = None
        close = r["hold_close_date"]
        if close is not None and not pd.isna(r["hold_duration_days"]):
            try:
                y, m, d = (int(p) for p in close.strip(" ").split("-"))
                expected = dt.date(y, m, d) - dt.timedelta(days=int(r["hold_duration_days"]))
            except ValueError:
                expected = None
        if dmy and not mdy:
            ev = "dmy"
        elif mdy and not dmy:
            ev = "mdy"
        elif dmy == expected and mdy != expected:
            ev = "dmy"
        elif mdy == expected and dmy != expected:
            ev = "mdy"
        else:
            ev = None
        evidence.append((r["hold_id"], h, ev))
    assert len(got) == len(evidence)
    assert Counter((a, b, c) for a, b, c in evidence) == Counter(
        zip(got["hold_id"], got["hold_date"], got["evidence"].where(got["evidence"].notna(), None))
    )
    for _, r in got.iterrows():
        order = r["evidence"] if r["evidence"] else r["learned_order"]
        assert r["proposed_date"] == (_date(r["hold_date"], order) if order else None)


def test_category_predictor_on_held_out_complaints(spark, data_root):
    triaged = spark.read.parquet(os.path.join(data_root, "sf0.01", "complain_triage.parquet"))
    labelled = triaged.withColumn("category", complaint_category("complain_category")).filter(F.col("category").isin(*models.CATEGORIES))
    held_out = F.xxhash64("triage_id") % 5 == 0
    feats = models.complaint_features()
    table, sizes = learning.train_naive_bayes(labelled.filter(~held_out), "category", feats, models.CATEGORIES)
    test = labelled.filter(held_out)
    scored = learning.predict_naive_bayes(test, ["triage_id", "category"], feats, table, sizes, models.CATEGORIES).toPandas()
    majority = scored["category"].value_counts(normalize=True).max()
    assert len(scored) == test.count() and majority < 0.5
    assert (scored["category"] == scored["predicted_category"]).mean() > 0.85


def test_outliers_match_exact_medians(spark, sf0001):
    cleaned = production.clean_production_log(read_register(spark, sf0001, "production_log")).toPandas()
    got = models.volume_outlier_model(spark, sf0001).toPandas()
    cleaned = cleaned[cleaned["product_id"].notna()].fillna({"line_number": "none", "shift": "none"})

    def lower_median(values):
        v = sorted(values)
        return v[math.ceil(0.5 * len(v)) - 1]

    def stats(keys):
        out = {}
        for k, grp in cleaned.groupby(keys, dropna=False):
            vals = [x for x in grp["production_volume"] if not pd.isna(x)]
            if not vals:
                continue
            med = lower_median(vals)
            out[k if isinstance(k, tuple) else (k,)] = (len(vals), med, lower_median([abs(x - med) for x in vals]))
        return out

    g = stats(["product_id", "line_number", "shift"])
    f = stats(["product_id"])
    expected = set()
    for _, r in cleaned.iterrows():
        if pd.isna(r["production_volume"]):
            continue
        gs = g.get((r["product_id"], r["line_number"], r["shift"]))
        n, med, mad = gs
        share = n / (n + learning.FALLBACK_ROWS)
        _, wide_med, wide_mad = f[(r["product_id"],)]
        med, mad = share * med + (1 - share) * wide_med, share * mad + (1 - share) * wide_mad
        spread = max(mad * learning.MAD_SCALE, 1.0)
        if abs(r["production_volume"] - med) / spread > learning.OUTLIER_THRESHOLD:
            expected.add((r["date"], r["line_number"], r["shift"], r["product_id"], r["production_volume"]))
    got = got.fillna({"line_number": "none", "shift": "none"})
    found = set(zip(got["date"], got["line_number"], got["shift"], got["product_id"], got["production_volume"]))
    assert found == expected


def test_category_predictor_learns_a_real_signal(spark):
    # Made-up complaints whose category follows the reason text.
    rows = []
    for i in range(300):
        reason, cat = [("Seal was broken", "High"), ("Taste was off", "Low"), ("Label smudged", "Mid")][i % 3]
        rows.append((f"C{i:05d}", cat, i % 7, reason))
    df = spark.createDataFrame(rows, "complain_id string, category string, product_id int, complain_reason string")
    table, sizes = learning.train_naive_bayes(df, "category", models.complaint_features(), models.CATEGORIES)
    docs = df.withColumn("_k", F.lower(F.trim("complain_reason")))
    preds = learning.predict_naive_bayes(docs, ["_k", "product_id"], models.complaint_features(), table, sizes, models.CATEGORIES)
    got = docs.join(preds, ["_k", "product_id"]).select("category", "predicted_category").collect()
    assert all(r[0] == r[1] for r in got)
