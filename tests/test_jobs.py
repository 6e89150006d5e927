"""Full cleaning runs: tallies observed during the write match the one-pass summaries, checks pass."""

from __future__ import annotations

import pytest

from tablecare.plans import complaint, downtime, hold, production
from tablecare.sources.tables import new_run_path, read_published, read_register

JOBS = {
    "production_log": (production.run_production_job, production.production_summary, production.clean_production_log),
    "downtime_register": (downtime.run_downtime_job, downtime.downtime_summary, downtime.clean_downtime_register),
    "hold_register": (hold.run_hold_job, hold.hold_summary, hold.clean_hold_register),
    "complain_register": (complaint.run_complaint_job, complaint.complaint_summary, complaint.clean_complain_register),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_job_run(spark, sf001, name):
    run, summary, clean = JOBS[name]
    raw = read_register(spark, sf001, name)
    root = new_run_path(spark, "test-published")
    result = run(spark, raw, root)
    assert [tuple(r) for r in result.summary.collect()] == [tuple(r) for r in summary(raw).collect()]
    assert all(r["passed"] for r in result.checks.collect())
    n = result.cleaned.count()
    assert n == clean(raw).count()
    assert [tuple(r) for r in result.published.collect()] == [(name, n, n)]
    assert read_published(spark, root, name).count() == n
    assert raw.count() == read_register(spark, sf001, name).count()


def test_failed_job_publishes_nothing(spark):
    from tablecare.sources.schemas import DOWNTIME_RAW

    # Made-up rows: the second date is not a real calendar date.
    raw = spark.createDataFrame(
        [("2025-01-02", "D1", "Line 1", "DS", "Jam", 5), ("2025-02-30", "D2", "L1", "NS", "Jam", -4)], DOWNTIME_RAW
    )
    root = new_run_path(spark, "test-failed")
    with pytest.raises(Exception, match="unreadable date"):
        downtime.run_downtime_job(spark, raw, root)
    with pytest.raises(Exception):
        read_published(spark, root, "downtime_register")


@pytest.mark.parametrize(
    "name,audits",
    [
        ("production_log", production.audit_production_log),
        ("downtime_register", downtime.audit_downtime_register),
        ("hold_register", hold.audit_hold_register),
        ("complain_register", complaint.audit_complain_register),
    ],
)
def test_named_audits_run(spark, sf0001, name, audits):
    raw = read_register(spark, sf0001, name)
    found = {k: df.count() for k, df in audits(raw).items()}
    assert all(n >= 0 for n in found.values())
    if "repeated_ids" in found:
        surplus = audits(raw)["repeated_ids"].agg({"n_rows": "sum"}).first()[0] or 0
        assert found["surplus_id_rows"] == surplus - found["repeated_ids"]


def test_scorecard_agrees_with_the_other_queries(spark, sf001):
    from tablecare.jobs import audits, cleaning

    card = {r["register"]: r for r in cleaning.register_scorecard(spark, sf001).collect()}
    summaries = {
        "production_log": cleaning.production_cleaning_summary,
        "downtime_register": cleaning.downtime_cleaning_summary,
        "hold_register": cleaning.hold_cleaning_summary,
        "complain_register": cleaning.complain_cleaning_summary,
    }
    for name, fn in summaries.items():
        rules = dict((r[0], r[1]) for r in fn(spark, sf001).collect())
        row = card[name]
        assert row["raw_rows"] == rules["raw_rows"]
        assert row["cleaned_rows"] == rules["cleaned_rows"]
        assert row["removed_rows"] == row["raw_rows"] - row["cleaned_rows"]
        assert row["checks_passed"] is True
        assert 0 <= row["reported_rows"] <= row["raw_rows"]
    unclear = dict((r[0], r[1]) for r in cleaning.hold_cleaning_summary(spark, sf001).collect())
    assert card["hold_register"]["unclear_rows"] == unclear["unclear_by_format"] + unclear["unclear_by_duration"]
    single = {
        "production_log": [audits.production_null_audit, audits.production_zero_audit, audits.production_slash_dates],
        "downtime_register": [audits.downtime_null_audit, audits.downtime_zero_negative_audit],
        "hold_register": [audits.hold_null_audit, audits.hold_zero_audit, audits.hold_duration_null_or_negative,
                          audits.hold_slash_dates, audits.hold_duration_mismatches],
        "complain_register": [audits.complain_dates_with_spaces, audits.complain_id_bad_length,
                              audits.complaints_before_production],
    }
    for name, fns in single.items():
        counts = [fn(spark, sf001).count() for fn in fns]
        assert max(counts) <= card[name]["reported_rows"] <= card[name]["raw_rows"]
    assert card["production_log"]["unclear_rows"] == 0


def test_newest_published_version_wins(spark):
    from tablecare.sources.tables import publish_tables

    root = new_run_path(spark, "test-versions")
    for n in (1, 2, 3):
        publish_tables(spark, {"t": spark.range(n)}, root)
    assert read_published(spark, root, "t").count() == 3
