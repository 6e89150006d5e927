"""Physical plans: narrow jobs stay narrow, nothing runs in Python, scans are pruned and filtered."""

from __future__ import annotations

from tablecare.jobs import audits, cleaning, repairs, tracing
from tablecare.operators import duplicates as operators
from tablecare.plans import complaint, downtime, production
from tablecare.sources.tables import read_register


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_jobs_do_not_shuffle(spark, sf0001):
    for name, clean in [
        ("downtime_register", downtime.clean_downtime_register),
        ("complain_register", complaint.clean_complain_register),
    ]:
        plan = plan_of(clean(read_register(spark, sf0001, name)))
        assert "Exchange" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_production_dedupe_groups_only_possible_copies(spark, sf0001):
    plan = plan_of(production.clean_production_log(read_register(spark, sf0001, "production_log")))
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(_h" in plan
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
    assert plan.count("SortAggregate") == 2


def test_scorecard_reads_each_register_a_few_times(spark, sf0001):
    plan = plan_of(cleaning.register_scorecard(spark, sf0001))
    for register in ("production_log", "downtime_register", "hold_register", "complain_register"):
        assert plan.count(f"{sf0001}/{register}.parquet") <= 8, register


def test_audit_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(audits.production_zero_audit(spark, sf0001))
    assert "PushedFilters: [Or(EqualTo(product_id,0),EqualTo(production_volume,0.0))]" in plan
    plan = plan_of(audits.hold_duration_null_or_negative(spark, sf0001))
    assert "IsNull(hold_duration_days)" in plan


def test_projections_are_pruned(spark, sf0001):
    plan = plan_of(audits.hold_dates_not_year_first(spark, sf0001))
    assert "ReadSchema: struct<hold_id:string,hold_date:string>" in plan
    plan = plan_of(repairs.standardize_complain_categories(spark, sf0001))
    assert "ReadSchema: struct<complain_id:string,complain_category:string>" in plan


def test_partitions_of_a_traced_log_grow_with_its_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 100)
    plan = plan_of(tracing.trace_complained_batches(spark, sf0001))
    assert "80), REPARTITION_BY_NUM" in plan


def test_cleaned_holds_are_not_shuffled(spark, sf0001):
    plan = plan_of(cleaning.cleaned_registers(spark, sf0001)["hold_register"])
    # Only the few suggested names are gathered, and then sent to the holds.
    assert plan.count("hold_register.parquet") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_an_increment_is_shuffled_once_with_the_rows_it_may_repeat(spark, sf0001):
    raw = read_register(spark, sf0001, "production_log")
    plan = plan_of(production.increment_rows(production.standardize_production_log(raw), raw))
    assert plan.count("Exchange") == 1 and "Join" not in plan
