"""Shared pieces of the cleaning jobs: the result of a run and the audited publish step."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecare.sources.tables import publish_tables

@dataclass
class JobResult:
    """What a cleaning run leaves behind.

    cleaned: the published table as read back; summary: (rule, n_rows) tally of rows
    found, repaired, flagged or removed; checks: (check_name, n_violations, passed)
    post-conditions recomputed on the published table; published: (register, n_rows,
    n_read_back) of the write.
    """

    cleaned: DataFrame
    summary: DataFrame
    checks: DataFrame
    published: DataFrame


def run_cleaning_job(
    spark: SparkSession,
    name: str,
    raw: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    row_rules: Mapping[str, Column],
    order: Sequence[str],
    out_root: str,
    checks: Callable[[DataFrame], DataFrame],
    grouped: Sequence[DataFrame] = (),
    reports: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Audit, clean, publish and verify one register with as few passes as possible.

    Row-level rules are counted with `observe` on the raw rows while the cleaned
    table is being written, so the audit costs no extra scan; `grouped` is an
    list of one-row aggregates of rules that need grouping (repeated ids, duplicate
    rows). 'duplicates_removed' is derived as raw_rows minus cleaned_rows; `order`
    names the rules reported, in order. The post-conditions run on the table as read
    back, and only if all hold does the new version become current. Its summary, checks
    and `reports` are written beside it, under `<out_root>/_reports/<name>`.
    """
    tag = uuid.uuid4().hex[:8]
    seen = Observation(f"raw_{tag}")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("raw_rows"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in row_rules.items()])
    check_rows: list = []

    def verify(written: DataFrame, version: str) -> None:
        check_rows.extend(checks(written).collect())
        failed = [r[0] for r in check_rows if not r[2]]
        if failed:
            raise RuntimeError(f"{name}: post-conditions failed, the previous version stays current: {', '.join(failed)}")

    published = publish_tables(spark, {name: clean(observed)}, out_root, verify)
    counts = dict(seen.get)
    pub = published.first()
    counts["cleaned_rows"] = pub["n_rows"]
    for agg in grouped:
        counts.update(agg.first().asDict())
    counts["duplicates_removed"] = counts["raw_rows"] - counts["cleaned_rows"]
    summary = spark.createDataFrame([(rule, int(counts[rule] or 0)) for rule in order], "rule string, n_rows bigint")
    check_df = spark.createDataFrame(check_rows, "check_name string, n_violations bigint, passed boolean")
    version = pub["path"].rpartition("/")[2]
    for report, df in {"summary": summary, "checks": check_df, **(reports or {})}.items():
        df.write.mode("errorifexists").parquet(f"{out_root}/_reports/{name}/{report}/{version}")
    return JobResult(spark.read.parquet(pub["path"]), summary, check_df, published.select("register", "n_rows", "n_read_back"))
