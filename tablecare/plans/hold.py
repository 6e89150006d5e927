"""Hold register job: flag doubtful hold dates, type the other dates, tidy ids and text.

Hold dates keep their text: a slash only becomes a hyphen, because day and month
order is unknown, and dates that do not read year first are flagged 'Unclear'
instead of guessed. Every row is kept and durations are never edited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date, to_date_checked
from tablecare.functions.text import fold, normalize_id
from tablecare.operators import audit, duplicates, repair, review, spelling
from tablecare.plans.common import JobResult, run_cleaning_job
from tablecare.plans.summary import count_true, to_rules
from tablecare.sources.tables import work_dir
from tablecare.sources.schemas import HOLD_CLEAN

COLUMNS = HOLD_CLEAN.names
KEY_COLUMNS = ["hold_id", "product_id", "hold_date", "hold_qty"]


def hyphenated(c: str = "hold_date") -> Column:
    """Hold date text with every '/' replaced by '-', nothing reordered."""
    return F.replace(F.col(c), F.lit("/"), F.lit("-"))


def hold_date_read(c: str = "hold_date") -> Column:
    """The hold date as a date when its hyphenated text reads year first, else NULL."""
    return read_date(hyphenated(c), ISO)


def duration_disagrees(hold_date: Column, close: Column, stored: Column) -> Column:
    """Close date minus hold date differs from the stored duration (NULL when unknown)."""
    return F.datediff(close, hold_date) != stored


def clean_hold_register(
    raw: DataFrame, on_error: str = "raise", suggestions: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The cleaned hold register, one row per input row.

    `suggestions` are the accepted (name, suggestion) spelling pairs; by default the
    ones that suggest_spellings finds in the same table. `keep` names other columns to
    pass on.
    """
    if suggestions is None:
        suggestions = spelling.suggest_spellings(raw, "name")
    df = raw.withColumn("hold_date", hyphenated("hold_date"))
    df = repair.flag_date_validity(df, "hold_date", "hold_date_validation", ISO)
    df = repair.convert_to_date(df, ["production_date", "hold_close_date"], ISO, on_error)
    df = repair.normalize_id(df, "hold_id")
    df = repair.replace_values(df, "name", suggestions)
    df = repair.trim_text(df, ["product_name", "hold_reason"])
    df = repair.flag_duration_mismatch(
        df, "hold_date_validation", read_date("hold_date", ISO), F.col("hold_close_date"), "hold_duration_days"
    )
    return df.select(*COLUMNS, *keep)


def duration_mismatches(raw: DataFrame) -> DataFrame:
    """Raw holds whose recomputed duration is NULL or differs from the stored one."""
    df = raw.select("hold_id", hyphenated("hold_date").alias("hold_date"), "hold_close_date", "hold_duration_days")
    return audit.find_duration_mismatches(
        df, read_date("hold_date", ISO), read_date("hold_close_date", ISO), "hold_duration_days"
    ).withColumn("calculated_duration", F.col("calculated_duration").cast("int"))


def valid_duration_recheck(cleaned: DataFrame) -> DataFrame:
    """Cleaned 'Valid' rows whose known duration still disagrees with the dates: must be empty."""
    return cleaned.filter(
        (F.col("hold_date_validation") == "Valid")
        & F.col("hold_close_date").isNotNull()
        & F.col("hold_duration_days").isNotNull()
        & duration_disagrees(read_date("hold_date", ISO), F.col("hold_close_date"), F.col("hold_duration_days"))
    ).select("hold_id", "hold_date", "hold_close_date", "hold_duration_days", "hold_date_validation")


def audit_hold_register(raw: DataFrame) -> dict[str, DataFrame]:
    """Named audits of the raw register, in the order the job runs them."""
    hyph = raw.withColumn("hold_date", hyphenated("hold_date"))
    return {
        "key_nulls": audit.find_nulls(raw, KEY_COLUMNS),
        "zeros": audit.find_zeros(raw, ["product_id", "hold_qty", "hold_duration_days"]),
        "negative_qty": audit.find_negatives(raw, "hold_qty"),
        "slash_dates": audit.find_like(raw, "hold_date", "%/%"),
        "not_year_first": audit.find_bad_shape(hyph, "hold_date", "____-%").select("hold_id", "hold_date"),
        "unreadable_production_dates": audit.find_unparseable_dates(raw, "production_date"),
        "unreadable_close_dates": audit.find_unparseable_dates(raw, "hold_close_date"),
        "repeated_ids": duplicates.repeated_ids(raw, normalize_id("hold_id")),
        "surplus_id_rows": duplicates.find_duplicate_keys(raw.withColumn("hold_id", normalize_id("hold_id")), ["hold_id"]),
        "classified_ids": duplicates.classify_repeated_ids(
            raw.withColumn("hold_id", normalize_id("hold_id")), "hold_id"
        ),
        "name_suggestions": spelling.suggest_spellings(raw, "name"),
        "product_name_conflicts": review.find_dependency_violations(raw, "product_id", "product_name"),
        "null_or_negative_duration": audit.find_null_or_negative(raw, "hold_duration_days"),
        "duration_mismatches": duration_mismatches(raw),
    }


def hold_rules() -> dict[str, Column]:
    """Row-level rules of the hold job, over raw columns."""
    hold_date = hold_date_read("hold_date")
    close = read_date("hold_close_date", ISO)
    stored = F.col("hold_duration_days")
    return {
        "key_nulls": audit.is_null_any(KEY_COLUMNS),
        "zeros": (F.col("product_id") == 0) | (F.col("hold_qty") == 0) | (stored == 0),
        "negative_qty": F.col("hold_qty") < 0,
        "null_or_negative_duration": stored.isNull() | (stored < 0),
        "slash_dates": F.col("hold_date").contains("/"),
        "unclear_by_format": hold_date.isNull(),
        "unclear_by_duration": hold_date.isNotNull() & duration_disagrees(hold_date, close, stored),
    }


def hold_grouped(raw: DataFrame, suggestions: DataFrame) -> list[DataFrame]:
    """One-row aggregates of the rules that need grouping or the spelling pairs."""
    keys = suggestions.select(fold("name").alias("_sk")).distinct()
    flagged = raw.join(keys, fold(raw["name"]) == F.col("_sk"), "left")
    per_row = flagged.agg(
        count_true(F.col("_sk").isNotNull()).alias("names_replaced"),
    ).crossJoin(duplicates.count_surplus(raw, fold(normalize_id("hold_id")), name="repeated_id_surplus"))
    conflicts = review.find_dependency_violations(raw, "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("product_name_conflicts")
    )
    return [per_row, conflicts]


SUMMARY_ORDER = [
    "raw_rows", "key_nulls", "zeros", "negative_qty", "null_or_negative_duration", "slash_dates",
    "unclear_by_format", "unclear_by_duration", "names_replaced", "repeated_id_surplus",
    "product_name_conflicts", "cleaned_rows",
]


def hold_summary(raw: DataFrame, suggestions: DataFrame | None = None) -> DataFrame:
    """(rule, n_rows) tally of the hold job: one pass over the rows plus the name conflicts."""
    if suggestions is None:
        suggestions = spelling.suggest_spellings(raw, "name")
    per_row, conflicts = hold_grouped(raw, suggestions)
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), *[count_true(c).alias(k) for k, c in hold_rules().items()]
    )
    parts = [to_rules(wide, SUMMARY_ORDER[:8]), to_rules(per_row, SUMMARY_ORDER[8:10]),
             to_rules(conflicts, ["product_name_conflicts"]), to_rules(wide.select(F.col("raw_rows").alias("cleaned_rows")), ["cleaned_rows"])]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hold_checks(cleaned: DataFrame) -> DataFrame:
    return review.verify_checks(
        {
            "hold_valid_durations_agree": valid_duration_recheck(cleaned),
            "hold_ids_normalized": cleaned.filter(F.col("hold_id") != normalize_id("hold_id")),
        }
    )


def unclear_holds(cleaned: DataFrame) -> DataFrame:
    """Cleaned holds marked 'Unclear', with the cause: 'format' or 'duration'."""
    cause = F.when(read_date("hold_date", ISO).isNull(), F.lit("format")).otherwise(F.lit("duration"))
    return cleaned.filter(F.col("hold_date_validation") == "Unclear").select(
        "hold_id", "hold_date", "hold_close_date", "hold_duration_days", cause.alias("cause")
    )


def run_hold_job(spark: SparkSession, raw: DataFrame, out_root: str) -> JobResult:
    """Audit, clean and publish the hold register, then verify the published table.

    The spelling suggestions feed both the name fix and the tally, so they are
    computed once and checkpointed (one small row per suggested name).
    """
    work_dir(spark)
    suggestions = spelling.suggest_spellings(raw, "name").checkpoint(eager=True)
    return run_cleaning_job(
        spark, "hold_register", raw, lambda df: clean_hold_register(df, "raise", suggestions), hold_rules(),
        SUMMARY_ORDER, out_root, hold_checks, hold_grouped(raw, suggestions),
    )


def id_key() -> Column:
    """What holds and their updates are matched by: the normalized id, ignoring case and accents."""
    return fold(normalize_id("hold_id"))


def apply_updates(cleaned: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply later updates of holds to the cleaned hold table.

    `updates` has update_id (rising), hold_id, hold_close_date and hold_duration_days. The
    latest update of a hold sets both values, also to NULL: a hold without a close date is
    open again. The duration check then runs again, so a flag can only go from 'Valid' to
    'Unclear'. All rows are kept.

    Ids are reused. An update is applied where all rows with its id name one hold, the same
    hold date, product and quantity; which of several holds is meant can't be told, so those
    keep their values, and `unapplied_updates` lists the updates left over.
    """
    state = F.struct(F.col("hold_close_date").cast("date").alias("close"), F.col("hold_duration_days").cast("int").alias("days"))
    latest = updates.groupBy(id_key().alias("_key")).agg(F.max_by(state, "update_id").alias("_latest"))
    latest = latest.join(_single_holds(cleaned), "_key", "left_semi")
    joined = cleaned.join(latest, id_key() == F.col("_key"), "left")
    value = lambda new, old: F.when(F.col("_latest").isNull(), F.col(old)).otherwise(F.col(f"_latest.{new}"))
    updated = joined.withColumns({"hold_close_date": value("close", "hold_close_date"), "hold_duration_days": value("days", "hold_duration_days")})
    return repair.flag_duration_mismatch(
        updated, "hold_date_validation", read_date("hold_date", ISO), F.col("hold_close_date"), "hold_duration_days"
    ).select(*COLUMNS)


def _single_holds(cleaned: DataFrame) -> DataFrame:
    """Keys of the ids whose rows all name one hold."""
    named = F.struct("hold_date", "product_id", "hold_qty")
    ends = cleaned.filter("hold_id is not null").groupBy(id_key().alias("_key")).agg(F.min(named).alias("_a"), F.max(named).alias("_b"))
    return ends.filter(F.col("_a").eqNullSafe(F.col("_b"))).select("_key")


def unapplied_updates(cleaned: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates without an id, with an unknown one, or with one that several holds share."""
    return updates.join(_single_holds(cleaned), id_key() == F.col("_key"), "left_anti")


def version_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of each hold: what the register says, then what each later update made of it.

    Covers the holds whose non-null id no other raw row has. An update that changes neither
    the close date nor the duration makes no version. Columns: hold_id, version (from 0),
    update_id (NULL for version 0), replaced_by (the update that ended it; NULL for the
    current version), hold_close_date and hold_duration_days.

    A version equals the state before it exactly if the update's own predecessor does, as
    skipped updates change nothing; so one ordered pass over a hold's updates is enough.
    """
    close = to_date_checked("hold_close_date")
    holds = raw.withColumn("close", close).filter("hold_id is not null").groupBy(id_key().alias("_key")).agg(
        F.count(F.lit(1)).alias("n"), F.min(normalize_id("hold_id")).alias("hold_id"), F.min("close").alias("close"),
        F.min("hold_duration_days").alias("days"),
    ).filter("n = 1")
    later = updates.select(
        id_key().alias("_key"), "update_id", F.col("hold_close_date").cast("date").alias("close"), F.col("hold_duration_days").alias("days")
    )
    columns = ["_key", "hold_id", "update_id", "close", "days"]
    first = holds.withColumn("update_id", F.lit(None).cast("bigint"))
    states = first.select(columns).union(later.join(holds.select("_key", "hold_id"), "_key").select(columns))
    order = Window.partitionBy("_key").orderBy(F.col("update_id").asc_nulls_first())
    same = F.lag("close").over(order).eqNullSafe(F.col("close")) & F.lag("days").over(order).eqNullSafe(F.col("days"))
    versions = states.withColumn("same", same).filter("update_id is null or not same")
    return versions.select(
        "hold_id", (F.row_number().over(order) - 1).alias("version"), "update_id", F.lead("update_id").over(order).alias("replaced_by"),
        F.col("close").alias("hold_close_date"), F.col("days").alias("hold_duration_days"),
    )
