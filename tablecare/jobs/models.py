"""Queries that learn from the registers: date order per source, complaint categories, volume outliers.

Their outputs are proposals and scores for review; none of them changes a register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.labels import complaint_category
from tablecare.functions.text import strip
from tablecare.operators import learning
from tablecare.plans import complaint, hold, production
from tablecare.sources.tables import new_run_path, read_register, stage_table

CATEGORIES = ("High", "Mid", "Low")


def learn_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn whether each person raising holds writes ambiguous dates day or month first.

    Evidence comes from hold dates that can only be read one way (a day above 12) or
    that only one reading reconciles with the close date and stored duration. Each
    ambiguous-layout hold gets its source's learned order and the proposed reading;
    nothing is repaired.
    """
    raw = read_register(spark, data_dir, "hold_register").withColumn("hold_date", hold.hyphenated("hold_date"))
    rows = learning.date_order_evidence(raw, "hold_date", "hold_close_date", "hold_duration_days")
    _, proposals = learning.learn_date_order(rows, F.col("name"))
    return proposals.select(
        "hold_id",
        "source",
        strip("hold_date").alias("hold_date"),
        "evidence",
        "learned_order",
        "n_dmy_evidence",
        "n_mdy_evidence",
        "proposed_date",
    )


def complaint_features():
    """The different words of the reason in lower case, and the product."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("complain_reason", F.lit(""))), r"[^\p{L}\p{N}]+"))
    named = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit("word:"), w))
    return F.concat(named, F.array(F.concat(F.lit("product:"), F.coalesce(F.col("product_id").cast("string"), F.lit("")))))


def predict_complain_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict High, Mid or Low for complaints whose category falls back to an unmapped value.

    A naive Bayes model over the words of the reason and the product learns from earlier
    complaints, whose category was settled after reading them. It so understands new
    wordings, such as what a caller says about a known fault; rare words are shrunk
    toward their overall frequency so that noise cannot outvote the others.
    """
    raw = read_register(spark, data_dir, "complain_register")
    std = raw.withColumn("category", complaint_category("complain_category"))
    triaged = spark.read.parquet(f"{data_dir.rstrip('/')}/complain_triage.parquet")
    triaged = triaged.withColumn("category", complaint_category("complain_category"))
    table, summary = learning.train_naive_bayes(triaged, "category", complaint_features(), CATEGORIES)
    targets = std.filter(complaint.category_fallback("complain_category")).withColumn(
        "_reason_key", F.lower(strip("complain_reason"))
    )
    docs = targets.select("_reason_key", "product_id", "complain_reason")
    preds = learning.predict_naive_bayes(
        docs, ["_reason_key", "product_id"], complaint_features(), table, summary, CATEGORIES
    )
    preds = preds.select(
        F.col("_reason_key").alias("_pk"), F.col("product_id").alias("_pp"), "predicted_category", "confidence"
    )
    cond = F.col("_reason_key").eqNullSafe(F.col("_pk")) & F.col("product_id").eqNullSafe(F.col("_pp"))
    return targets.join(preds, cond, "left").select(
        "complain_id",
        F.col("category").alias("complain_category"),
        "product_id",
        "complain_reason",
        "predicted_category",
        "confidence",
    )


def volume_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned production rows whose volume is unusual for their product, line and shift.

    Each row is scored against the median and median absolute deviation of its
    product on that line and shift, mixed with those of the product as a whole the
    more the smaller that group is. Rows scoring above the robust threshold are returned with their score.
    """
    cleaned = stage_table(
        production.clean_production_log(read_register(spark, data_dir, "production_log")), new_run_path(spark, "cleaned")
    )
    scored = learning.robust_outliers(
        cleaned.filter(F.col("product_id").isNotNull()),
        "production_volume",
        ["product_id", "line_number", "shift"],
        ["product_id"],
    )
    return scored.filter("is_outlier").select(
        "date", "line_number", "shift", "product_id", "product_name", "production_volume",
        F.col("expected").alias("expected_volume"), "spread", "score", "basis",
    )
