"""Models learned with Spark aggregations: date order per source, category prediction, volume outliers.

Each model is a small table of counts or robust statistics computed by grouping,
joined back to the rows it scores. No rows pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.dates import DAY_FIRST_DASH, ISO, MONTH_FIRST_DASH, read_date
from tablecare.functions.text import fold, strip

# Robust z-score threshold for outliers, and the MAD-to-standard-deviation factor of a normal law.
OUTLIER_THRESHOLD = 3.5
MAD_SCALE = 1.4826
# Groups with fewer rows than this fall back to the product's own statistics.
FALLBACK_ROWS = 20


def date_order_evidence(df: DataFrame, date: str, end: str, stored: str) -> DataFrame:
    """Adds dmy_date, mdy_date and `evidence`: which reading the row itself proves.

    A reading is proven when only it is a real date (a day above 12), or when only it
    agrees with `end` minus `stored` days. Only day-month-year shaped texts that do
    not read year first are kept.
    """
    h = strip(date)
    dmy, mdy = read_date(h, DAY_FIRST_DASH), read_date(h, MONTH_FIRST_DASH)
    expected = F.date_sub(read_date(end, ISO), F.col(stored))
    dmy_fits = F.coalesce(dmy == expected, F.lit(False))
    mdy_fits = F.coalesce(mdy == expected, F.lit(False))
    evidence = (
        F.when(dmy.isNotNull() & mdy.isNull(), "dmy")
        .when(mdy.isNotNull() & dmy.isNull(), "mdy")
        .when(dmy_fits & ~mdy_fits, "dmy")
        .when(mdy_fits & ~dmy_fits, "mdy")
    )
    return (
        df.filter(F.col(date).isNotNull() & read_date(date, ISO).isNull())
        .withColumns({"dmy_date": dmy, "mdy_date": mdy})
        .filter(F.col("dmy_date").isNotNull() | F.col("mdy_date").isNotNull())
        .withColumn("evidence", evidence)
    )


def learn_date_order(rows: DataFrame, source: Column) -> tuple[DataFrame, DataFrame]:
    """Per source, count proven readings and learn the order it writes ambiguous dates in.

    `rows` comes from date_order_evidence. Returns (orders, proposals): orders has
    source_key, source, n_dmy_evidence, n_mdy_evidence and learned_order ('dmy',
    'mdy', or NULL when undecided); proposals adds to every row its source's order
    and proposed_date: the proven reading, else the learned one, else NULL.
    """
    keyed = rows.withColumns({"source_key": fold(strip(source)), "source": strip(source)})
    orders = keyed.groupBy("source_key").agg(
        F.min("source").alias("source"),
        F.count_if(F.col("evidence") == "dmy").alias("n_dmy_evidence"),
        F.count_if(F.col("evidence") == "mdy").alias("n_mdy_evidence"),
    ).withColumn(
        "learned_order",
        F.when(F.col("n_dmy_evidence") > F.col("n_mdy_evidence"), "dmy").when(
            F.col("n_mdy_evidence") > F.col("n_dmy_evidence"), "mdy"
        ),
    )
    joined = keyed.drop("source").join(orders, "source_key", "left")
    order = F.coalesce(F.col("evidence"), F.col("learned_order"))
    proposed = F.when(order == "dmy", F.col("dmy_date")).when(order == "mdy", F.col("mdy_date"))
    return orders, joined.withColumn("proposed_date", proposed)


# Strength of the smoothing toward the overall feature frequency, in pseudo-documents.
SMOOTHING = 100.0


def train_naive_bayes(df: DataFrame, label: str, features: Column, labels: Sequence[str]) -> tuple[DataFrame, dict]:
    """Categorical naive Bayes counts over a fixed set of labels.

    `features` is an array with one value per feature kind (for example
    'reason:<text>' and 'product:<id>'). Returns the count table (feature,
    n_<label>..., n_all) with one row per feature value seen in training, kept
    distributed, and the class sizes {label: n_docs}: one number per label, so it
    is collected.
    """
    labelled = df.filter(F.col(label).isin(*labels)).select(F.col(label).alias("label"), features.alias("_f"))
    exploded = labelled.select("label", F.explode("_f").alias("feature"))
    table = exploded.groupBy("feature").pivot("label", list(labels)).agg(F.count(F.lit(1)))
    table = table.select("feature", *[F.coalesce(F.col(c), F.lit(0)).alias(f"n_{c}") for c in labels])
    table = table.withColumn("n_all", sum((F.col(f"n_{c}") for c in labels), F.lit(0)))
    sizes = {r["label"]: r["n_docs"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")).collect()}
    return table, sizes


def join_equal(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL equal to NULL, keeping the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])


def predict_naive_bayes(
    docs: DataFrame, key: Sequence[str], features: Column, table: DataFrame, sizes: dict, labels: Sequence[str],
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Score distinct documents: (key..., predicted_category, confidence).

    P(value | label) is the m-estimate (n(value, label) + s * n(value) / N) /
    (N_label + s), which shrinks rare values toward their overall frequency;
    values never seen in training are skipped. Documents are exploded into feature
    values, joined with the count table and summed back per document key.
    """
    n_total = sum(sizes.get(c, 0) for c in labels)
    keyed = docs.select(*key, features.alias("_f")).dropDuplicates(list(key))
    s = F.lit(float(smoothing))
    hits = (
        keyed.select(*key, F.explode("_f").alias("feature"))
        .join(table, "feature")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("_m"),
            *[
                F.sum(F.log(F.col(f"n_{c}") + s * F.col("n_all") / F.lit(float(max(n_total, 1))))).alias(f"_s_{c}")
                for c in labels
            ],
        )
    )
    scored = join_equal(keyed, hits, key, "left")
    scores = {}
    for c in labels:
        n_docs = sizes.get(c, 0)
        if n_docs == 0:
            continue
        prior = math.log(n_docs / n_total)
        denom = math.log(n_docs + smoothing)
        scores[c] = (
            F.lit(prior) - F.coalesce(F.col("_m"), F.lit(0)) * F.lit(denom) + F.coalesce(F.col(f"_s_{c}"), F.lit(0.0))
        )
    best = F.greatest(*scores.values()) if len(scores) > 1 else list(scores.values())[0]
    predicted = None
    for c, sc in scores.items():
        predicted = F.when(sc == best, F.lit(c)) if predicted is None else predicted.when(sc == best, F.lit(c))
    total = sum((F.exp(sc - best) for sc in scores.values()), F.lit(0.0))
    return scored.select(*key, predicted.alias("predicted_category"), (F.lit(1.0) / total).alias("confidence"))


def robust_outliers(
    df: DataFrame, value: str, groups: Sequence[str], fallback: Sequence[str], threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each row's value against its group's median and median absolute deviation.

    The figures of the wider `fallback` group count as FALLBACK_ROWS further values, so
    they lead in small groups and fade as a group grows. NULL is a group key like others.
    Adds expected (median), spread (scaled MAD, at least one unit so a group of
    equal values does not divide by zero), score (robust z), basis and is_outlier.
    Medians and MADs are percentile sketches merged per task, so a hot group costs
    no more memory than a small one.
    """

    def stats(keys: Sequence[str], prefix: str) -> DataFrame:
        med = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
            F.count(value).alias(f"{prefix}_n"), F.percentile_approx(value, 0.5, 10000).alias(f"{prefix}_med")
        )
        dev = join_equal(df, med, keys).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col(value) - F.col(f"{prefix}_med")), 0.5, 10000).alias(f"{prefix}_mad")
        )
        return join_equal(med, dev, keys)

    g = stats(groups, "g")
    f = stats(fallback, "f")
    joined = join_equal(join_equal(df, g, groups, "left"), f, fallback, "left")
    n = F.coalesce(F.col("g_n"), F.lit(0))
    share = n / (n + F.lit(float(FALLBACK_ROWS)))
    blend = lambda own, wide: share * F.coalesce(own, F.lit(0.0)) + (F.lit(1.0) - share) * wide
    expected = blend(F.col("g_med"), F.col("f_med"))
    mad = blend(F.col("g_mad"), F.col("f_mad"))
    spread = F.greatest(mad * F.lit(MAD_SCALE), F.lit(1.0))
    out = joined.withColumns(
        {
            "expected": expected,
            "spread": spread,
            "basis": F.when(share >= 0.5, F.lit("+".join(groups))).otherwise(F.lit("+".join(fallback))),
        }
    ).withColumn("score", F.abs(F.col(value) - F.col("expected")) / F.col("spread"))
    return out.withColumn("is_outlier", F.coalesce(F.col("score") > threshold, F.lit(False))).drop(
        "g_n", "g_med", "g_mad", "f_n", "f_med", "f_mad"
    )
