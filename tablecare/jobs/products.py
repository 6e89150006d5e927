"""Queries by product: completing the references to products, and the stock that is on hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.functions.dates import ISO, read_date
from tablecare.functions.text import fold, strip
from tablecare.jobs import sqlparts as q
from tablecare.jobs.cleaning import cleaned_registers
from tablecare.jobs.tracing import UPSERT_HOLD_CLOSURES_SQL, upsert_hold_closures
from tablecare.sources.tables import new_run_path, stage_table

WITH_PRODUCTS = ("production_log", "hold_register", "complain_register")
NO_ID = "(product_id is null or product_id = 0)"


def settled(evidence: DataFrame, key: str, value: str) -> DataFrame:
    """The value that at least 90 % of a key's rows carry, for each key that has one.

    `evidence` counts rows in n_rows. More than half of the rows agree, so no key has two values.
    """
    counts = evidence.groupBy(key, value).agg(F.sum("n_rows").alias("n"))
    best = counts.groupBy(key).agg(F.sum("n").alias("total"), F.max_by(value, "n").alias(value), F.max("n").alias("n"))
    return best.filter("10 * n >= 9 * total").select(key, value)


def with_found_references(rows: DataFrame, ids: DataFrame, names: DataFrame) -> DataFrame:
    """Add found_id and found_name: what is missing in a row, where the other value settles it.

    `ids` has (name_key, found_id) and `names` (known_id, found_name), one row for each key.
    """
    wanted_id = F.expr(NO_ID) & (fold(strip("product_name")) == F.col("name_key"))
    wanted_name = F.col("product_name").isNull() & (F.col("product_id") == F.col("known_id"))
    return rows.join(ids, wanted_id, "left").join(names, wanted_name, "left").drop("name_key", "known_id")


def recover_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing product ids and names that the other of the two settles, and list what was found.

    Rows of the production log, holds and complaints that have both are the evidence. Ids of
    0 count as missing; values that are present never change. The completed registers are
    written to a new folder, with every row. Evidence and report come from the counts of
    the distinct pairs of id and name, so the rows themselves are only read and written.
    """
    cleaned = cleaned_registers(spark, data_dir)
    work, target = new_run_path(spark, "product-references"), new_run_path(spark, "referenced")
    registers = {name: stage_table(cleaned[name], f"{work}/{name}") for name in WITH_PRODUCTS}
    pairs = stage_table(reduce(DataFrame.unionByName, [
        df.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("register"), "*")
        for name, df in registers.items()
    ]), f"{work}/pairs")
    evidence = pairs.filter(f"not {NO_ID} and product_name is not null").withColumn("name_key", fold(strip("product_name")))
    spellings = evidence.groupBy("name_key").agg(F.min(strip("product_name")).alias("found_name"))
    ids = settled(evidence, "name_key", "product_id").withColumnRenamed("product_id", "found_id")
    names = settled(evidence, "product_id", "name_key").join(spellings, "name_key").select(F.col("product_id").alias("known_id"), "found_name")
    ids, names = stage_table(ids, f"{work}/ids"), stage_table(names, f"{work}/names")
    for name, df in registers.items():
        full = with_found_references(df, ids, names).withColumns({
            "product_id": F.coalesce("found_id", "product_id"), "product_name": F.coalesce("product_name", "found_name")
        })
        stage_table(full.select(df.columns), f"{target}/{name}")
    gaps = pairs.filter(f"{NO_ID} or product_name is null")
    return with_found_references(gaps, ids, names).select("register", "product_id", "product_name", "found_id", "found_name", "n_rows")


_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS register, product_id, product_name FROM ({sql})"
    for name, sql in zip(WITH_PRODUCTS, (q.clean_production_sql(), q.clean_hold_sql(), q.clean_complain_sql()))
)
RECOVER_PRODUCT_REFERENCES_SQL = f"""
WITH a AS (SELECT *, {q.fold(q.strip('product_name'))} AS k, coalesce(product_id, 0) = 0 AS no_id FROM ({_PAIRS_SQL})),
e AS (SELECT * FROM a WHERE NOT no_id AND product_name IS NOT NULL),
i AS (SELECT k, product_id AS found_id FROM e GROUP BY 1, 2 HAVING 10 * count(*) >= 9 * (SELECT count(*) FROM e t WHERE t.k = e.k)),
n AS (SELECT product_id AS known_id, (SELECT min({q.strip('t.product_name')}) FROM e t WHERE t.k = e.k) AS found_name
      FROM e GROUP BY product_id, k HAVING 10 * count(*) >= 9 * (SELECT count(*) FROM e t WHERE t.product_id = e.product_id))
SELECT register, product_id, product_name, found_id, found_name, count(*) AS n_rows
FROM a LEFT JOIN i ON no_id AND i.k = a.k LEFT JOIN n ON product_name IS NULL AND known_id = product_id
WHERE no_id OR product_name IS NULL GROUP BY ALL"""


def held_by_day(spans: DataFrame, last_day: Column) -> DataFrame:
    """What is on hold on each day up to `last_day`, by product.

    `spans` has product_id, start, close (NULL: still open), holds, n_qty and qty; a span covers its
    start and every day before its close. Quantities are added at the start and taken off
    again at the close, so work grows with the spans and the days listed, not with their
    product. The oldest start is found without looking at each open hold: a start is the
    oldest from the day on which all earlier ones are closed until its own last close. Windows
    hold one product's days.
    """
    held = spans.filter("close is null or close > start")
    open_end = F.date_add(last_day, 1)
    end = F.least(F.coalesce("close", open_end), open_end)
    product = Window.partitionBy("product_id")
    ends = held.groupBy("product_id", "start").agg(F.max(end).alias("end"))
    earlier = F.max("end").over(product.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    oldest = ends.withColumn("since", F.greatest("start", earlier)).filter("since < end").select(
        "product_id", F.explode(F.sequence("since", F.date_sub("end", 1))).alias("day"), F.col("start").alias("oldest_hold_date")
    )
    totals = ["holds", "n_qty", "qty"]
    opened = held.select("product_id", F.col("start").alias("day"), *totals)
    closed = held.filter("close is not null").select("product_id", F.col("close").alias("day"), *[(-F.col(c)).alias(c) for c in totals])
    changes = opened.unionByName(closed).unionByName(oldest, allowMissingColumns=True)
    days = changes.groupBy("product_id", "day").agg(F.max("oldest_hold_date").alias("oldest_hold_date"), *[F.sum(c).alias(c) for c in totals])
    so_far = {c: F.sum(c).over(product.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)) for c in totals}
    return days.withColumns(so_far).filter("oldest_hold_date is not null").select(
        "day", "product_id", "holds", F.when(F.col("n_qty") > 0, F.col("qty").cast("double")).alias("held_qty"), "oldest_hold_date"
    )


def stock_on_hold_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each product was on hold on each day, and since when, from the updated holds that are not unclear.

    Days run from the first to the last hold date. Quantities are added up as decimals with
    nine places, so that what is taken off at a close leaves no rounding behind.
    """
    valid = upsert_hold_closures(spark, data_dir).filter("hold_date_validation = 'Valid'")
    spans = valid.groupBy("product_id", read_date("hold_date", ISO).alias("start"), F.col("hold_close_date").alias("close")).agg(
        F.count(F.lit(1)).alias("holds"), F.count("hold_qty").alias("n_qty"), F.sum(F.col("hold_qty").cast("decimal(28,9)")).alias("qty")
    )
    spans = stage_table(spans, new_run_path(spark, "hold-spans"))
    return held_by_day(spans, F.lit(spans.agg(F.max("start")).first()[0]).cast("date"))


STOCK_ON_HOLD_BY_DAY_SQL = f"""
WITH h AS (SELECT product_id, hold_qty, {q.ymd('hold_date')} AS start, hold_close_date AS close
           FROM ({UPSERT_HOLD_CLOSURES_SQL}) WHERE hold_date_validation = 'Valid'),
d AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 DAY))::DATE AS day FROM h)
SELECT day, product_id, count(*) AS holds, sum(hold_qty) AS held_qty, min(start) AS oldest_hold_date
FROM d JOIN h ON start <= day AND (close IS NULL OR close > day) GROUP BY 1, 2"""
