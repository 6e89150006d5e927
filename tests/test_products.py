"""Stock on hold and settled product references, over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tablecare.jobs.products import held_by_day, settled, with_found_references

SPANS = "product_id int, start date, close date, holds bigint, n_qty bigint, qty decimal(28,9)"


def test_stock_equals_a_count_of_every_day(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(30), rng.choice([None, *range(45)]), rng.choice([None, 1, 7])) for _ in range(60)]
    rows += [(4, 3, 3, 1), (5, 9, 2, 1)]
    spans = [(p, day(a), None if z is None else day(z), 1, int(n is not None), None if n is None else Decimal(n)) for p, a, z, n in rows]
    found = held_by_day(spark.createDataFrame(spans, SPANS), F.lit(day(29)))
    expected = {}
    for d in range(30):
        for p in (None, 1, 2, 3, 4, 5):
            held = [(a, n) for q, a, z, n in rows if q == p and a <= d and (z is None or z > d)]
            if held:
                known = [n for _, n in held if n is not None]
                expected[day(d), p] = (len(held), float(sum(known)) if known else None, day(min(a for a, _ in held)))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected
    assert held_by_day(spark.createDataFrame([], SPANS), F.lit(None).cast("date")).isEmpty()


def test_only_clear_references_are_found(spark):
    evidence = spark.createDataFrame([("soup", 1, 9), ("soup", 2, 1), ("tea", 3, 8), ("tea", 4, 1)], "name_key string, product_id int, n_rows bigint")
    ids = settled(evidence, "name_key", "product_id").withColumnRenamed("product_id", "found_id")
    assert ids.collect() == [("soup", 1)]
    names = spark.createDataFrame([(1, "Soup"), (0, "Nothing")], "known_id int, found_name string")
    rows = [(0, " SOUP "), (None, "Tea"), (1, None), (2, "soup"), (0, None), (None, None)]
    found = with_found_references(spark.createDataFrame(rows, "product_id int, product_name string"), ids, names.filter("known_id != 0"))
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == {
        rows[0]: (1, None), rows[1]: (None, None), rows[2]: (None, "Soup"), rows[3]: (None, None), rows[4]: (None, None), rows[5]: (None, None),
    }
