"""Published tables kept in parts by month, so that a job reads and replaces only the months it needs.

Every part lies in a folder of its own. A manifest lists the parts that make up each table;
the newest one counts. A publishing job writes all of its parts first and then one new
manifest, so readers see either the old state or the new one, and a job that fails changes
nothing. Parts that no manifest lists any more stay on disk for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tablecare.sources.tables import write_by

MONTH = "_month"
UNDATED = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """Rows of one table and month (None: rows without a date) in one folder."""

    name: str
    month: dt.date | None
    n_rows: int
    path: str
    schema: str


class MonthlyTables:
    """The tables published by month under `root`. One job may publish at a time; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def parts(self) -> list[Part]:
        """All current parts: a few for each table and month, so the list stays short."""
        try:
            listed = self._spark.read.parquet(f"{self._root}/_manifest")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        newest = listed.agg(F.max("version")).first()[0]
        rows = listed.filter(F.col("version") == newest).drop("version").collect()
        return [Part(**row.asDict()) for row in rows]

    def _commit(self, parts: list[Part]) -> None:
        version = f"v{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        rows = [(p.name, p.month, p.n_rows, p.path, p.schema) for p in parts]
        listed = self._spark.createDataFrame(rows, "name string, month date, n_rows bigint, path string, schema string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self._root}/_manifest/version={version}")

    def _write(self, name: str, df: DataFrame, event: Column) -> list[Part]:
        """Write rows as new parts by month of `event`, and count them as read back; without rows, one part without a path."""
        path = f"{self._root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        n_rows = write_by(df.withColumn(MONTH, F.trunc(event, "month")), MONTH, path)
        if not n_rows:
            return [Part(name, None, 0, "", df.schema.json())]
        back = self._spark.read.schema(StructType([*df.schema.fields, StructField(MONTH, DateType())])).parquet(path)
        counts = back.groupBy(MONTH).agg(F.count(F.lit(1))).collect()
        if sum(n for _, n in counts) != n_rows:
            raise RuntimeError(f"{name}: wrote {n_rows} rows but read back {sum(n for _, n in counts)}")
        return [Part(name, month, n, f"{path}/{MONTH}={month or UNDATED}", df.schema.json()) for month, n in counts]

    def publish(self, tables: Mapping[str, tuple[DataFrame, Column]]) -> list[Part]:
        """Replace whole tables, each given with its event date; all become current at once."""
        new = [part for name, (df, event) in tables.items() for part in self._write(name, df, event)]
        self._commit([p for p in self.parts() if p.name not in tables] + new)
        return [p for p in new if p.n_rows]

    def replace_month(self, name: str, month: dt.date | None, df: DataFrame, event: Column) -> None:
        """Replace one month (None: the rows without a date) and leave the files of all others alone.

        Rows of another month stop the job before anything changes.
        """
        new = self._write(name, df, event)
        if any(p.month != month for p in new if p.n_rows):
            raise ValueError(f"{name}: rows of {sorted(str(p.month) for p in new)} given for {month}")
        self._commit([p for p in self.parts() if (p.name, p.month) != (name, month)] + new)

    def append(self, name: str, df: DataFrame, event: Column) -> int:
        """Add rows to their months without rewriting what is there; returns how many."""
        new = self._write(name, df, event)
        n_rows = sum(p.n_rows for p in new)
        if n_rows:
            self._commit(self.parts() + new)
        return n_rows

    def read(self, name: str, months: Collection[dt.date | None] | None = None) -> DataFrame:
        """A table, or some of its months; no file of another month is opened."""
        parts = [p for p in self.parts() if p.name == name]
        if not parts:
            raise FileNotFoundError(f"no table {name} published by month under {self._root}")
        schema = StructType.fromJson(json.loads(parts[-1].schema))
        paths = [p.path for p in parts if p.n_rows and (months is None or p.month in months)]
        if not paths:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(*paths)
