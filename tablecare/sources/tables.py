"""Reading, staging and publishing tables.

Raw tables are never written to. Every write goes to a new path: working copies and
published versions get their own folders, and a published version becomes current
only once all of its tables are written and read back. Nothing here overwrites a path
that the same plan reads.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablecare.sources.schemas import RAW_SCHEMAS

_LOCAL_WORK_DIR: dict[str, str] = {}
# Stands for a quoted empty field while a CSV file is read, since Spark reads both kinds of empty fields as NULL.
QUOTED_EMPTY = "\x01empty\x01"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for working tables: the cluster's `spark.checkpoint.dir`.

    Only a local session without that setting gets a fresh temporary folder, which
    is also registered as its checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIR:
        _LOCAL_WORK_DIR[app] = tempfile.mkdtemp(prefix="tablecare-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_DIR[app] + "/checkpoints")
    return _LOCAL_WORK_DIR[app]


def new_run_path(spark: SparkSession, purpose: str) -> str:
    """A path that no earlier run used, under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def published_root(spark: SparkSession) -> str:
    """Where the cleaning jobs publish: one folder, so that each run replaces the version before it."""
    return f"{work_dir(spark)}/published"


def read_register(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw register stored as Parquet at `<data_dir>/<name>.parquet`, in file order."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Every row and column of a table given by catalog name, Parquet path or DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def read_raw_csv(spark: SparkSession, path: str | list[str], schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read comma-separated files with a header under a declared schema.

    Text keeps its case and surrounding spaces and dates stay text. The header must
    match the schema's names and count, and a malformed row fails the whole read.
    An empty field is NULL; a quoted empty field is an empty string. Quotes inside a
    quoted field are doubled. A file is read by one task, as its values may hold line
    breaks; say `line_breaks=False` where none does, and large files are split.
    """
    read = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("emptyValue", QUOTED_EMPTY)
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return read.withColumns({c: F.when(F.col(f"`{c}`") == QUOTED_EMPTY, "").otherwise(F.col(f"`{c}`")) for c in texts})


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a register as CSV with a header, keeping spaces and telling NULL from ''."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def stage_table(df: DataFrame, target: str) -> DataFrame:
    """Write a working copy at a new path and return it as read back.

    Refuses to overwrite: if `target` exists the write fails and nothing changes.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def load_typed_table(df: DataFrame, schema: StructType, target: str | None = None) -> DataFrame:
    """Fill a declared table by position: the i-th input column becomes the i-th field.

    Values take the declared types with ANSI casts, so a value that cannot take its
    type stops the load. Writes in one append when `target` is given.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} input columns for {len(schema.fields)} declared fields")
    typed = df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )
    if target is None:
        return typed
    typed.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(schema).parquet(target)


def replace_table(spark: SparkSession, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Let the name of a catalog table stand for other rows from now on, all or nothing.

    The rows are written to a new place and read back. `check` sees them there and stops the
    replacement by raising. Only then is the name pointed to them, by a single change of the
    catalog; whatever fails before that leaves the old table in place. The columns must
    be those of the old table. Its files stay where they are, for readers still using them.
    """
    old = [(field.name, field.dataType) for field in spark.table(name).schema]
    if [(field.name, field.dataType) for field in df.schema] != old:
        raise ValueError(f"the columns given are not those of {name}")
    path = new_run_path(spark, "tables")
    written = stage_table(df, path)
    if check:
        check(written)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_by(df: DataFrame, column: str, path: str) -> int:
    """Write Parquet files into one folder for each value of a column; returns the number of rows.

    Rows are gathered by the column first, so that each folder gets few files; a value with
    very many rows is split over several tasks.
    """
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    observed = df.hint("rebalance", F.col(column)).observe(obs, F.count(F.lit(1)).alias("n_rows"))
    observed.write.mode("errorifexists").partitionBy(column).parquet(path)
    return int(obs.get["n_rows"])


def write_cleaned(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Export a cleaned table as Parquet or CSV; returns the number of rows written.

    The count is observed while writing, so the table is computed once.
    """
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    writer = observed.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)
    return int(obs.get["n_rows"])


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, verify: Callable[[DataFrame, str], None] | None = None
) -> DataFrame:
    """Write several tables as one new published version under `root`.

    Each table goes to `<root>/<name>/version=<v>`; after every write succeeded and
    its read-back row count matches, one manifest row per table is committed under
    `<root>/_manifest/version=<v>`. Readers only see versions with a manifest, so a
    failure part way leaves the previous version current. `verify` is called with each
    table as read back and its version before that, and stops the publishing by raising. Returns
    (register, n_rows, n_read_back, path) as a small local table.
    """
    version = f"v{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}/version={version}"
        n_rows = write_cleaned(df, path)
        n_back = spark.read.parquet(path).count()
        if n_back != n_rows:
            raise RuntimeError(f"{name}: wrote {n_rows} rows but read back {n_back}")
        if verify:
            verify(spark.read.parquet(path), version)
        rows.append((name, n_rows, n_back, path))
    manifest = spark.createDataFrame(rows, "register string, n_rows bigint, n_read_back bigint, path string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_manifest/version={version}")
    return manifest


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current published version of a table: its newest version with a manifest."""
    row = spark.read.parquet(f"{root}/_manifest").filter(F.col("register") == name).orderBy(F.desc("version")).first()
    if row is None:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return spark.read.parquet(row["path"])


def ingest_csv(spark: SparkSession, path: str | list[str], schema: StructType, target: str) -> DataFrame:
    """Load CSV files under a declared schema into a new Parquet table, all or nothing.

    The read fails on a header that does not match the schema and on any malformed
    row; because the Parquet write commits only when every task succeeded, a failed
    load leaves no partial table. Returns the loaded table as read back.
    """
    try:
        read_raw_csv(spark, path, schema).write.mode("errorifexists").parquet(target)
    except Exception as err:
        raise RuntimeError(f"loading {path} failed: {err}") from err
    return spark.read.schema(schema).parquet(target)
