"""Table sinks: path-based Parquet tables with warehouse-style write modes.

* ``fail``: load into an absent or empty (declared) table; a table that
  already holds rows is left untouched and the load fails.
* ``append``: add rows, conformed by name to the target schema.
* ``append_new``: add only rows whose grain is not stored yet (nulls equal),
  so a rerun adds nothing and stored surrogate keys never change.
* ``overwrite``: replace the table.

Every write returns an audit row (table, rows, seconds).  Rows are counted
from the stored table's Parquet footers before and after the write, so the
written data is never computed twice.  (An ``Observation`` on the write
would also avoid a rescan, but it leaves the session unable to serialize ML
models that keep a session reference, so it is not used.)
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stellate.operators.cleanse import conform
from stellate.session import small_tasks

COMPLETE_MARKER = "_LOAD_COMPLETE"
COMPRESSION = "zstd"  # halves surrogate keys, whose hexadecimal digits the default codec can't shorten


class TargetPopulatedError(RuntimeError):
    """Raised when a load in ``fail`` mode meets a table that holds rows."""


@dataclass
class LoadAudit:
    table: str
    rows: int
    seconds: float


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_rows(spark: SparkSession, path: str) -> int | None:
    """Row count of a stored table, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    if not any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(p)):
        return 0
    return spark.read.parquet(path).count()


def declare_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty typed table if none exists (``CREATE TABLE IF NOT EXISTS``).  True if created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def write_table(df: DataFrame, path: str, mode: str = "fail", schema: StructType | None = None,
                grain: list[str] | None = None, name: str | None = None) -> LoadAudit:
    """Write ``df`` to the table at ``path`` (see the module doc for modes)."""
    spark = df.sparkSession
    name = name or path.rstrip("/").rsplit("/", 1)[-1]
    if schema is not None:
        df = conform(df, schema)
    spark_mode = "append"
    stored = 0 if mode == "overwrite" else (table_rows(spark, path) or 0)
    if mode == "fail":
        if stored:
            raise TargetPopulatedError(f"table {name} already holds {stored} rows")
    elif mode == "append_new":
        if not grain:
            raise ValueError("append_new needs the table grain")
        if stored:
            existing = spark.read.parquet(path).select(*[F.col(g).alias(f"__g_{g}") for g in grain])
            cond = None
            for g in grain:
                e = df[g].eqNullSafe(existing[f"__g_{g}"])
                cond = e if cond is None else cond & e
            df = df.join(existing, cond, "left_anti")
    elif mode == "overwrite":
        spark_mode = "overwrite"
    elif mode != "append":
        raise ValueError(f"unknown write mode {mode}")
    started = time.perf_counter()
    with small_tasks(spark):
        df.write.mode(spark_mode).parquet(path, compression=COMPRESSION)
    seconds = time.perf_counter() - started
    after = table_rows(spark, path) or 0
    return LoadAudit(name, after if spark_mode == "overwrite" else after - stored, round(seconds, 3))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that the table at ``path`` was written completely."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{COMPLETE_MARKER}")
    fs.create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{COMPLETE_MARKER}")


def audit_frame(spark: SparkSession, audits: list[LoadAudit]) -> DataFrame:
    """Audit rows as a DataFrame (table, rows, seconds)."""
    return spark.createDataFrame([(a.table, a.rows, float(a.seconds)) for a in audits],
                                 "table string, rows bigint, seconds double")
