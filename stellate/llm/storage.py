"""Cutting lineage with tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stellate.session import new_run_dir, shared_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of an action when it ends, instead of at some later collection of garbage.

    Only for actions whose result is kept elsewhere.  Spark settles this when a
    frame is made, so the frame that the action runs on must be made inside.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Later steps read the files, so a lost executor costs a re-read and not a
    second run of what made the rows.  Columns prune as in any Parquet scan.
    """
    path = new_run_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint for narrow rows; Spark removes its files once the frame is no longer used."""
    shared_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def fetched(df: DataFrame) -> pa.Table:
    """All rows of ``df``, which must be few, in the driver."""
    with shuffles_removed(df.sparkSession):
        return df.select("*").toArrow()
