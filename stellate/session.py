"""Session settings and the shared working folder.

Jobs that store tables or cut lineage need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; only a local
session without one gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (its broadcast choice is a checked size) and splits skewed join partitions.
# Streaming state (seen message bodies, latest cart versions) grows with the
# feed, so it lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# What a task reads at most, from files and from shuffles, while a table is written.  Both
# sizes are of compressed bytes; sorted or hashed rows often take ten times as much memory.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def build_session(master: str | None = None, app_name: str = "stellate",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Deal the actions inside to more tasks that each need less memory."""
    before = {name: spark.conf.get(name) for name in SMALL_TASKS}
    try:
        for name, value in SMALL_TASKS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder for stored tables and checkpoints, shared by all executors.

    Uses the session's checkpoint directory.  A local session without one
    gets a fresh private folder, which is then also set as its checkpoint
    directory; a cluster session without one is an error, since a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stellate-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
