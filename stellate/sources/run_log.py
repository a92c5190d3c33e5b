"""A stored log of what loads wrote, beside the tables that it describes.

Every entry is a file of its own with one JSON line, written once its table is
complete.  Entries are never changed, and runs do not touch each other's.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from stellate.operators.cleanse import coerce
from stellate.sources.sinks import LoadAudit

FOLDER = "load_log"
ENTRY = "run string, model string, table string, rows bigint, seconds double, finished string"


class RunLog:
    """Log of one run of a load; ``model`` names what it loads."""

    def __init__(self, spark: SparkSession, warehouse: str, model: str, run: str | None = None):
        self.spark, self.folder, self.model = spark, f"{warehouse.rstrip('/')}/{FOLDER}", model
        self.run = run or uuid.uuid4().hex
        self._written = 0

    def add(self, audit: LoadAudit) -> LoadAudit:
        """Store that a table is complete."""
        entry = {"run": self.run, "model": self.model, "table": audit.table, "rows": audit.rows, "seconds": audit.seconds,
                 "finished": dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.run}-{self.model}-{self._written:04d}.json")
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        stream.write((json.dumps(entry) + "\n").encode())
        stream.close()
        self._written += 1
        return audit


def read_run_log(spark: SparkSession, warehouse: str, run: str | None = None) -> DataFrame:
    """Entries of all runs, or of one; ``finished`` is the time at which a table was complete."""
    log = coerce(spark.read.schema(ENTRY).json(f"{warehouse.rstrip('/')}/{FOLDER}"), StructType().add("finished", TimestampType()))
    return log if run is None else log.where(F.col("run") == run)
