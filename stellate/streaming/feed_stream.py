"""Structured Streaming jobs over the cart message feed.

The feed is read as a file stream (in production the same code reads a
message bus).  Results go to sinks that survive restarts:

* plain appends use the Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* upserts use an *upsert log*: ``foreachBatch`` writes the changed rows of
  batch ``n`` to ``<log>/batch=n``, overwriting that folder if the batch is
  replayed after a failure, and readers take the newest row per key.

State (repeat detection, latest version per cart) lives in Spark's state
store under the query's checkpoint, so a restart neither loses nor repeats
messages.  Each job runs with ``availableNow`` and returns its final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import utc_date
from stellate.operators import keep_last, max_before
from stellate.plans.baskets import line_count, unit_count
from stellate.plans.feed import lateness_seconds, parse_messages
from stellate.session import new_run_dir
from stellate.sources import path_exists, schemas

LATENESS_BOUND_SECONDS = 48 * 3600
LATE_ARRIVAL_SECONDS = 86_400


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "cart_feed*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed under ``folder`` as a stream, whether the table is a file or a folder of part files."""
    reader = spark.readStream.schema(schemas.CART_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def upsert_log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to ``<log>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
    return write


def read_upsert_log(spark: SparkSession, log_path: str, keys: list[str], order: list[str]) -> DataFrame | None:
    """The newest row per key of an upsert log (highest ``order`` first; the latest batch among equals)."""
    if not path_exists(spark, log_path):
        return None
    log = spark.read.parquet(log_path)
    return keep_last(log, keys, [*order, "batch"]).drop("batch")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- jobs

def dedup_deliveries(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """One row per distinct body from its lowest-seq delivery; repeats are recognised across restarts."""
    stream = read_feed_stream(spark, folder)
    firsts = stream.groupBy("body").agg(F.min(F.struct("seq", "received_at")).alias("first"))
    _run(firsts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{work}/log")),
         f"{work}/checkpoint")
    latest = read_upsert_log(spark, f"{work}/log", ["body"], [])
    if latest is None:
        return spark.createDataFrame([], "seq bigint, received_at timestamp, body string")
    return latest.select("first.seq", "first.received_at", "body")


def stream_dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dedup_deliveries(spark, root, new_run_dir(spark, "feed-dedup"))


def upsert_carts(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Per cart id, its good message with the highest seq: user, date text, lines, units and seq.

    Bad messages are skipped and counted in the query's observed metrics
    (``feed_quality``: messages, bad).
    """
    parsed = parse_messages(read_feed_stream(spark, folder)).observe(
        "feed_quality", F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"))
    good = parsed.where(F.col("reason").isNull()).select(
        "seq", F.col("msg.id").alias("cart_id"), F.col("msg.userId").alias("user_id"),
        F.col("msg.date").alias("cart_date"), line_count(F.col("msg.products")).cast("long").alias("lines"),
        unit_count(F.col("msg.products")).alias("units"))
    latest = good.groupBy("cart_id").agg(F.max(F.struct("seq", "user_id", "cart_date", "lines", "units")).alias("v"))
    _run(latest.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{work}/log")),
         f"{work}/checkpoint")
    table = read_upsert_log(spark, f"{work}/log", ["cart_id"], [])
    if table is None:
        return spark.createDataFrame(
            [], "cart_id bigint, user_id bigint, cart_date string, lines bigint, units bigint, last_seq bigint")
    return table.select("cart_id", "v.user_id", "v.cart_date", "v.lines", "v.units", F.col("v.seq").alias("last_seq"))


def cart_feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upsert_carts(spark, root, new_run_dir(spark, "feed-upsert"))


def late_messages(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Good messages arriving more than a day after their cart's own time (stateless, append-only)."""
    parsed = parse_messages(read_feed_stream(spark, folder)).where(
        F.col("reason").isNull() & F.col("instant").isNotNull())
    late = parsed.select("seq", F.col("msg.id").alias("cart_id"),
                         lateness_seconds(F.col("received_at"), F.col("instant")).alias("lateness_seconds")) \
        .where(F.col("lateness_seconds") > LATE_ARRIVAL_SECONDS)
    _run(late.writeStream.format("parquet").option("path", f"{work}/late").outputMode("append"),
         f"{work}/checkpoint")
    return spark.read.schema("seq bigint, cart_id bigint, lateness_seconds bigint").parquet(f"{work}/late")


def stream_late_messages(spark: SparkSession, root: str) -> DataFrame:
    return late_messages(spark, root, new_run_dir(spark, "feed-late"))


def daily_cart_totals(spark: SparkSession, folder: str, work: str, bound_seconds: int = LATENESS_BOUND_SECONDS,
                      seq_bucket: int = 1 << 20) -> DataFrame:
    """Per UTC day of the cart date: carts, lines and units of each cart's latest on-time message.

    A good message is late when its cart time is more than ``bound_seconds``
    before the greatest cart time of the good messages before it in seq
    order; late messages are dropped.  The greatest time seen so far is the
    job's state: each micro-batch stores it under its batch id, so a replayed
    batch recomputes from the same starting point.
    """
    state_path, log_path = f"{work}/state", f"{work}/log"

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = None
        if path_exists(spark, state_path):
            prev = spark.read.parquet(state_path).where(F.col("batch") < batch_id)
            prior = prev.agg(F.max("max_micros").alias("m")).first()["m"]
        good = parse_messages(batch).where(F.col("reason").isNull() & F.col("instant").isNotNull()).select(
            "seq", F.col("msg.id").alias("cart_id"), "instant", F.unix_micros("instant").alias("micros"),
            line_count(F.col("msg.products")).cast("long").alias("lines"),
            unit_count(F.col("msg.products")).alias("units"),
            F.floor(F.col("seq") / F.lit(seq_bucket)).alias("seq_bucket")).persist()
        ranked = max_before(good, "seq", "micros", "seq_bucket", "max_before")
        best = F.greatest(F.col("max_before"), F.lit(prior).cast("long")) if prior is not None else F.col("max_before")
        on_time = ranked.where(best.isNull() | (F.col("micros") >= best - F.lit(bound_seconds * 1_000_000)))
        keep_last(on_time, ["cart_id"], ["seq"]).select("cart_id", "seq", "instant", "lines", "units") \
            .write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        batch_max = good.agg(F.max("micros").alias("m")).first()["m"]
        known = [m for m in (prior, batch_max) if m is not None]
        new_max = max(known) if known else None
        spark.createDataFrame([(new_max,)], "max_micros bigint").write.mode("overwrite") \
            .parquet(f"{state_path}/batch={batch_id}")
        good.unpersist()

    stream = read_feed_stream(spark, folder)
    _run(stream.writeStream.foreachBatch(process), f"{work}/checkpoint")
    carts = read_upsert_log(spark, log_path, ["cart_id"], ["seq"])
    if carts is None:
        return spark.createDataFrame([], "day date, carts bigint, lines bigint, units bigint")
    carts = keep_last(carts, ["cart_id"], ["seq"])
    return carts.groupBy(utc_date(F.col("instant")).alias("day")).agg(
        F.count(F.lit(1)).alias("carts"), F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"))


def stream_daily_cart_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_cart_totals(spark, root, new_run_dir(spark, "feed-daily"))
