"""The cart message feed: parsing, quarantine, health and merging into cart lines.

A message body is one cart document as JSON text.  It is *good* when it is
a JSON object whose ``id`` is present and non-null and whose ``id``,
``userId``, ``date`` and ``products`` (a list of ``productId``/``quantity``
records) hold values of their declared JSON types; numbers sent as text are
bad.  Extra fields are ignored.  The parsing is a pure projection, so the
same function serves batch jobs and Structured Streaming.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stellate.functions import parse_instant, utc_hour
from stellate.operators import explode_records, keep_last
from stellate.plans.baskets import latest_carts
from stellate.session import new_run_dir
from stellate.sources import read_documents, read_source, schemas, write_table

CORRUPT = "_corrupt_record"
MESSAGE_SCHEMA = StructType(list(schemas.CART_MESSAGE.fields) + [StructField(CORRUPT, StringType(), True)])


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed cart (``msg``), the parsed ``instant`` of its date and a ``reason`` if bad.

    ``from_json`` with the explicit cart schema rejects wrongly typed
    numbers and lists; a JSON string field accepts any token, so the type
    of ``date`` is checked on the variant form of the body.
    """
    parsed = F.from_json(F.col("body"), MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    # The parser stops after the first value, so text behind it shows only when the body stands inside another one.
    inside = [F.try_parse_json(F.concat(F.lit(a), F.col("body"), F.lit(b))) for a, b in (("[", "]"), ('{"m":', "}"))]
    variant = F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(F.col("body")))
    date_type = F.schema_of_variant(F.try_variant_get(variant, "$.date", "variant"))
    out = feed.withColumns({"msg": parsed, "__v": variant})
    reason = (F.when(F.col("__v").isNull(), F.lit("invalid_json"))
              .when(~F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit("not_an_object"))
              .when(F.col(f"msg.{CORRUPT}").isNotNull(), F.lit("wrong_type"))
              .when(date_type.isNotNull() & ~date_type.isin("STRING", "VOID"), F.lit("wrong_type"))
              .when(F.col("msg.id").isNull(), F.lit("missing_id")))
    out = out.withColumn("reason", reason).drop("__v")
    return out.withColumn("instant", F.when(F.col("reason").isNull(), parse_instant(F.col("msg.date"))))


def good_messages(feed: DataFrame) -> DataFrame:
    """Good messages as flat columns: seq, received_at, cart_id, user_id, cart_date, products, instant."""
    p = parse_messages(feed).where(F.col("reason").isNull())
    return p.select("seq", "received_at", F.col("msg.id").alias("cart_id"), F.col("msg.userId").alias("user_id"),
                    F.col("msg.date").alias("cart_date"), F.col("msg.products").alias("products"), "instant")


def message_lines(good: DataFrame) -> DataFrame:
    """One row per list entry of good messages (one null line for an empty or missing list)."""
    lines = explode_records(good.select("seq", "received_at", "cart_id", "user_id", "cart_date", "products"),
                            "products")
    return lines.select("seq", "received_at", "cart_id", "user_id", "cart_date",
                        F.col("productId").alias("product_id"), "quantity")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "cart_feed", schemas.CART_FEED)


def cart_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine bad messages (seq, body, reason) and store one clean row per line of every good one.

    Bodies are parsed once and kept (memory, spilling to disk) for the two
    writes; a lost executor re-parses its share from the source.
    """
    parsed = parse_messages(read_feed(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    run = new_run_dir(spark, "cart-feed-ingest")
    try:
        write_table(parsed.where(F.col("reason").isNotNull()).select("seq", "body", "reason"),
                    f"{run}/quarantine", mode="fail")
        good = parsed.where(F.col("reason").isNull()).select(
            "seq", "received_at", F.col("msg.id").alias("cart_id"), F.col("msg.userId").alias("user_id"),
            F.col("msg.date").alias("cart_date"), F.col("msg.products").alias("products"))
        write_table(message_lines(good), f"{run}/cart_lines", mode="fail")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{run}/cart_lines")


def feed_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bad messages and repeated deliveries per UTC hour of arrival.

    A repeat is a body already delivered under a lower seq (possibly in an
    earlier hour).  First deliveries are found with an aggregate, so a body
    delivered many times is reduced map-side.
    """
    parsed = parse_messages(read_feed(spark, root)).select("seq", "received_at", "body", "reason")
    first = parsed.groupBy(F.col("body").alias("__b")).agg(F.min("seq").alias("__first_seq"))
    j = parsed.join(first, parsed["body"] == first["__b"], "inner")
    return j.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"),
        F.count(F.when(F.col("seq") > F.col("__first_seq"), 1)).alias("repeats"))


# ---------------------------------------------------------------- merging revised carts

LINE_COLUMNS = ["cart_id", "user_id", "product_id", "quantity", "source", "version_seq"]


def cart_lines_from_documents(carts: DataFrame) -> DataFrame:
    """Stored cart lines from the latest cart documents (``source`` = 'base', no feed version)."""
    latest = latest_carts(carts).select(F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "products")
    lines = explode_records(latest, "products")
    return lines.select("cart_id", "user_id", F.col("productId").alias("product_id"), "quantity",
                        F.lit("base").alias("source"), F.lit(None).cast("long").alias("version_seq"))


def latest_updates(good: DataFrame) -> DataFrame:
    """Per cart id, the good message with the highest seq."""
    return keep_last(good, ["cart_id"], ["seq"])


def merge_cart_lines(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the lines of every cart with a newer feed version; insert new carts.

    ``updates`` holds one message per cart id.  A cart's lines are replaced
    only when the update's seq is newer than the version already stored, so
    merging the same feed again changes nothing.
    """
    versions = stored.groupBy("cart_id").agg(F.max("version_seq").alias("__stored_seq"),
                                             F.lit(True).alias("__present"))
    u = updates.join(versions, "cart_id", "left").where(
        F.col("__present").isNull() | F.col("__stored_seq").isNull() | (F.col("seq") > F.col("__stored_seq")))
    fresh = explode_records(u.select("cart_id", "user_id", "products", "seq"), "products").select(
        "cart_id", "user_id", F.col("productId").alias("product_id"), "quantity", F.lit("feed").alias("source"),
        F.col("seq").alias("version_seq"))
    replaced = u.select(F.col("cart_id").alias("__rid")).distinct()
    kept = stored.join(replaced, stored["cart_id"] == replaced["__rid"], "left_anti")
    return kept.select(*LINE_COLUMNS).unionByName(fresh.select(*LINE_COLUMNS))


def fact_sale_product_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's latest good cart versions into the stored cart lines.

    Stores the base lines, writes the merged version as a new table (a table
    cannot be overwritten while it is read), and returns the merged lines.
    """
    run = new_run_dir(spark, "cart-lines-merge")
    base = cart_lines_from_documents(read_documents(spark, root)["carts"])
    write_table(base, f"{run}/cart_lines_v0", mode="fail")
    updates = latest_updates(good_messages(read_feed(spark, root)))
    merged = merge_cart_lines(spark.read.parquet(f"{run}/cart_lines_v0"), updates)
    write_table(merged, f"{run}/cart_lines_v1", mode="fail")
    return spark.read.parquet(f"{run}/cart_lines_v1").select("cart_id", "user_id", "product_id", "quantity", "source")


def lateness_seconds(received_at: Column, instant: Column) -> Column:
    """Whole seconds from a cart's own time to its message's arrival."""
    return F.floor((F.unix_micros(received_at) - F.unix_micros(instant)) / F.lit(1_000_000)).cast("long")
