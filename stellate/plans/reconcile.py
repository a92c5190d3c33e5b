"""Compare stored facts with their sources, sale by sale.

Both sides are first reduced to checksums per group of sales: for each group the
sums, over its rows, of a hash of the sale and of that hash times the quantity.
Equal sums mean that every sale of the group has equally many lines and units on
both sides (but for a chance of about one in 2^60).  Only the rows of groups that
differ are then shuffled and counted per sale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import null_missing_tokens
from stellate.plans import lake, loads
from stellate.session import new_run_dir
from stellate.sources import read_documents, read_retail

GROUPS = 1 << 18  # so many numbers at most are broadcast


def _hashed(rows: DataFrame) -> DataFrame:
    """Add the group of each row's sale, and a hash that sums exactly."""
    name = F.xxhash64(F.lit(1), "sale_id")
    return rows.withColumn("group", F.pmod(F.xxhash64(F.lit(2), "sale_id"), F.lit(GROUPS)).cast("int")) \
        .withColumn("name", name.cast("decimal(20,0)"))


def differing_sales(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Sales whose lines or units differ between two frames of (sale_id, quantity) rows.

    Returns sale_id, source_lines, stored_lines, source_units and stored_units;
    a side without the sale has zeros.  Null ids are one sale, and null
    quantities count as 0.
    """
    sides = [_hashed(side.select("sale_id", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"))) for side in (source, stored)]
    sums = [side.groupBy("group").agg((sign * F.sum("name")).alias("lines"), (sign * F.sum(F.col("name") * F.col("quantity"))).alias("units"))
            for sign, side in zip((1, -1), sides)]
    differing = reduce(DataFrame.unionByName, sums).groupBy("group").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")) \
        .where("lines <> 0 or units <> 0").select("group")
    lines = [F.lit(int(i == 0)).alias("in_source") for i in range(2)]
    rows = reduce(DataFrame.unionByName, (side.select("group", "sale_id", "quantity", mark) for side, mark in zip(sides, lines)))
    here, there = F.col("in_source") == 1, F.col("in_source") == 0
    counted = rows.join(F.broadcast(differing), "group", "left_semi").groupBy("sale_id").agg(
        F.count_if(here).alias("source_lines"), F.count_if(there).alias("stored_lines"),
        F.sum(F.when(here, F.col("quantity")).otherwise(0)).alias("source_units"),
        F.sum(F.when(there, F.col("quantity")).otherwise(0)).alias("stored_units"))
    return counted.where("source_lines <> stored_lines or source_units <> stored_units")


def reconcile_retail(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Sales of the exports under ``root`` that the stored snowflake fact holds differently."""
    source = null_missing_tokens(read_retail(spark, root, raw=True)["transactions"].select("TransactionID", "Quantity"), ["TransactionID"])
    stored = spark.read.parquet(f"{warehouse}/fact_transaction")
    return differing_sales(source.select(F.col("TransactionID").alias("sale_id"), F.col("Quantity").alias("quantity")),
                           stored.select(F.col("transaction_id").alias("sale_id"), "quantity"))


def reconcile_documents(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Carts under ``root`` whose lines the stored document model holds differently."""
    lines = lake.build_sales_clean(read_documents(spark, root)["carts"]).where("productId is not null")
    sales = spark.read.parquet(f"{warehouse}/fact_sale").select("sale_key", "sales_id")
    stored = spark.read.parquet(f"{warehouse}/fact_sale_product").select("sale_key", "quantity").join(sales, "sale_key", "left")
    return differing_sales(lines.select(F.col("id").cast("string").alias("sale_id"), "quantity"),
                           stored.select(F.col("sales_id").cast("string").alias("sale_id"), "quantity"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Load both models and list every sale that a load lost, multiplied or changed."""
    warehouse = new_run_dir(spark, "reconciled")
    loads.load_snowflake(spark, root, f"{warehouse}/retail")
    loads.load_lake(spark, root, f"{warehouse}/documents")
    found = [reconcile_retail(spark, root, f"{warehouse}/retail").select(F.lit("retail").alias("model"), "*"),
             reconcile_documents(spark, root, f"{warehouse}/documents").select(F.lit("documents").alias("model"), "*")]
    return found[0].unionByName(found[1])
