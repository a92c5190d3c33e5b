"""One sales fact for both sources, shop exports and store documents, with shared dimensions.

Categories and cities of the two sources are written differently, so both are
compared without outer spaces and in lower case; missing-value tokens are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stellate.functions import MISSING_TOKENS, strip_space, surrogate_key
from stellate.plans import lake, retail
from stellate.session import new_run_dir
from stellate.sources import LoadAudit, RunLog, declare_table, schemas, write_table

DIMENSIONS = {"dim_date": "sale_date", "dim_category": "category", "dim_city": "city"}


def shared_text(c: Column) -> Column:
    """Text without outer spaces and in lower case; null if nothing or a missing-value token is left."""
    text = F.lower(strip_space(c))
    return F.when(~text.isin(sorted({t.lower() for t in MISSING_TOKENS})), text)


def shared_key(column: str) -> Column:
    """Key of the row that a value has in its shared dimension; null for null."""
    types = [DateType()] if column == "sale_date" else None
    return F.when(F.col(column).isNotNull(), surrogate_key(f"shared_{column}", F.col(column), types=types))


def unify_sales(retail_sales: DataFrame, document_lines: DataFrame) -> DataFrame:
    """Sales of both sources in the same columns, from the retail sales view and from final document staging."""
    shop = retail_sales.select(F.lit("retail").alias("source"), F.col("transaction_id").alias("sale_id"),
                               F.col("transaction_date").cast("date").alias("sale_date"), "category", "city", "quantity", F.col("sales").alias("amount"))
    store = document_lines.where("sales_id > 0").select(
        F.lit("documents").alias("source"), F.col("sales_id").cast("string").alias("sale_id"), "sale_date", "category", "city", "quantity",
        (F.col("price") * F.col("quantity")).alias("amount"))
    return shop.unionByName(store).withColumns({c: shared_text(F.col(c)) for c in ("category", "city")})


def load_unified(spark: SparkSession, sales: DataFrame, warehouse: str) -> list[LoadAudit]:
    """Write dim_date, dim_category and dim_city, then fact_sale."""
    log, audits = RunLog(spark, warehouse, "unified"), []
    for name, schema in schemas.UNIFIED_TABLES.items():
        declare_table(spark, f"{warehouse}/{name}", schema)
    for table, column in DIMENSIONS.items():
        values = sales.select(column).where(F.col(column).isNotNull()).distinct()
        rows = values.select(shared_key(column).alias(schemas.UNIFIED_TABLES[table][0].name), column)
        audits.append(log.add(write_table(rows, f"{warehouse}/{table}", schema=schemas.UNIFIED_TABLES[table])))
    keys = {schemas.UNIFIED_TABLES[table][0].name: shared_key(column) for table, column in DIMENSIONS.items()}
    audits.append(log.add(write_table(sales.withColumns(keys), f"{warehouse}/fact_sale", schema=schemas.UNIFIED_TABLES["fact_sale"])))
    return audits


def unified_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales of both sources and return them, joined back through their keys."""
    warehouse = new_run_dir(spark, "unified")
    load_unified(spark, unify_sales(retail.sales_view(spark, root), lake.staging_final_frame(spark, root)), warehouse)
    fact = spark.read.parquet(f"{warehouse}/fact_sale")
    joined = reduce(lambda rows, table: rows.join(spark.read.parquet(f"{warehouse}/{table}"), schemas.UNIFIED_TABLES[table][0].name, "left"),
                    DIMENSIONS, fact)
    return joined.select("source", "sale_id", "sale_date", "category", "city", "quantity", "amount")
