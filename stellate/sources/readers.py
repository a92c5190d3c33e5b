"""Readers for raw exports and documents.

Source tables live as ``<root>/<name>.parquet``.  Flat exports may also
arrive as CSV with a leading unnamed index column, and documents as
newline-delimited JSON; both have readers here that yield the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stellate.functions.text import null_missing_tokens
from stellate.sources import schemas
from stellate.sources.csv_exports import read_csv_export

SOURCE_ORDER = "_src_order"


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A source table by name, optionally read with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(root, name))


def with_file_order(df: DataFrame, name: str = SOURCE_ORDER) -> DataFrame:
    """Add the row's position in the landed files as a sortable struct (file path, row index).

    Document sources carry no row number of their own; "the last row of an
    id in file order" is decided by this column.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def read_retail(spark: SparkSession, root: str, raw: bool = False) -> dict[str, DataFrame]:
    """The customer, product and sales exports; missing-value tokens become null unless ``raw``."""
    out = {
        "customers": read_source(spark, root, "shop_customers", schemas.SHOP_CUSTOMERS),
        "products": read_source(spark, root, "shop_products", schemas.SHOP_PRODUCTS),
        "transactions": read_source(spark, root, "shop_transactions", schemas.SHOP_TRANSACTIONS),
    }
    if not raw:
        out = {k: null_missing_tokens(v) for k, v in out.items()}
    return out


def read_retail_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The same exports, unchanged, from headered CSV files (``<name>.csv``, each a file or a folder of files)."""
    return {key: read_csv_export(spark, f"{folder.rstrip('/')}/{name}.csv", schema) for key, name, schema in [
        ("customers", "shop_customers", schemas.SHOP_CUSTOMERS), ("products", "shop_products", schemas.SHOP_PRODUCTS),
        ("transactions", "shop_transactions", schemas.SHOP_TRANSACTIONS)]}


def read_documents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Product, user and cart documents with their nested schemas."""
    return {
        "products": read_source(spark, root, "store_products", schemas.STORE_PRODUCTS),
        "users": read_source(spark, root, "store_users", schemas.STORE_USERS),
        "carts": read_source(spark, root, "store_carts", schemas.STORE_CARTS),
    }


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """A headered CSV whose first, unnamed column is a row index.

    Columns are read as text by header name and then cast, so leading zeros
    survive and the file's column order does not matter.  The index column
    becomes ``_ord``.  ``multiline`` allows quoted line breaks but stops
    Spark from splitting a file.
    """
    text = spark.read.options(header=True, escape='"', multiLine=multiline, inferSchema=False).csv(path)
    first = text.columns[0]
    text = text.withColumnRenamed(first, "_ord")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name) if f.dataType.typeName() != "string" else c.alias(f.name))
    return text.select(*cols)


def read_ndjson(spark: SparkSession, path: str, schema: StructType, fail_fast: bool = True) -> DataFrame:
    """Newline-delimited JSON documents with an explicit nested schema."""
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_documents_json(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Product, user and cart documents from newline-delimited JSON (``<name>.json``, each a file or a folder of files).

    Fields are found by name, and absent ones are null.  A line that is not a
    JSON document raises an error when it is read; blank lines are skipped.
    """
    def documents(name: str, schema: StructType) -> DataFrame:
        line = F.col("value")
        checked = F.when(line.rlike(r"^\s*\{[\s\S]*\}\s*$"), line).otherwise(
            F.raise_error(F.concat(F.lit(f"a line of {name} is not a JSON document: "), F.substring(line, 1, 80))))
        lines = spark.read.text(f"{folder.rstrip('/')}/{name}.json").where(~line.rlike(r"^\s*$"))
        return lines.select(F.from_json(checked, schema, {"mode": "FAILFAST"}).alias("d")).select("d.*")

    return {"products": documents("store_products", schemas.STORE_PRODUCTS), "users": documents("store_users", schemas.STORE_USERS),
            "carts": documents("store_carts", schemas.STORE_CARTS)}
