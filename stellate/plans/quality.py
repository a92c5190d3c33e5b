"""Data-quality reports over the raw sources, run before the loads.

Each report is a few aggregations; none collects rows to the driver.  Wide
reports (the column profile) unpivot columns into rows so that one shuffle
with map-side combining serves every column of every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from stellate.functions import fold_case, is_blank, is_decimal_text, parse_sale_time, sql_text, strip_space
from stellate.session import new_run_dir
from stellate.sources import read_documents, read_retail, read_source, schemas

SALE_LINE_COLUMNS = ["TransactionID", "CustomerID", "ProductID", "Timestamp", "Quantity"]


# ---------------------------------------------------------------- sales line validation

def _present(values: DataFrame, column: str, flag: str) -> DataFrame:
    return values.select(F.col(column).alias(f"__{flag}_key")).where(F.col(f"__{flag}_key").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))


def flag_sale_lines(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line with ``reasons``: the list of checks it fails (empty when it passes).

    Checks: bad_timestamp, missing_customer, unknown_customer,
    missing_product, unknown_product, bad_quantity and repeated_line (equal
    in all five data columns, nulls equal, to a line with lower ``_ord``).
    """
    known_c = _present(customers, "CustomerID", "known_customer")
    known_p = _present(products, "ProductID", "known_product")
    # The five data columns as one record: record equality treats null fields as equal, so it
    # serves as a single null-safe key.  The first copy of each line is an aggregate (combined
    # map-side, so a line sent very many times stays cheap) joined back on that key.
    keyed = transactions.withColumn("__line", F.struct(*SALE_LINE_COLUMNS))
    firsts = keyed.groupBy("__line").agg(F.min("_ord").alias("__first_ord"))
    t = keyed.join(known_c, keyed["CustomerID"] == known_c["__known_customer_key"], "left")
    t = t.join(known_p, t["ProductID"] == known_p["__known_product_key"], "left")
    t = t.join(firsts, "__line", "inner")
    repeat = F.col("_ord") > F.col("__first_ord")
    checks = [
        ("bad_timestamp", parse_sale_time(F.col("Timestamp")).isNull()),
        ("missing_customer", F.col("CustomerID").isNull()),
        ("unknown_customer", F.col("CustomerID").isNotNull() & F.col("known_customer").isNull()),
        ("missing_product", F.col("ProductID").isNull()),
        ("unknown_product", F.col("ProductID").isNotNull() & F.col("known_product").isNull()),
        ("bad_quantity", F.col("Quantity").isNull() | (F.col("Quantity") < 1)),
        ("repeated_line", repeat),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return t.select(*transactions.columns, reasons.alias("reasons"))


def retail_transactions_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine failing sales lines (one output row per line and reason); pass clean lines on.

    The lines are checked once and written in one pass, partitioned by
    status: ``validated/status=quarantine`` holds failing lines with all
    columns and their reasons, ``validated/status=clean`` the lines the fact
    load may use.  Returns the reasons read back from the quarantine.
    """
    t = read_retail(spark, root)
    flagged = flag_sale_lines(t["transactions"], t["customers"], t["products"])
    status = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    run = new_run_dir(spark, "transactions-validate")
    flagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status") \
        .parquet(f"{run}/validated")
    stored = spark.read.parquet(f"{run}/validated").where(F.col("status") == "quarantine")
    return stored.select("_ord", "TransactionID", F.explode("reasons").alias("reason"))


# ---------------------------------------------------------------- referential integrity

def reference_check(link: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """rows, nulls, orphans and distinct orphan values of one foreign-key link."""
    parents = parent.select(F.col(parent_col).alias("__p")).where(F.col("__p").isNotNull()).distinct() \
        .withColumn("__found", F.lit(True))
    c = child.select(F.col(child_col).alias("__v"))
    j = c.join(parents, c["__v"] == parents["__p"], "left")
    orphan = F.col("__v").isNotNull() & F.col("__found").isNull()
    return j.agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("__v").isNull(), 1)).alias("nulls"),
                 F.count(F.when(orphan, 1)).alias("orphans"),
                 F.countDistinct(F.when(orphan, F.col("__v"))).alias("orphan_values")) \
        .select(F.lit(link).alias("link"), "*")


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Null and dangling references of every foreign-key link in the raw sources (exact text match)."""
    r = read_retail(spark, root, raw=True)
    d = read_documents(spark, root)
    entries = d["carts"].select(F.explode("products").alias("e")).select(F.col("e.productId").alias("productId"))
    parts = [
        reference_check("sales_customer", r["transactions"], "CustomerID", r["customers"], "CustomerID"),
        reference_check("sales_product", r["transactions"], "ProductID", r["products"], "ProductID"),
        reference_check("cart_user", d["carts"], "userId", d["users"], "id"),
        reference_check("cart_line_product", entries, "productId", d["products"], "id"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- column profile

PROFILED_TABLES = ["shop_customers", "shop_products", "shop_transactions", "store_products", "store_users",
                   "store_carts", "cart_feed"]


def _value_text(c: Column, data_type) -> Column:
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.to_json(c)
    if isinstance(data_type, StringType):
        return c
    return c.cast("string")


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct non-null values and blank texts of every top-level column."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), _value_text(F.col(f"`{f.name}`"), f.dataType).alias("value"),
                 (is_blank(F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType) else F.lit(False))
                 .alias("blank"))
        for f in df.schema.fields]))
    long = df.select(cells.alias("c")).select("c.*")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"),
                                                    F.count(F.when(F.col("blank"), 1)).alias("b"))
    per_column = per_value.groupBy("column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum("b").cast("long").alias("blank"))
    return per_column.select(F.lit(table).alias("table"), "column", "rows", "nulls", "distinct_values", "blank")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every top-level column of the seven source tables."""
    parts = [profile_columns(t, read_source(spark, root, t)) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- duplicate keys

NATURAL_KEYS = {"shop_customers": "CustomerID", "shop_products": "ProductID", "shop_transactions": "TransactionID",
                "store_products": "id", "store_users": "id", "store_carts": "id"}


def duplicate_keys(table: str, df: DataFrame, key: str, ignore: tuple[str, ...] = ("_ord",)) -> DataFrame:
    """Natural keys occurring in two or more rows, with the number of distinct row versions."""
    cols = [c for c in df.columns if c not in ignore]
    versions = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(key).agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(table).alias("table"), F.col(key).cast("string").alias("key_value"), "rows", "versions")


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [duplicate_keys(t, read_source(spark, root, t), k) for t, k in NATURAL_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- city spellings

def city_variants_report(spark: SparkSession, root: str) -> DataFrame:
    """City spellings (within one country) that differ only by case or surrounding white space."""
    customers = read_retail(spark, root)["customers"].where(F.col("City").isNotNull())
    norm = customers.select(fold_case(strip_space(F.col("City"))).alias("city_norm"),
                            F.col("Country").alias("country"), "City")
    agg = norm.groupBy("city_norm", "country").agg(F.countDistinct("City").alias("variants"),
                                                   F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("variants") >= 2)


# ---------------------------------------------------------------- coercion preview

def users_coercion_report(spark: SparkSession, root: str) -> DataFrame:
    """User coordinates that type coercion will null: non-null text that is not a decimal number."""
    users = read_documents(spark, root)["users"]
    cells = F.explode(F.array(
        F.struct(F.lit("lat").alias("field"), F.col("address.geolocation.lat").alias("value")),
        F.struct(F.lit("long").alias("field"), F.col("address.geolocation.long").alias("value"))))
    long = users.select("id", cells.alias("c")).select("id", "c.field", "c.value")
    return long.where(F.col("value").isNotNull() & ~is_decimal_text(F.col("value")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _reference_check_sql(link: str, child: str, parent: str) -> str:
    return f"""SELECT '{link}' AS link, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND p IS NULL) AS orphans,
       count(DISTINCT CASE WHEN v IS NOT NULL AND p IS NULL THEN v END) AS orphan_values
FROM ({child}) ch LEFT JOIN ({parent}) pa ON ch.v = pa.p"""


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join([
    _reference_check_sql("sales_customer", "SELECT CustomerID AS v FROM shop_transactions",
                         "SELECT DISTINCT CustomerID AS p FROM shop_customers WHERE CustomerID IS NOT NULL"),
    _reference_check_sql("sales_product", "SELECT ProductID AS v FROM shop_transactions",
                         "SELECT DISTINCT ProductID AS p FROM shop_products WHERE ProductID IS NOT NULL"),
    _reference_check_sql("cart_user", "SELECT userId AS v FROM store_carts",
                         "SELECT DISTINCT id AS p FROM store_users WHERE id IS NOT NULL"),
    _reference_check_sql("cart_line_product", "SELECT e.productId AS v FROM (SELECT unnest(products) AS e FROM store_carts)",
                         "SELECT DISTINCT id AS p FROM store_products WHERE id IS NOT NULL"),
])

COORDINATE_COERCION_FAILURES_SQL = """SELECT id, field, value FROM (
  SELECT id, 'lat' AS field, address.geolocation.lat AS value FROM store_users
  UNION ALL
  SELECT id, 'long' AS field, address.geolocation.long AS value FROM store_users
) WHERE value IS NOT NULL
  AND NOT regexp_full_match(value, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')"""


def _duplicate_keys_sql(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""SELECT '{table}' AS "table", CAST("{key}" AS VARCHAR) AS key_value, count(*) AS rows,
       count(DISTINCT ({cols})) AS versions
FROM {table} WHERE "{key}" IS NOT NULL GROUP BY "{key}" HAVING count(*) >= 2"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _duplicate_keys_sql("shop_customers", "CustomerID",
                        ["CustomerID", "FirstName", "LastName", "Email", "Phone", "Address", "City", "Country", "Age",
                         "Gender"]),
    _duplicate_keys_sql("shop_products", "ProductID", ["ProductID", "ProductName", "Category", "Price"]),
    _duplicate_keys_sql("shop_transactions", "TransactionID",
                        ["TransactionID", "CustomerID", "ProductID", "Timestamp", "Quantity"]),
    _duplicate_keys_sql("store_products", "id", ["id", "title", "description", "category", "price", "image", "rating"]),
    _duplicate_keys_sql("store_users", "id", ["id", "email", "username", "password", "phone", "name", "address"]),
    _duplicate_keys_sql("store_carts", "id", ["id", "userId", "date", "products"]),
])

CITY_SPELLING_VARIANTS_SQL = f"""WITH c AS (
  SELECT {sql_text.missing_as_null('City')} AS City, {sql_text.missing_as_null('Country')} AS country
  FROM shop_customers
), n AS (
  SELECT replace(replace(replace(lower(regexp_replace(City, '^\\s+|\\s+$', '', 'g')), 'ß', 'ss'), 'ẞ', 'ss'), 'ς', 'σ')
           AS city_norm, country, City
  FROM c WHERE City IS NOT NULL
)
SELECT city_norm, country, count(DISTINCT City) AS variants, count(*) AS rows
FROM n GROUP BY city_norm, country HAVING count(DISTINCT City) >= 2"""


SALE_LINE_REASONS_SQL = f"""WITH {sql_text.cleaned_exports()}, known_c AS (
  SELECT DISTINCT CustomerID AS known_customer FROM c WHERE CustomerID IS NOT NULL
), known_p AS (
  SELECT DISTINCT ProductID AS known_product FROM p WHERE ProductID IS NOT NULL
), copies AS (
  SELECT t.*, row_number() OVER (PARTITION BY TransactionID, CustomerID, ProductID, Timestamp, Quantity
                                 ORDER BY _ord) AS copy_no
  FROM t
), lines AS (
  SELECT copies.*, known_customer IS NOT NULL AS customer_known, known_product IS NOT NULL AS product_known
  FROM copies LEFT JOIN known_c ON copies.CustomerID = known_customer
  LEFT JOIN known_p ON copies.ProductID = known_product
), reasons AS (
  SELECT _ord, TransactionID, 'bad_timestamp' AS reason FROM lines WHERE {sql_text.sale_time('Timestamp')} IS NULL
  UNION ALL SELECT _ord, TransactionID, 'missing_customer' FROM lines WHERE CustomerID IS NULL
  UNION ALL SELECT _ord, TransactionID, 'unknown_customer' FROM lines WHERE CustomerID IS NOT NULL AND NOT customer_known
  UNION ALL SELECT _ord, TransactionID, 'missing_product' FROM lines WHERE ProductID IS NULL
  UNION ALL SELECT _ord, TransactionID, 'unknown_product' FROM lines WHERE ProductID IS NOT NULL AND NOT product_known
  UNION ALL SELECT _ord, TransactionID, 'bad_quantity' FROM lines WHERE Quantity IS NULL OR Quantity < 1
  UNION ALL SELECT _ord, TransactionID, 'repeated_line' FROM lines WHERE copy_no > 1
)
SELECT _ord, TransactionID, reason FROM reasons"""


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        col = f'"{f.name}"'
        blank = (f"count(*) FILTER (WHERE regexp_full_match({col}, '\\s*'))" if f.dataType.typeName() == "string"
                 else "0")
        parts.append(f"""SELECT '{table}' AS "table", '{f.name}' AS "column", count(*) AS rows,
       count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values, CAST({blank} AS BIGINT) AS blank
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, s) for t, s in [("shop_customers", schemas.SHOP_CUSTOMERS), ("shop_products", schemas.SHOP_PRODUCTS),
                                    ("shop_transactions", schemas.SHOP_TRANSACTIONS),
                                    ("store_products", schemas.STORE_PRODUCTS), ("store_users", schemas.STORE_USERS),
                                    ("store_carts", schemas.STORE_CARTS), ("cart_feed", schemas.CART_FEED)])
