"""Star and snowflake models from the flat retail exports.

Rules shared by every table:

* Missing-value tokens in text count as null (see ``functions.text``).
* "First" means lowest ``_ord`` (the export's row position).
* Surrogate keys are stable hashes of each table's grain, so a fact can
  carry a dimension's key without joining to the stored dimension, and a
  rerun reproduces every key.
* A fact looks a customer or product up by id alone: the id's first export
  row decides the dimension row (and so the key, price and attributes).
  Ids match null-safely; an unknown id gives null key and attributes.

``build_*`` functions take and return DataFrames; the functions named after
a table take ``(spark, source_root)`` and read the exports themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from stellate.functions import is_weekend, packed_keys, parse_sale_time, sql_text, surrogate_key, unpacked_keys
from stellate.functions.timeparse import half_year
from stellate.operators import keep_first, lookup
from stellate.sources import read_retail


# ---------------------------------------------------------------- keys

def product_key(product_id: Column, product_name: Column) -> Column:
    return surrogate_key("dim_product", product_id, product_name)


def customer_key(customer_id: Column, first_name: Column, last_name: Column) -> Column:
    return surrogate_key("dim_customer", customer_id, first_name, last_name)


def country_key(country: Column) -> Column:
    return surrogate_key("dim_country", country)


def city_key(city: Column, country: Column) -> Column:
    return surrogate_key("dim_city", city, country)


def date_key(transaction_time: Column) -> Column:
    return surrogate_key("dim_date", transaction_time, types=[TimestampNTZType()])


def transaction_key(transaction_id: Column) -> Column:
    return surrogate_key("fact_transaction", transaction_id)


# ---------------------------------------------------------------- dimensions

def build_dim_product(products: DataFrame) -> DataFrame:
    """One row per (ProductID, ProductName); the group's first row gives category and price."""
    first = keep_first(products, ["ProductID", "ProductName"], ["_ord"])
    return first.select(
        product_key(F.col("ProductID"), F.col("ProductName")).alias("product_key"),
        F.col("ProductID").alias("product_id"), F.col("ProductName").alias("product_name"),
        F.col("Category").alias("category"), F.col("Price").alias("price"))


def build_star_dim_customer(customers: DataFrame) -> DataFrame:
    """One row per (CustomerID, FirstName, LastName); the group's first row gives the attributes."""
    first = keep_first(customers, ["CustomerID", "FirstName", "LastName"], ["_ord"])
    return first.select(
        customer_key(F.col("CustomerID"), F.col("FirstName"), F.col("LastName")).alias("customer_key"),
        F.col("CustomerID").alias("customer_id"), F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"), F.col("Email").alias("email"),
        F.col("Phone").alias("phone_number"), F.col("Address").alias("address"), F.col("City").alias("city"),
        F.col("Country").alias("country"), F.col("Age").alias("age"), F.col("Gender").alias("gender"))


def build_dim_country(customers: DataFrame) -> DataFrame:
    """Distinct countries, a missing one included."""
    return customers.select(F.col("Country").alias("country")).distinct().select(
        country_key(F.col("country")).alias("country_key"), "country")


def build_dim_city(customers: DataFrame) -> DataFrame:
    """Distinct (city, country) pairs; ``country_key`` is null when either is null."""
    pairs = customers.select(F.col("City").alias("city"), F.col("Country").alias("country")).distinct()
    return pairs.select(
        city_key(F.col("city"), F.col("country")).alias("city_key"), "city", "country",
        F.when(F.col("city").isNotNull() & F.col("country").isNotNull(), country_key(F.col("country")))
        .alias("country_key"))


def customer_city(customers: DataFrame) -> DataFrame:
    """Per CustomerID, the first export row that has a city: its city, country and city key.

    An aggregate (the minimum of an (``_ord``, city, country) record), so a
    customer id with many rows is reduced map-side before the shuffle.
    """
    first_city = F.min(F.when(F.col("City").isNotNull(), F.struct("_ord", "City", "Country")))
    agg = customers.groupBy("CustomerID").agg(first_city.alias("c"))
    return agg.select(
        "CustomerID", F.col("c.City").alias("city"), F.col("c.Country").alias("country"),
        F.when(F.col("c").isNotNull(), city_key(F.col("c.City"), F.col("c.Country"))).alias("city_key"))


def build_snowflake_dim_customer(customers: DataFrame) -> DataFrame:
    """One row per (CustomerID, FirstName, LastName) pointing to the customer's city row.

    The city is that of the customer id's first row with a city (matched on
    city and country), shared by all rows of the id.
    """
    first = keep_first(customers, ["CustomerID", "FirstName", "LastName"], ["_ord"])
    with_city = lookup(first, customer_city(customers), [("CustomerID", "CustomerID")], {"city_key": "city_key"})
    return with_city.select(
        customer_key(F.col("CustomerID"), F.col("FirstName"), F.col("LastName")).alias("customer_key"),
        F.col("CustomerID").alias("customer_id"), F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"), F.col("Email").alias("email"),
        F.col("Phone").alias("phone_number"), F.col("Address").alias("address"), F.col("Age").alias("age"),
        F.col("Gender").alias("gender"), "city_key")


def date_attributes(ts: Column) -> list[Column]:
    return [is_weekend(ts).alias("is_weekend"), F.month(ts).cast("long").alias("month"),
            F.year(ts).cast("long").alias("year"), F.quarter(ts).cast("long").alias("quarter"),
            half_year(ts).alias("half_year")]


def build_dim_date(transactions: DataFrame) -> DataFrame:
    """Distinct parsed sale times (a null row when any time is unparsable) with calendar attributes."""
    times = transactions.select(parse_sale_time(F.col("Timestamp")).alias("transaction_date")).distinct()
    ts = F.col("transaction_date")
    return times.select(date_key(ts).alias("date_key"), "transaction_date", *date_attributes(ts))


# ---------------------------------------------------------------- lookups for facts

def customer_lookup(customers: DataFrame, with_city: bool = False) -> DataFrame:
    """Per CustomerID: the key of its first row's dimension row (and, optionally, its city row)."""
    first = F.min(F.struct("_ord", "FirstName", "LastName")).alias("f")
    aggs = [first]
    if with_city:
        aggs.append(F.min(F.when(F.col("City").isNotNull(), F.struct("_ord", "City", "Country"))).alias("c"))
    agg = customers.groupBy("CustomerID").agg(*aggs)
    cols = [F.col("CustomerID").alias("lk_customer_id"),
            customer_key(F.col("CustomerID"), F.col("f.FirstName"), F.col("f.LastName")).alias("customer_key")]
    if with_city:
        cols += [F.col("c.City").alias("city"),
                 F.when(F.col("c.City").isNotNull() & F.col("c.Country").isNotNull(), F.col("c.Country"))
                 .alias("country"),
                 F.when(F.col("c").isNotNull(), city_key(F.col("c.City"), F.col("c.Country"))).alias("city_key")]
    return agg.select(*cols)


def product_lookup(products: DataFrame) -> DataFrame:
    """Per ProductID: key, price, name and category of its first row's dimension row."""
    agg = products.groupBy("ProductID").agg(F.min(F.struct("_ord", "ProductName", "Category", "Price")).alias("f"))
    return agg.select(
        F.col("ProductID").alias("lk_product_id"),
        product_key(F.col("ProductID"), F.col("f.ProductName")).alias("product_key"),
        F.col("f.Price").alias("transaction_price"), F.col("f.ProductName").alias("product_name"),
        F.col("f.Category").alias("category"))


def _with_lookups(tx: DataFrame, customers: DataFrame, products: DataFrame, customer_city_cols: bool,
                  product_cols: bool) -> DataFrame:
    cl = customer_lookup(customers, with_city=customer_city_cols)
    take_c = {"customer_key": "customer_key", "lk_customer_id": "lk_customer_id"}
    if customer_city_cols:
        take_c.update({"city": "city", "country": "country", "city_key": "city_key"})
    # Lines take their keys through the next shuffle at half the length.
    out = packed_keys(lookup(tx, cl, [("CustomerID", "lk_customer_id")], take_c))
    pl = product_lookup(products)
    take_p = {"product_key": "product_key", "transaction_price": "transaction_price"}
    if product_cols:
        take_p.update({"lk_product_id": "lk_product_id", "product_name": "product_name", "category": "category"})
    return unpacked_keys(lookup(out, pl, [("ProductID", "lk_product_id")], take_p))


# ---------------------------------------------------------------- facts

def build_star_fact(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """All sales lines, one row per transaction, with keys, price and date."""
    tx = keep_first(transactions, ["TransactionID"], ["_ord"])
    joined = _with_lookups(tx, customers, products, False, False)
    return joined.select(
        transaction_key(F.col("TransactionID")).alias("transaction_key"),
        F.col("TransactionID").alias("transaction_id"),
        parse_sale_time(F.col("Timestamp")).cast("date").alias("transaction_date"),
        F.col("Quantity").alias("quantity"), "transaction_price",
        (F.col("Quantity") * F.col("transaction_price")).alias("sales"), "product_key", "customer_key")


def build_snowflake_fact(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """All sales lines, one row per transaction, with customer, product and date keys."""
    tx = keep_first(transactions, ["TransactionID"], ["_ord"])
    joined = _with_lookups(tx, customers, products, False, False)
    return joined.select(
        transaction_key(F.col("TransactionID")).alias("transaction_key"),
        F.col("TransactionID").alias("transaction_id"), F.col("Quantity").alias("quantity"), "transaction_price",
        (F.col("Quantity") * F.col("transaction_price")).alias("sales"), "product_key", "customer_key",
        date_key(parse_sale_time(F.col("Timestamp"))).alias("date_key"))


def build_sales_view(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The snowflake fact with the attributes its keys lead to, for reporting.

    Equal to joining the fact to dim_customer -> dim_city -> dim_country,
    dim_product and dim_date by key: the lookup row of an id is the first
    row of its dimension group, so it carries that row's attributes, and the
    date attributes are functions of the parsed time itself.  Doing it in
    the two lookups the fact needs anyway saves one shuffle per dimension.
    """
    tx = keep_first(transactions, ["TransactionID"], ["_ord"])
    joined = _with_lookups(tx, customers, products, True, True)
    ts = parse_sale_time(F.col("Timestamp"))
    return joined.select(
        transaction_key(F.col("TransactionID")).alias("transaction_key"),
        F.col("TransactionID").alias("transaction_id"), F.col("Quantity").alias("quantity"), "transaction_price",
        (F.col("Quantity") * F.col("transaction_price")).alias("sales"), "product_key", "customer_key",
        date_key(ts).alias("date_key"),
        F.when(F.col("customer_key").isNotNull(), F.col("lk_customer_id")).alias("customer_id"),
        "city", "country", "city_key",
        F.when(F.col("product_key").isNotNull(), F.col("lk_product_id")).alias("product_id"),
        "product_name", "category", ts.alias("transaction_date"), *date_attributes(ts))


def build_keyed_sales_staging(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw sales line (none dropped) with customer, product and date keys and the list price."""
    joined = _with_lookups(transactions, customers, products, False, False)
    return joined.select(*transactions.columns, "customer_key", "product_key", "transaction_price",
                         date_key(parse_sale_time(F.col("Timestamp"))).alias("date_key"))


def build_fact_from_keyed_staging(keyed: DataFrame) -> DataFrame:
    """The snowflake fact from keyed sales staging: first line per transaction, measures computed."""
    first = unpacked_keys(keep_first(packed_keys(keyed), ["TransactionID"], ["_ord"]))
    return first.select(
        transaction_key(F.col("TransactionID")).alias("transaction_key"),
        F.col("TransactionID").alias("transaction_id"), F.col("Quantity").alias("quantity"), "transaction_price",
        (F.col("Quantity") * F.col("transaction_price")).alias("sales"), "product_key", "customer_key", "date_key")


SNOWFLAKE_SALE = ["transaction_id", "quantity", "sales", "product_id", "customer_id", "city", "country", "transaction_date",
                  "is_weekend"]


def join_snowflake(tables: dict[str, DataFrame]) -> DataFrame:
    """The snowflake fact joined to its dimensions through every key (null beyond a null key), all columns."""
    out = tables["fact_transaction"].join(tables["dim_product"].select("product_key", "product_id"), "product_key", "left")
    out = out.join(tables["dim_customer"].select("customer_key", "customer_id", "city_key"), "customer_key", "left")
    out = out.join(tables["dim_city"].select("city_key", "city", "country_key"), "city_key", "left")
    out = out.join(tables["dim_country"].select("country_key", "country"), "country_key", "left")
    return out.join(tables["dim_date"].select("date_key", "transaction_date", "is_weekend"), "date_key", "left")


# ---------------------------------------------------------------- jobs over a source folder

def retail_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_product(read_retail(spark, root)["products"])


def star_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return build_star_dim_customer(read_retail(spark, root)["customers"])


def star_fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return build_star_fact(t["transactions"], t["customers"], t["products"])


def snowflake_dim_country(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_country(read_retail(spark, root)["customers"])


def snowflake_dim_city(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_city(read_retail(spark, root)["customers"])


def snowflake_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return build_snowflake_dim_customer(read_retail(spark, root)["customers"])


def snowflake_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_date(read_retail(spark, root)["transactions"])


def snowflake_fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return build_snowflake_fact(t["transactions"], t["customers"], t["products"])


def sales_view(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return build_sales_view(t["transactions"], t["customers"], t["products"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_K = sql_text.key
_CTES = sql_text.cleaned_exports()

PRODUCT_DIMENSION_SQL = f"""WITH {_CTES}, f AS (
  SELECT *, row_number() OVER (PARTITION BY ProductID, ProductName ORDER BY _ord) AS rn FROM p
)
SELECT {_K('dim_product', 'ProductID', 'ProductName')} AS product_key, ProductID AS product_id,
       ProductName AS product_name, Category AS category, Price AS price
FROM f WHERE rn = 1"""

STAR_CUSTOMER_DIMENSION_SQL = f"""WITH {_CTES}, f AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID, FirstName, LastName ORDER BY _ord) AS rn FROM c
)
SELECT {_K('dim_customer', 'CustomerID', 'FirstName', 'LastName')} AS customer_key, CustomerID AS customer_id,
       FirstName AS first_name, LastName AS last_name, Email AS email, Phone AS phone_number, Address AS address,
       City AS city, Country AS country, Age AS age, Gender AS gender
FROM f WHERE rn = 1"""

COUNTRY_DIMENSION_SQL = f"""WITH {_CTES}, d AS (SELECT DISTINCT Country AS country FROM c)
SELECT {_K('dim_country', 'country')} AS country_key, country FROM d"""

CITY_DIMENSION_SQL = f"""WITH {_CTES}, d AS (SELECT DISTINCT City AS city, Country AS country FROM c)
SELECT {_K('dim_city', 'city', 'country')} AS city_key, city, country,
       CASE WHEN city IS NOT NULL AND country IS NOT NULL THEN {_K('dim_country', 'country')} END AS country_key
FROM d"""

SNOWFLAKE_CUSTOMER_DIMENSION_SQL = f"""WITH {_CTES}, f AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID, FirstName, LastName ORDER BY _ord) AS rn FROM c
), fc AS (
  SELECT CustomerID, City, Country FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _ord) AS rn FROM c WHERE City IS NOT NULL
  ) WHERE rn = 1
)
SELECT {_K('dim_customer', 'f.CustomerID', 'f.FirstName', 'f.LastName')} AS customer_key,
       f.CustomerID AS customer_id, f.FirstName AS first_name, f.LastName AS last_name, f.Email AS email,
       f.Phone AS phone_number, f.Address AS address, f.Age AS age, f.Gender AS gender,
       CASE WHEN fc.City IS NOT NULL THEN {_K('dim_city', 'fc.City', 'fc.Country')} END AS city_key
FROM f LEFT JOIN fc ON f.CustomerID IS NOT DISTINCT FROM fc.CustomerID
WHERE f.rn = 1"""

DATE_DIMENSION_SQL = f"""WITH {_CTES}, d AS (SELECT DISTINCT {sql_text.sale_time('Timestamp')} AS ts FROM t)
SELECT {_K('dim_date', sql_text.timestamp_text('ts'))} AS date_key, ts AS transaction_date,
       coalesce(dayofweek(ts) IN (0, 6), false) AS is_weekend, CAST(month(ts) AS BIGINT) AS month,
       CAST(year(ts) AS BIGINT) AS year, CAST(quarter(ts) AS BIGINT) AS quarter,
       CAST((month(ts) - 1) // 6 + 1 AS BIGINT) AS half_year
FROM d"""


def _fact_sql(star: bool) -> str:
    date_col = (f"CAST({sql_text.sale_time('tx.Timestamp')} AS DATE) AS transaction_date, " if star else "")
    date_key_col = ("" if star else
                    f", {_K('dim_date', sql_text.timestamp_text(sql_text.sale_time('tx.Timestamp')))} AS date_key")
    return f"""WITH {_CTES}, tx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY _ord) AS rn FROM t) WHERE rn = 1
), fc AS (
  SELECT CustomerID, FirstName, LastName, 1 AS present FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _ord) AS rn FROM c) WHERE rn = 1
), fp AS (
  SELECT ProductID, ProductName, Price, 1 AS present FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY _ord) AS rn FROM p) WHERE rn = 1
)
SELECT {_K('fact_transaction', 'tx.TransactionID')} AS transaction_key, tx.TransactionID AS transaction_id,
       {date_col}tx.Quantity AS quantity, fp.Price AS transaction_price, tx.Quantity * fp.Price AS sales,
       CASE WHEN fp.present = 1 THEN {_K('dim_product', 'fp.ProductID', 'fp.ProductName')} END AS product_key,
       CASE WHEN fc.present = 1 THEN {_K('dim_customer', 'fc.CustomerID', 'fc.FirstName', 'fc.LastName')} END
         AS customer_key{date_key_col}
FROM tx
LEFT JOIN fc ON tx.CustomerID IS NOT DISTINCT FROM fc.CustomerID
LEFT JOIN fp ON tx.ProductID IS NOT DISTINCT FROM fp.ProductID"""


SNOWFLAKE_FACT_SQL = _fact_sql(star=False)
STAR_FACT_SQL = _fact_sql(star=True)
