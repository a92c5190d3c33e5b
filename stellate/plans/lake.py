"""Warehouse model from nested product, user and cart documents.

Flow: documents -> clean (flattened) tables -> initial staging (products
LEFT JOIN cart lines FULL JOIN users) -> final staging (coerced, filled,
title-cased, renamed, masked, de-duplicated) -> dimensions and facts.

Filling gaps creates "unknown" members on purpose: users without a purchase
become lines of product 0 named ``NA``, unsold products and carts of unknown
users belong to customer 0 named ``Na Na``, and a missing sale date forms
its own date row with month and year 0.

Every key is a stable hash of its table's grain computed from the staging
row itself.  Writing keys back onto staging (the warehouse's ``UPDATE ...
FROM`` against each dimension) is therefore a projection rather than three
joins, and a fact row's sale key follows from its (sales_id, customer_key).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stellate.functions import parse_instant, surrogate_key, title_case, utc_date
from stellate.functions.sql_text import key as _sql_key
from stellate.operators import (add_null_columns, coerce, explode_records, fill_by_type, flatten_struct,
                                full_join_split, left_join_split, lookup, mask, nan_to_null)
from stellate.session import shared_dir
from stellate.sources import LoadAudit, RunLog, StoredTable, files_state, read_documents, schemas, source_path

STAGING_RENAMES = {"title": "product_name", "rate": "rating", "firstname": "first_name",
                   "lastname": "last_name", "geolocation_lat": "latitude", "geolocation_long": "longitude",
                   "date": "sale_date"}
TITLE_CASED = ["firstname", "lastname", "street"]
MASKED = ["password", "phone"]
KEY_COLUMNS = ["product_key", "customer_key", "date_key", "sale_key"]
INITIAL_COLUMNS = [f.name for f in schemas.LAKE_STAGING_INITIAL.fields]
FINAL_COLUMNS = [f.name for f in schemas.LAKE_STAGING_FINAL.fields]


# ---------------------------------------------------------------- keys

def product_key(product_id: Column, product_name: Column) -> Column:
    return surrogate_key("lake_dim_product", product_id, product_name)


def customer_key(customer_id: Column, first_name: Column, last_name: Column) -> Column:
    return surrogate_key("lake_dim_customer", customer_id, first_name, last_name)


def date_key(sale_date: Column) -> Column:
    return surrogate_key("lake_dim_date", sale_date, types=[DateType()])


def city_key(city: Column) -> Column:
    return surrogate_key("lake_dim_city", city)


def sale_key(sales_id: Column, customer_key_col: Column) -> Column:
    return surrogate_key("lake_fact_sale", sales_id, customer_key_col)


# ---------------------------------------------------------------- clean tables

def build_products_clean(products: DataFrame) -> DataFrame:
    """Product documents with ``rating`` replaced by its ``rate`` and ``count`` fields."""
    return flatten_struct(products, "rating")


def build_sales_clean(carts: DataFrame) -> DataFrame:
    """One row per cart line (one null line for an empty or missing list) with UTC date, month and year."""
    lines = explode_records(carts.select("id", "userId", "date", "products"), "products")
    day = utc_date(parse_instant(F.col("date")))
    return lines.select("id", "userId", "productId", "quantity", day.alias("date")).withColumns({
        "month": F.month("date").cast("long"), "year": F.year("date").cast("long")})


def build_users_clean(users: DataFrame) -> DataFrame:
    """User documents with ``name`` and ``address`` flattened; geolocation as ``geolocation_lat/long``."""
    return flatten_struct(flatten_struct(users, "name"), "address")


# ---------------------------------------------------------------- staging

def _staging_sides(products_clean: DataFrame, sales_clean: DataFrame, users_clean: DataFrame):
    p = products_clean.select(F.col("id").alias("product_id"), "title", "description", "category", "price", "image",
                              "rate", "count")
    s = sales_clean.select(F.col("id").alias("sales_id"), F.col("userId").alias("__user_id"),
                           F.col("productId").alias("__product_id"), "quantity", "date", "month", "year")
    u = users_clean.select(F.col("id").alias("customer_id"), "firstname", "lastname", "email", "phone", "username",
                           "password", "city", "street", "number", "zipcode", "geolocation_lat", "geolocation_long")
    # Hashing users and products lets the lines stream past, so a task needs no room for those of a hot product or user.
    return p.hint("shuffle_hash"), s, u.hint("shuffle_hash")


def build_staging_initial(products_clean: DataFrame, sales_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Products LEFT JOIN cart lines (on product id) FULL JOIN users (on user id).

    Unsold products and users without carts survive with nulls; lines of
    unknown products and empty carts are lost.  Both outer joins are built
    so that a hot product or user does not land in one task
    (``operators.lookup``).  What has no partner is found from the pairs of
    user and product alone, so all other columns of the carts are read once.
    """
    p, s, u = _staging_sides(products_clean, sales_clean, users_clean)
    pairs = s.select("__user_id", "__product_id").distinct()
    buyers = pairs.join(p.select("product_id"), pairs["__product_id"] == p["product_id"], "left_semi").select("__user_id")
    ps = left_join_split(p, s, "product_id", "__product_id", right_keys=pairs.select("__product_id"))
    psu = full_join_split(ps, u, "__user_id", "customer_id", left_keys=buyers)
    return psu.select(*INITIAL_COLUMNS)


def build_staging_sold_only(products_clean: DataFrame, sales_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Initial staging with inner joins: only sold products bought by known users."""
    p, s, u = _staging_sides(products_clean, sales_clean, users_clean)
    su = s.join(u, s["__user_id"] == u["customer_id"], "inner")
    return su.join(p, su["__product_id"] == p["product_id"], "inner").select(*INITIAL_COLUMNS)


def _cleansed(rows: DataFrame) -> DataFrame:
    """Rows of initial staging, or of some of its columns: coerced, filled by type, title-cased, renamed and masked."""
    filled = fill_by_type(nan_to_null(coerce(rows, schemas.LAKE_STAGING_TYPES)))
    cased = filled.withColumns({c: title_case(F.col(c)) for c in TITLE_CASED if c in rows.columns})
    return mask(cased.withColumnsRenamed(STAGING_RENAMES), [c for c in MASKED if c in rows.columns])


def build_staging_final(initial: DataFrame) -> DataFrame:
    """Coerce, fill by type, title-case, rename, mask and drop duplicate rows; add empty key columns."""
    return add_null_columns(_cleansed(initial).distinct(), KEY_COLUMNS).select(*FINAL_COLUMNS)


def _contents(side: DataFrame, key: str, ref: str) -> tuple[DataFrame, DataFrame, Column]:
    """Which contents, after cleansing, the ids of ``side`` have, and the contents, one row each.

    ``ref`` names a content by its id and a hash of all its columns.  The last
    value is the ``ref`` of the content that stands for a missing partner.
    """
    nothing = side.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in side.schema.fields])

    def named(rows: DataFrame) -> DataFrame:
        # Cleansing fills plain columns only, so the id inside the record stays as it was.
        clean = _cleansed(rows.withColumn("__raw", F.struct(F.col(key).alias("id"))))
        columns = [c for c in clean.columns if c != "__raw"]
        return clean.select(F.struct(F.col(key).alias("id"), F.xxhash64(*columns).alias("hash")).alias(ref), F.col("__raw.id").alias("__id"), *columns)

    blank = named(nothing).select(f"{ref}.*").first()
    ids = named(side).select("__id", ref).distinct()
    return ids, named(side.unionByName(nothing)).drop("__id").distinct(), F.struct(F.lit(blank["id"]).alias("id"), F.lit(blank["hash"]).alias("hash"))


def build_staging_final_from(products_clean: DataFrame, sales_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """``build_staging_final`` of ``build_staging_initial``, which compares short rows instead of whole ones.

    Lines first get only references to the contents of their product and user.
    Duplicates are dropped among these short rows, and then the contents are added.
    """
    p, s, u = _staging_sides(products_clean, sales_clean, users_clean)
    (goods, products, no_product), (people, users, nobody) = _contents(p, "product_id", "__product"), _contents(u, "customer_id", "__user")
    sale = ["sales_id", "quantity", "date", "month", "year"]
    no_sale = [F.lit(None).cast(s.schema[c].dataType).alias(c) for c in sale]
    pairs = s.select("__user_id", "__product_id").distinct()
    buyers = pairs.join(goods, pairs["__product_id"] == goods["__id"], "left_semi").select("__user_id").distinct()
    of_goods = s.join(goods.hint("shuffle_hash"), s["__product_id"] == goods["__id"]).drop("__id")
    lines = of_goods.join(people.hint("shuffle_hash"), of_goods["__user_id"] == people["__id"], "left") \
        .select("__product", F.coalesce("__user", nobody).alias("__user"), *sale)
    unsold = goods.join(pairs.select("__product_id").distinct(), F.col("__id") == F.col("__product_id"), "left_anti").select("__product", nobody.alias("__user"), *no_sale)
    idle = people.join(buyers, F.col("__id") == F.col("__user_id"), "left_anti").select(no_product.alias("__product"), "__user", *no_sale)
    rows = _cleansed(lines.unionByName(unsold).unionByName(idle)).distinct()
    return add_null_columns(rows.join(users.hint("shuffle_hash"), "__user").join(products.hint("shuffle_hash"), "__product"), KEY_COLUMNS).select(*FINAL_COLUMNS)


def with_keys(final: DataFrame) -> DataFrame:
    """Final staging with product, customer and date keys written back (every column kept)."""
    return final.withColumns({
        "product_key": product_key(F.col("product_id"), F.col("product_name")),
        "customer_key": customer_key(F.col("customer_id"), F.col("first_name"), F.col("last_name")),
        "date_key": F.when(F.col("sale_date").isNotNull(), date_key(F.col("sale_date"))),
    })


KEYED_COLUMNS = ["product_id", "product_name", "sales_id", "customer_id", "first_name", "last_name", "sale_date",
                 "price", "quantity", "count", "city", "product_key", "customer_key", "date_key", "sale_key"]


def build_staging_keyed(final: DataFrame) -> DataFrame:
    """Final staging rows with their dimension keys; ``sale_key`` stays null."""
    return with_keys(final).select(*KEYED_COLUMNS)


# ---------------------------------------------------------------- dimensions

NO_DAY = -1 << 31  # stands for a missing date, before all others


def _first_day() -> Column:
    """Earliest sale date of a group (nulls first) as a number, which needs no sorting; see ``_as_day``."""
    return F.min(F.coalesce(F.unix_date("sale_date"), F.lit(NO_DAY)))


def _as_day(number: Column) -> Column:
    return F.when(number != NO_DAY, F.date_from_unix_date(number))


def build_dim_product(final: DataFrame) -> DataFrame:
    """One row per (product_id, product_name); descriptive columns come together from one row."""
    agg = final.groupBy("product_id", "product_name").agg(
        F.min(F.struct("description", "category", "image", "rating")).alias("a"))
    return agg.select(product_key(F.col("product_id"), F.col("product_name")).alias("product_key"),
                      "product_id", "product_name", "a.description", "a.category", "a.image", "a.rating")


def build_dim_city(final: DataFrame) -> DataFrame:
    """Distinct city texts (compared exactly), the fill value included."""
    return final.select("city").distinct().select(city_key(F.col("city")).alias("city_key"), "city")


def build_customer_city_key(final: DataFrame) -> DataFrame:
    """Per customer id, the city of its staging row with the earliest sale date (null dates first).

    The earliest day of each of its cities comes first: a minimum of numbers is
    kept in a hash table, while one with texts would sort all staging rows.
    """
    days = final.groupBy("customer_id", "city").agg(_first_day().alias("day"))
    agg = days.groupBy("customer_id").agg(F.min(F.struct("day", "city")).alias("e"))
    return agg.select("customer_id", F.col("e.city").alias("city"), city_key(F.col("e.city")).alias("city_key"))


def build_dim_customer(final: DataFrame) -> DataFrame:
    """One masked row per (customer_id, first_name, last_name) with the customer's city key."""
    agg = final.groupBy("customer_id", "first_name", "last_name").agg(F.min(F.struct(
        "email", "username", "password", "phone", "street", "number", "zipcode", "latitude", "longitude")).alias("a"))
    dim = agg.select(customer_key(F.col("customer_id"), F.col("first_name"), F.col("last_name")).alias("customer_key"),
                     "customer_id", "first_name", "last_name", "a.*")
    city = build_customer_city_key(final).select(F.col("customer_id").alias("cc_id"), "city_key")
    out = lookup(dim, city, [("customer_id", "cc_id")], {"city_key": "city_key"}, null_safe=False)
    return out.select(*[f.name for f in schemas.LAKE_DIM_CUSTOMER.fields])


def build_dim_date(final: DataFrame) -> DataFrame:
    """Distinct sale dates with month and year; the null date row has month 0 and year 0."""
    d = final.select("sale_date").distinct()
    return d.select(date_key(F.col("sale_date")).alias("date_key"), "sale_date",
                    F.coalesce(F.month("sale_date"), F.lit(0)).cast("long").alias("month"),
                    F.coalesce(F.year("sale_date"), F.lit(0)).cast("long").alias("year"))


# ---------------------------------------------------------------- facts

def _sale_lines(final: DataFrame) -> DataFrame:
    """Keyed staging rows of real sales (sales_id > 0; 0 is the fill value for "no sale")."""
    keyed = with_keys(final).where(F.col("sales_id") > 0)
    return keyed.withColumn("sale_key", sale_key(F.col("sales_id"), F.col("customer_key")))


def build_fact_sale(final: DataFrame) -> DataFrame:
    """One row per (sales_id, customer_key) with the key of the group's earliest sale date (nulls first)."""
    agg = _sale_lines(final).groupBy("sales_id", "customer_key").agg(_first_day().alias("day")).withColumn("day", _as_day(F.col("day")))
    return agg.select(sale_key(F.col("sales_id"), F.col("customer_key")).alias("sale_key"), "sales_id",
                      "customer_key",
                      F.when(F.col("day").isNotNull(), date_key(F.col("day"))).alias("date_key"))


def product_sale_key(final_columns: list[str]) -> Column:
    """Key of one junction row: the hash of its whole final staging row, which is unique after de-duplication."""
    cols = [c for c in final_columns if c not in KEY_COLUMNS]
    types = [schemas.LAKE_STAGING_FINAL[c].dataType for c in cols]
    return surrogate_key("lake_fact_sale_product", *[F.col(c) for c in cols], types=types)


def build_fact_sale_product(final: DataFrame) -> DataFrame:
    """One row per staged line that belongs to a sale: keys, price, quantity, stock and line total."""
    lines = _sale_lines(final)
    return lines.select(product_sale_key(final.columns).alias("product_sale_key"), "sale_key", "product_key", "price",
                        "quantity", (F.col("price") * F.col("quantity")).alias("total_sale"),
                        F.col("count").alias("stock"))


def build_sale_lines_enriched(final: DataFrame) -> DataFrame:
    """Junction rows with what their keys lead to: customer id, the sale's date and the customer's city.

    Same result as joining fact_sale_product to fact_sale, dim_date,
    dim_customer and dim_city by key.  The sale's earliest date is an
    aggregate over its lines joined back by sale key, and the city comes
    from the per-customer city lookup.
    """
    lines = _sale_lines(final)
    days = lines.groupBy(F.col("sale_key").alias("__sk")).agg(_as_day(_first_day()).alias("sale_day"))
    lines = lines.join(days, lines["sale_key"] == days["__sk"], "inner").drop("__sk")
    city = build_customer_city_key(final).select(F.col("customer_id").alias("cc_id"), F.col("city").alias("customer_city"))
    out = lookup(lines, city, [("customer_id", "cc_id")], {"customer_city": "customer_city"}, null_safe=False)
    return out.select("sale_key", "sales_id", "customer_id", "product_id", "quantity", "price",
                      (F.col("price") * F.col("quantity")).alias("total_sale"), "sale_day", "customer_city")


# ---------------------------------------------------------------- jobs over a source folder

def _clean(documents: dict[str, DataFrame]):
    return (build_products_clean(documents["products"]), build_sales_clean(documents["carts"]),
            build_users_clean(documents["users"]))


def final_staging_of(documents: dict[str, DataFrame]) -> DataFrame:
    return build_staging_final_from(*_clean(documents))


def staging_final_frame(spark: SparkSession, root: str) -> DataFrame:
    """Final staging, built once per session for the documents as they are now, and logged with its number of rows.

    It is stored under a name that follows from the files' names, sizes and
    times, so changed documents are staged anew.
    """
    state = files_state(spark, [source_path(root, name) for name in ("store_products", "store_users", "store_carts")])
    folder = f"{shared_dir(spark)}/document-staging"
    table = StoredTable(spark, f"{folder}/{state}", schemas.LAKE_STAGING_FINAL)
    if not table.version():
        started = time.perf_counter()
        rows = table.append(final_staging_of(read_documents(spark, root)))
        RunLog(spark, folder, "documents").add(LoadAudit("staging_final", rows, round(time.perf_counter() - started, 3)))
    return table.read()


def lake_products_clean(spark: SparkSession, root: str) -> DataFrame:
    return build_products_clean(read_documents(spark, root)["products"])


def lake_sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_clean(read_documents(spark, root)["carts"])


def lake_users_clean(spark: SparkSession, root: str) -> DataFrame:
    return build_users_clean(read_documents(spark, root)["users"])


def lake_staging_initial(spark: SparkSession, root: str) -> DataFrame:
    return build_staging_initial(*_clean(read_documents(spark, root)))


def lake_staging_sold_only(spark: SparkSession, root: str) -> DataFrame:
    return build_staging_sold_only(*_clean(read_documents(spark, root)))


def lake_staging_final(spark: SparkSession, root: str) -> DataFrame:
    return staging_final_frame(spark, root)


def lake_staging_keyed(spark: SparkSession, root: str) -> DataFrame:
    return build_staging_keyed(staging_final_frame(spark, root))


def lake_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_product(staging_final_frame(spark, root))


def lake_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_customer(staging_final_frame(spark, root))


def lake_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_date(staging_final_frame(spark, root))


def lake_dim_city(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_city(staging_final_frame(spark, root))


def lake_customer_city_key(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_city_key(staging_final_frame(spark, root))


def lake_fact_sale(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sale(staging_final_frame(spark, root))


def lake_fact_sale_product(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sale_product(staging_final_frame(spark, root))


def lake_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id (0 is the unknown customer): distinct sales, units and revenue."""
    lines = _sale_lines(staging_final_frame(spark, root))
    per_sale = lines.groupBy("customer_id", "sale_key").agg(
        F.sum("quantity").alias("u"), F.sum(F.col("price") * F.col("quantity")).alias("r"))
    return per_sale.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("u").cast("long").alias("units"), F.sum("r").alias("revenue"))


def lake_revenue_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales, lines and revenue per customer city and the sale's year and month."""
    lines = build_sale_lines_enriched(staging_final_frame(spark, root))
    lines = lines.select(F.col("customer_city").alias("city"), F.year("sale_day").cast("long").alias("year"),
                         F.month("sale_day").cast("long").alias("month"), "sale_key", "total_sale")
    per_sale = lines.groupBy("city", "year", "month", "sale_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_sale").alias("r"))
    return per_sale.groupBy("city", "year", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("n").cast("long").alias("lines"), F.sum("r").alias("revenue"))


def lake_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Junction fact rows with their sale's date, customer id and the customer's city."""
    return build_sale_lines_enriched(staging_final_frame(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PRODUCTS_CLEAN_SQL = """SELECT id, title, description, category, price, image, rating.rate AS rate, rating."count" AS "count"
FROM store_products"""

USERS_CLEAN_SQL = """SELECT id, email, username, password, phone, name.firstname AS firstname, name.lastname AS lastname,
       address.city AS city, address.street AS street, address."number" AS "number", address.zipcode AS zipcode,
       address.geolocation.lat AS geolocation_lat, address.geolocation.long AS geolocation_long
FROM store_users"""

SALES_CLEAN_SQL = """WITH lines AS (
  SELECT id, userId, date,
         unnest(CASE WHEN len(products) > 0 THEN products
                     ELSE [NULL::STRUCT(productId BIGINT, quantity BIGINT)] END) AS e
  FROM store_carts
), dated AS (
  SELECT id, userId, e.productId AS productId, e.quantity AS quantity,
         CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}(:?\\d{2})?)')
                THEN CAST(TRY_CAST(date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)
              WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(date AS DATE) END AS date
  FROM lines
)
SELECT id, userId, productId, quantity, date, CAST(month(date) AS BIGINT) AS month, CAST(year(date) AS BIGINT) AS year
FROM dated"""


def _staging_sql(product_join: str, user_join: str) -> str:
    return f"""WITH s AS ({SALES_CLEAN_SQL}), p AS ({PRODUCTS_CLEAN_SQL}), u AS ({USERS_CLEAN_SQL})
SELECT p.id AS product_id, p.title, p.description, p.category, p.price, p.image, p.rate, p."count",
       s.id AS sales_id, s.quantity, s.date, s.month, s.year, u.id AS customer_id, u.firstname, u.lastname, u.email,
       u.phone, u.username, u.password, u.city, u.street, u."number", u.zipcode, u.geolocation_lat,
       u.geolocation_long
FROM p {product_join} JOIN s ON p.id = s.productId {user_join} JOIN u ON s.userId = u.id"""


STAGING_INITIAL_SQL = _staging_sql("LEFT", "FULL OUTER")
STAGING_SOLD_ONLY_SQL = _staging_sql("INNER", "INNER")


def _title_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def _coordinate_sql(column: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({column}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(trim({column}) AS DOUBLE) END, 0.0)")


def _no_nan_sql(column: str) -> str:
    return f"coalesce(CASE WHEN isnan({column}) THEN NULL ELSE {column} END, 0.0)"


STAGING_FINAL_SQL = f"""WITH i AS ({STAGING_INITIAL_SQL}), t AS (
  SELECT coalesce(product_id, 0) AS product_id, coalesce(title, 'NA') AS product_name,
         coalesce(description, 'NA') AS description, coalesce(category, 'NA') AS category,
         {_no_nan_sql('price')} AS price, coalesce(image, 'NA') AS image, {_no_nan_sql('rate')} AS rating,
         coalesce("count", 0) AS "count", coalesce(sales_id, 0) AS sales_id, coalesce(quantity, 0) AS quantity,
         date AS sale_date, coalesce(month, 0) AS month, coalesce(year, 0) AS year,
         coalesce(customer_id, 0) AS customer_id, {_title_sql("coalesce(firstname, 'NA')")} AS first_name,
         {_title_sql("coalesce(lastname, 'NA')")} AS last_name, coalesce(email, 'NA') AS email,
         '***Masked***' AS phone, coalesce(username, 'NA') AS username, '***Masked***' AS password,
         coalesce(city, 'NA') AS city, {_title_sql("coalesce(street, 'NA')")} AS street,
         coalesce("number", 0) AS "number", coalesce(zipcode, 'NA') AS zipcode,
         {_coordinate_sql('geolocation_lat')} AS latitude, {_coordinate_sql('geolocation_long')} AS longitude
  FROM i
)
SELECT *, CAST(NULL AS VARCHAR) AS product_key, CAST(NULL AS VARCHAR) AS customer_key,
       CAST(NULL AS VARCHAR) AS date_key, CAST(NULL AS VARCHAR) AS sale_key
FROM (SELECT DISTINCT * FROM t)"""

_KEYS_SQL = f"""
  {_sql_key('lake_dim_product', 'CAST(product_id AS VARCHAR)', 'product_name')} AS k_product,
  {_sql_key('lake_dim_customer', 'CAST(customer_id AS VARCHAR)', 'first_name', 'last_name')} AS k_customer,
  CASE WHEN sale_date IS NOT NULL THEN {_sql_key('lake_dim_date', "strftime(sale_date, '%Y-%m-%d')")} END AS k_date"""

STAGING_KEYED_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), k AS (SELECT *, {_KEYS_SQL} FROM f)
SELECT product_id, product_name, sales_id, customer_id, first_name, last_name, sale_date, price, quantity, "count",
       city, k_product AS product_key, k_customer AS customer_key, k_date AS date_key, sale_key
FROM k"""

DIM_PRODUCT_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), a AS (
  SELECT product_id, product_name,
         min(struct_pack(description := description, category := category, image := image, rating := rating)) AS a
  FROM f GROUP BY product_id, product_name
)
SELECT {_sql_key('lake_dim_product', 'CAST(product_id AS VARCHAR)', 'product_name')} AS product_key, product_id,
       product_name, a.description, a.category, a.image, a.rating
FROM a"""

DIM_CITY_SQL = f"""WITH f AS ({STAGING_FINAL_SQL})
SELECT {_sql_key('lake_dim_city', 'city')} AS city_key, city FROM (SELECT DISTINCT city FROM f)"""

DIM_DATE_SQL = f"""WITH f AS ({STAGING_FINAL_SQL})
SELECT {_sql_key('lake_dim_date', "strftime(sale_date, '%Y-%m-%d')")} AS date_key, sale_date,
       CAST(coalesce(month(sale_date), 0) AS BIGINT) AS month, CAST(coalesce(year(sale_date), 0) AS BIGINT) AS year
FROM (SELECT DISTINCT sale_date FROM f)"""

_CITY_OF_CUSTOMER = """SELECT customer_id,
         min(struct_pack(dated := sale_date IS NOT NULL, sale_date := sale_date, city := city)).city AS city
  FROM f GROUP BY customer_id"""

CUSTOMER_CITY_KEY_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), c AS ({_CITY_OF_CUSTOMER})
SELECT customer_id, city, {_sql_key('lake_dim_city', 'city')} AS city_key FROM c"""

DIM_CUSTOMER_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), c AS ({_CITY_OF_CUSTOMER}), a AS (
  SELECT customer_id, first_name, last_name,
         min(struct_pack(email := email, username := username, password := password, phone := phone,
                         street := street, "number" := "number", zipcode := zipcode, latitude := latitude,
                         longitude := longitude)) AS a
  FROM f GROUP BY customer_id, first_name, last_name
)
SELECT {_sql_key('lake_dim_customer', 'CAST(a.customer_id AS VARCHAR)', 'first_name', 'last_name')} AS customer_key,
       a.customer_id, first_name, last_name, a.a.email, a.a.username, a.a.password, a.a.phone, a.a.street,
       a.a."number", a.a.zipcode, a.a.latitude, a.a.longitude, {_sql_key('lake_dim_city', 'c.city')} AS city_key
FROM a JOIN c ON a.customer_id = c.customer_id"""

FACT_SALE_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), k AS (SELECT *, {_KEYS_SQL} FROM f WHERE sales_id > 0), s AS (
  SELECT sales_id, k_customer, min(struct_pack(dated := sale_date IS NOT NULL, sale_date := sale_date)).sale_date AS d
  FROM k GROUP BY sales_id, k_customer
)
SELECT {_sql_key('lake_fact_sale', 'CAST(sales_id AS VARCHAR)', 'k_customer')} AS sale_key, sales_id,
       k_customer AS customer_key,
       CASE WHEN d IS NOT NULL THEN {_sql_key('lake_dim_date', "strftime(d, '%Y-%m-%d')")} END AS date_key
FROM s"""

_ROW_TEXT = [
    "CAST(product_id AS VARCHAR)", "product_name", "description", "category", "CAST(price AS VARCHAR)", "image",
    "CAST(rating AS VARCHAR)", 'CAST("count" AS VARCHAR)', "CAST(sales_id AS VARCHAR)", "CAST(quantity AS VARCHAR)",
    "strftime(sale_date, '%Y-%m-%d')", "CAST(month AS VARCHAR)", "CAST(year AS VARCHAR)",
    "CAST(customer_id AS VARCHAR)", "first_name", "last_name", "email", "phone", "username", "password", "city",
    "street", 'CAST("number" AS VARCHAR)', "zipcode", "CAST(latitude AS VARCHAR)", "CAST(longitude AS VARCHAR)"]

FACT_SALE_PRODUCT_SQL = f"""WITH f AS ({STAGING_FINAL_SQL}), k AS (SELECT *, {_KEYS_SQL} FROM f WHERE sales_id > 0)
SELECT {_sql_key('lake_fact_sale_product', *_ROW_TEXT)} AS product_sale_key,
       {_sql_key('lake_fact_sale', 'CAST(sales_id AS VARCHAR)', 'k_customer')} AS sale_key, k_product AS product_key,
       price, quantity, price * quantity AS total_sale, "count" AS stock
FROM k"""
