"""Input and target schemas.

Input schemas describe the raw exports and documents; target schemas are
the typed warehouse tables (the first column of each is its surrogate key).
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, DT, TS, TNTZ, B = StringType(), LongType(), DoubleType(), DateType(), TimestampType(), TimestampNTZType(), BooleanType()

# Raw retail exports; ``_ord`` is the export's row position.
SHOP_CUSTOMERS = _s(("_ord", L), ("CustomerID", S), ("FirstName", S), ("LastName", S), ("Email", S), ("Phone", S),
                    ("Address", S), ("City", S), ("Country", S), ("Age", L), ("Gender", S))
SHOP_PRODUCTS = _s(("_ord", L), ("ProductID", S), ("ProductName", S), ("Category", S), ("Price", D))
SHOP_TRANSACTIONS = _s(("_ord", L), ("TransactionID", S), ("CustomerID", S), ("ProductID", S), ("Timestamp", S),
                       ("Quantity", L))

# Nested documents.
CART_LINE = _s(("productId", L), ("quantity", L))
STORE_PRODUCTS = _s(("id", L), ("title", S), ("description", S), ("category", S), ("price", D), ("image", S),
                    ("rating", _s(("rate", D), ("count", L))))
STORE_USERS = _s(("id", L), ("email", S), ("username", S), ("password", S), ("phone", S),
                 ("name", _s(("firstname", S), ("lastname", S))),
                 ("address", _s(("city", S), ("street", S), ("number", L), ("zipcode", S),
                                ("geolocation", _s(("lat", S), ("long", S))))))
STORE_CARTS = _s(("id", L), ("userId", L), ("date", S), ("products", ArrayType(CART_LINE, True)))
CART_FEED = _s(("seq", L), ("received_at", TS), ("body", S))

# A cart message body.
CART_MESSAGE = STORE_CARTS

# Star model.
STAR_DIM_PRODUCT = _s(("product_key", S), ("product_id", S), ("product_name", S), ("category", S), ("price", D))
STAR_DIM_CUSTOMER = _s(("customer_key", S), ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
                       ("phone_number", S), ("address", S), ("city", S), ("country", S), ("age", L), ("gender", S))
STAR_FACT_TRANSACTION = _s(("transaction_key", S), ("transaction_id", S), ("transaction_date", DT), ("quantity", L),
                           ("transaction_price", D), ("sales", D), ("product_key", S), ("customer_key", S))

# Snowflake model.
SNOW_DIM_COUNTRY = _s(("country_key", S), ("country", S))
SNOW_DIM_CITY = _s(("city_key", S), ("city", S), ("country", S), ("country_key", S))
SNOW_DIM_CUSTOMER = _s(("customer_key", S), ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
                       ("phone_number", S), ("address", S), ("age", L), ("gender", S), ("city_key", S))
SNOW_DIM_PRODUCT = STAR_DIM_PRODUCT
SNOW_DIM_DATE = _s(("date_key", S), ("transaction_date", TNTZ), ("is_weekend", B), ("month", L), ("year", L),
                   ("quarter", L), ("half_year", L))
SNOW_FACT_TRANSACTION = _s(("transaction_key", S), ("transaction_id", S), ("quantity", L), ("transaction_price", D),
                           ("sales", D), ("product_key", S), ("customer_key", S), ("date_key", S))

# Snowflake model that takes several deliveries: which key each id leads to, and what unsettled facts wait for.
CUSTOMER_IDS = _s(("customer_id", S), ("customer_key", S), ("city", S), ("country", S), ("city_key", S))
PRODUCT_IDS = _s(("product_id", S), ("product_key", S), ("price", D))
DELIVERED_FACT = _s(*((f.name, f.dataType) for f in SNOW_FACT_TRANSACTION.fields), ("delivery", IntegerType()),
                    ("awaited_product_id", S), ("awaited_customer_id", S))

# Sales of both sources with shared dimensions.
UNIFIED_TABLES = {"dim_date": _s(("date_key", S), ("sale_date", DT)), "dim_category": _s(("category_key", S), ("category", S)),
                  "dim_city": _s(("city_key", S), ("city", S)),
                  "fact_sale": _s(("source", S), ("sale_id", S), ("quantity", L), ("amount", D), ("date_key", S), ("category_key", S), ("city_key", S))}

# Document (lake) model.
LAKE_STAGING_INITIAL = _s(
    ("product_id", L), ("title", S), ("description", S), ("category", S), ("price", D), ("image", S), ("rate", D),
    ("count", L), ("sales_id", L), ("quantity", L), ("date", DT), ("month", L), ("year", L), ("customer_id", L),
    ("firstname", S), ("lastname", S), ("email", S), ("phone", S), ("username", S), ("password", S), ("city", S),
    ("street", S), ("number", L), ("zipcode", S), ("geolocation_lat", S), ("geolocation_long", S))
# Types that cleansing coerces initial staging to.
LAKE_STAGING_TYPES = _s(
    ("product_id", L), ("title", S), ("description", S), ("category", S), ("price", D), ("image", S), ("rate", D),
    ("count", L), ("sales_id", L), ("quantity", L), ("date", DT), ("month", L), ("year", L), ("customer_id", L),
    ("firstname", S), ("lastname", S), ("email", S), ("phone", S), ("username", S), ("password", S), ("city", S),
    ("street", S), ("number", L), ("zipcode", S), ("geolocation_lat", D), ("geolocation_long", D))
LAKE_STAGING_FINAL = _s(
    ("product_id", L), ("product_name", S), ("description", S), ("category", S), ("price", D), ("image", S),
    ("rating", D), ("count", L), ("sales_id", L), ("quantity", L), ("sale_date", DT), ("month", L), ("year", L),
    ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("username", S),
    ("password", S), ("city", S), ("street", S), ("number", L), ("zipcode", S), ("latitude", D), ("longitude", D),
    ("product_key", S), ("customer_key", S), ("date_key", S), ("sale_key", S))
LAKE_DIM_PRODUCT = _s(("product_key", S), ("product_id", L), ("product_name", S), ("description", S),
                      ("category", S), ("image", S), ("rating", D))
LAKE_DIM_CITY = _s(("city_key", S), ("city", S))
LAKE_DIM_CUSTOMER = _s(("customer_key", S), ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                       ("username", S), ("password", S), ("phone", S), ("street", S), ("number", L), ("zipcode", S),
                       ("latitude", D), ("longitude", D), ("city_key", S))
LAKE_DIM_DATE = _s(("date_key", S), ("sale_date", DT), ("month", L), ("year", L))
LAKE_FACT_SALE = _s(("sale_key", S), ("sales_id", L), ("customer_key", S), ("date_key", S))
LAKE_FACT_SALE_PRODUCT = _s(("product_sale_key", S), ("sale_key", S), ("product_key", S), ("price", D),
                            ("quantity", L), ("total_sale", D), ("stock", L))

STAR_TABLES = {"dim_product": STAR_DIM_PRODUCT, "dim_customer": STAR_DIM_CUSTOMER,
               "fact_transaction": STAR_FACT_TRANSACTION}
SNOWFLAKE_TABLES = {"dim_country": SNOW_DIM_COUNTRY, "dim_city": SNOW_DIM_CITY, "dim_customer": SNOW_DIM_CUSTOMER,
                    "dim_product": SNOW_DIM_PRODUCT, "dim_date": SNOW_DIM_DATE,
                    "fact_transaction": SNOW_FACT_TRANSACTION}
LAKE_TABLES = {"dim_product": LAKE_DIM_PRODUCT, "dim_customer": LAKE_DIM_CUSTOMER, "dim_date": LAKE_DIM_DATE,
               "dim_city": LAKE_DIM_CITY, "fact_sale": LAKE_FACT_SALE, "fact_sale_product": LAKE_FACT_SALE_PRODUCT}
