"""Small hand-made inputs with hand-derived results (all names, emails and ids are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellate.functions import null_missing_tokens
from stellate.plans import lake, retail
from stellate.sources import read_indexed_csv, read_ndjson, schemas

CUSTOMERS_CSV = """,CustomerID,FirstName,LastName,Email,Phone,Address,City,Country,Age,Gender
0,C1,Ann,Lee,ann@example.com,0101,1 Oak St,Paris,France,30,F
1,C2,Bo,Kim,bo@example.com,0102,2 Elm St,Paris,USA,41,M
2,C1,Ann,Lee,ann2@example.com,0103,1 Oak St,Paris,France,30,F
3,C3,Cy,Roy,,0104,3 Ash St,Lyon,France,,X
"""
PRODUCTS_CSV = """,ProductID,ProductName,Category,Price
0,P1,Pen,Office,2.5
1,P2,Mug,Home,8.0
2,P1,Pen v2,Office,3.0
"""
TRANSACTIONS_CSV = """,TransactionID,CustomerID,ProductID,Timestamp,Quantity
0,T1,C1,P1,2024-01-06 10:00:00,4
1,T2,C2,P2,2024-01-06 11:00:00,1
2,T2,C2,P1,2024-01-06 11:00:00,9
3,T3,C9,P9,2024-07-01 09:30:00,2
"""

PRODUCTS_JSON = """{"id":1,"title":"Bag","description":"canvas","category":"gear","price":10.0,"image":"1.png","rating":{"rate":3.9,"count":120}}
{"id":2,"title":"Cap","description":null,"category":"gear","price":2.5,"image":"2.png","rating":{"rate":4.1,"count":7}}
{"id":3,"title":"Ring","description":"unsold","category":"gifts","price":7.0,"image":"3.png","rating":null}
"""
CARTS_JSON = """{"id":1,"userId":1,"date":"2020-03-02T00:00:00.000Z","products":[{"productId":1,"quantity":2},{"productId":2,"quantity":4},{"productId":2,"quantity":4}]}
{"id":2,"userId":9,"date":"2020-01-02T00:00:00.000Z","products":[{"productId":1,"quantity":1},{"productId":99,"quantity":5}]}
{"id":3,"userId":1,"date":"2020-04-01T00:00:00.000Z","products":[]}
"""
# Made-up users; the passwords and phones are fake personal data for the masking check.
USERS_JSON = """{"id":1,"email":"am@example.com","username":"am","password":"fake-1","phone":"555-0101","name":{"firstname":"anne-marie","lastname":"o'neil"},"address":{"city":"lyon","street":"3rd ave","number":7,"zipcode":"00501","geolocation":{"lat":"45.76","long":"4.83"}}}
{"id":2,"email":"bo@example.com","username":"bo","password":"fake-2","phone":null,"name":{"firstname":"bo","lastname":"kim"},"address":{"city":"oslo","street":"elm st","number":2,"zipcode":"0150","geolocation":{"lat":"bad","long":"10.75"}}}
"""


@pytest.fixture(scope="module")
def retail_inputs(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("retail")
    out = {}
    for name, text, schema in [("customers", CUSTOMERS_CSV, schemas.SHOP_CUSTOMERS),
                               ("products", PRODUCTS_CSV, schemas.SHOP_PRODUCTS),
                               ("transactions", TRANSACTIONS_CSV, schemas.SHOP_TRANSACTIONS)]:
        p = d / f"{name}.csv"
        p.write_text(text)
        out[name] = null_missing_tokens(read_indexed_csv(spark, str(p), schema))
    return out


@pytest.fixture(scope="module")
def lake_final(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("lake")
    docs = {}
    for name, text, schema in [("products", PRODUCTS_JSON, schemas.STORE_PRODUCTS),
                               ("carts", CARTS_JSON, schemas.STORE_CARTS),
                               ("users", USERS_JSON, schemas.STORE_USERS)]:
        p = d / f"{name}.json"
        p.write_text(text)
        docs[name] = read_ndjson(spark, str(p), schema)
    clean = (lake.build_products_clean(docs["products"]), lake.build_sales_clean(docs["carts"]),
             lake.build_users_clean(docs["users"]))
    initial = lake.build_staging_initial(*clean)
    final = lake.build_staging_final(initial)
    return {"clean": clean, "initial": initial, "final": final}


def test_csv_reader_keeps_text_and_index(retail_inputs):
    c = retail_inputs["customers"].orderBy("_ord").collect()
    assert [r["_ord"] for r in c] == [0, 1, 2, 3]
    assert c[0]["Phone"] == "0101" and c[3]["Email"] is None and c[3]["Age"] is None


def test_retail_dimensions(retail_inputs):
    c, p, t = retail_inputs["customers"], retail_inputs["products"], retail_inputs["transactions"]
    dp = retail.build_dim_product(p)
    assert sorted((r.product_id, r.product_name, r.price) for r in dp.collect()) == [
        ("P1", "Pen", 2.5), ("P1", "Pen v2", 3.0), ("P2", "Mug", 8.0)]
    dc = {r.customer_id: r for r in retail.build_star_dim_customer(c).collect()}
    assert len(dc) == 3 and dc["C1"].email == "ann@example.com" and dc["C1"].phone_number == "0101"
    assert dc["C1"].city == "Paris" and dc["C1"].country == "France"
    assert sorted(r.country for r in retail.build_dim_country(c).collect()) == ["France", "USA"]
    cities = retail.build_dim_city(c).collect()
    assert sorted((r.city, r.country) for r in cities) == [("Lyon", "France"), ("Paris", "France"), ("Paris", "USA")]
    city_keys = {(r.city, r.country): r.city_key for r in cities}
    snow = {r.customer_id: r for r in retail.build_snowflake_dim_customer(c).collect()}
    assert snow["C2"].city_key == city_keys[("Paris", "USA")]
    assert snow["C1"].city_key == city_keys[("Paris", "France")]
    dates = {r.transaction_date: r for r in retail.build_dim_date(t).collect()}
    assert len(dates) == 3
    assert all(dates[d].is_weekend for d in dates if d.date() == dt.date(2024, 1, 6))
    july = dates[dt.datetime(2024, 7, 1, 9, 30)]
    assert (july.is_weekend, july.quarter, july.half_year, july.month, july.year) == (False, 3, 2, 7, 2024)


def test_retail_facts(retail_inputs):
    c, p, t = retail_inputs["customers"], retail_inputs["products"], retail_inputs["transactions"]
    fact = {r.transaction_id: r for r in retail.build_snowflake_fact(t, c, p).collect()}
    assert set(fact) == {"T1", "T2", "T3"}
    assert fact["T1"].sales == 10.0 and fact["T2"].sales == 8.0
    assert fact["T3"].customer_key is None and fact["T3"].product_key is None
    assert fact["T3"].transaction_price is None and fact["T3"].sales is None and fact["T3"].date_key is not None
    dim_keys = {r.product_key for r in retail.build_dim_product(p).collect()}
    assert fact["T1"].product_key in dim_keys
    star = {r.transaction_id: r for r in retail.build_star_fact(t, c, p).collect()}
    assert star["T1"].transaction_date == dt.date(2024, 1, 6) and star["T2"].sales == 8.0


def test_star_fact_keeps_every_sale(spark, retail_inputs):
    t = retail_inputs["transactions"]
    many = t.limit(1).drop("TransactionID", "_ord").crossJoin(
        spark.range(10_500).selectExpr("id AS _ord", "concat('S', id) AS TransactionID")).select(t.columns)
    assert retail.build_star_fact(many, retail_inputs["customers"], retail_inputs["products"]).count() == 10_500


def test_lake_staging_counts(lake_final):
    products, sales, users = lake_final["clean"]
    assert sales.count() == 6
    empty = sales.where(F.col("id") == 3).collect()
    assert len(empty) == 1 and empty[0].productId is None
    assert lake_final["initial"].count() == 6
    ids = {(r.product_id, r.customer_id) for r in lake_final["initial"].collect()}
    assert (3, None) in ids and (None, 2) in ids
    assert lake_final["final"].count() == 5


def test_lake_dimensions(lake_final):
    final = lake_final["final"]
    dp = {r.product_id: r for r in lake.build_dim_product(final).collect()}
    assert sorted(dp) == [0, 1, 2, 3]
    assert dp[0].product_name == "NA" and dp[2].description == "NA" and dp[3].rating == 0.0
    dc = {r.customer_id: r for r in lake.build_dim_customer(final).collect()}
    assert (dc[1].first_name, dc[1].last_name, dc[1].street) == ("Anne-Marie", "O'Neil", "3Rd Ave")
    assert (dc[2].first_name, dc[2].last_name, dc[2].latitude) == ("Bo", "Kim", 0.0)
    assert (dc[0].first_name, dc[0].last_name) == ("Na", "Na")
    assert {r.password for r in dc.values()} == {"***Masked***"} and {r.phone for r in dc.values()} == {"***Masked***"}
    assert sorted(r.city for r in lake.build_dim_city(final).collect()) == ["NA", "lyon", "oslo"]
    dd = {r.sale_date: r for r in lake.build_dim_date(final).collect()}
    assert set(dd) == {dt.date(2020, 1, 2), dt.date(2020, 3, 2), None}
    assert (dd[None].month, dd[None].year) == (0, 0)
    city_keys = {r.city: r.city_key for r in lake.build_dim_city(final).collect()}
    assert dc[1].city_key == city_keys["lyon"]


def test_lake_facts(lake_final):
    final = lake_final["final"]
    fs = {r.sales_id: r for r in lake.build_fact_sale(final).collect()}
    assert sorted(fs) == [1, 2]
    dc = {r.customer_key: r.customer_id for r in lake.build_dim_customer(final).collect()}
    assert dc[fs[2].customer_key] == 0
    fsp = lake.build_fact_sale_product(final).collect()
    by_sale = {}
    for r in fsp:
        by_sale.setdefault(r.sale_key, []).append(r.total_sale)
    assert sorted(by_sale[fs[1].sale_key]) == [10.0, 20.0] and by_sale[fs[2].sale_key] == [10.0]
    assert len({r.product_sale_key for r in fsp}) == 3


def test_ndjson_fail_fast_rejects_a_corrupt_line(spark, tmp_path):
    p = tmp_path / "carts.json"
    p.write_text(CARTS_JSON + '{"id":4,"userId":1,"date":"2020-05-01T00:00:00.000Z","products":[\n')  # cut short on purpose
    with pytest.raises(Exception):
        read_ndjson(spark, str(p), schemas.STORE_CARTS).count()
    assert read_ndjson(spark, str(p), schemas.STORE_CARTS, fail_fast=False).where(F.col("id").isNotNull()).count() == 3


def test_declared_table_accepts_a_by_name_subset_append(spark, tmp_path):
    from stellate.sources import declare_table, write_table
    path = str(tmp_path / "dim_city")
    assert declare_table(spark, path, schemas.SNOW_DIM_CITY)
    assert not declare_table(spark, path, schemas.SNOW_DIM_CITY)
    subset = spark.createDataFrame([("Lyon", "k1")], "city string, city_key string")
    audit = write_table(subset, path, mode="append", schema=schemas.SNOW_DIM_CITY)
    rows = spark.read.parquet(path).collect()
    assert audit.rows == 1 and len(rows) == 1
    assert (rows[0].city_key, rows[0].city, rows[0].country, rows[0].country_key) == ("k1", "Lyon", None, None)
