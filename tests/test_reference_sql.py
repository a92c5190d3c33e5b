"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from stellate.plans import baskets, lake, quality, retail, sales, scd

TABLES = ["shop_customers", "shop_products", "shop_transactions", "store_products", "store_users", "store_carts",
          "cart_feed"]

PAIRS = [
    (retail.retail_dim_product, retail.PRODUCT_DIMENSION_SQL),
    (retail.star_dim_customer, retail.STAR_CUSTOMER_DIMENSION_SQL),
    (retail.star_fact_transaction, retail.STAR_FACT_SQL),
    (retail.snowflake_dim_country, retail.COUNTRY_DIMENSION_SQL),
    (retail.snowflake_dim_city, retail.CITY_DIMENSION_SQL),
    (retail.snowflake_dim_customer, retail.SNOWFLAKE_CUSTOMER_DIMENSION_SQL),
    (retail.snowflake_dim_date, retail.DATE_DIMENSION_SQL),
    (retail.snowflake_fact_transaction, retail.SNOWFLAKE_FACT_SQL),
    (lake.lake_products_clean, lake.PRODUCTS_CLEAN_SQL),
    (lake.lake_users_clean, lake.USERS_CLEAN_SQL),
    (lake.lake_sales_clean, lake.SALES_CLEAN_SQL),
    (lake.lake_staging_initial, lake.STAGING_INITIAL_SQL),
    (lake.lake_staging_sold_only, lake.STAGING_SOLD_ONLY_SQL),
    (lake.lake_staging_final, lake.STAGING_FINAL_SQL),
    (lake.lake_staging_keyed, lake.STAGING_KEYED_SQL),
    (lake.lake_dim_product, lake.DIM_PRODUCT_SQL),
    (lake.lake_dim_city, lake.DIM_CITY_SQL),
    (lake.lake_dim_date, lake.DIM_DATE_SQL),
    (lake.lake_customer_city_key, lake.CUSTOMER_CITY_KEY_SQL),
    (lake.lake_dim_customer, lake.DIM_CUSTOMER_SQL),
    (lake.lake_fact_sale, lake.FACT_SALE_SQL),
    (lake.lake_fact_sale_product, lake.FACT_SALE_PRODUCT_SQL),
    (baskets.non_buying_users, baskets.NON_BUYING_USERS_SQL),
    (baskets.unsold_products, baskets.UNSOLD_PRODUCTS_SQL),
    (baskets.cart_size_distribution, baskets.CART_SIZES_SQL),
    (baskets.basket_pair_counts, baskets.BASKET_PAIRS_SQL),
    (quality.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_SQL),
    (quality.users_coercion_report, quality.COORDINATE_COERCION_FAILURES_SQL),
    (quality.duplicate_key_report, quality.DUPLICATE_KEYS_SQL),
    (quality.city_variants_report, quality.CITY_SPELLING_VARIANTS_SQL),
    (quality.retail_transactions_validate, quality.SALE_LINE_REASONS_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (scd.dim_customer_upsert, scd.CUSTOMER_UPSERT_SQL),
    (scd.dim_customer_history, scd.CUSTOMER_HISTORY_SQL),
    (sales.monthly_cohort_retention, sales.COHORT_RETENTION_SQL),
    (sales.purchase_gap_stats, sales.PURCHASE_GAPS_SQL),
]


def normalise(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        elif isinstance(v, dict):
            out.append(tuple(sorted(v.items())))
        else:
            out.append(v)
    return tuple(out)


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_root, request.param, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con, os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_reference_sql(spark, duck, job, sql):
    con, root = duck
    df = job(spark, root)
    got = sorted((normalise(tuple(r)) for r in df.collect()), key=sort_key)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = sorted((normalise(r) for r in rel.fetchall()), key=sort_key)
    assert got == want
