"""Cart and catalogue analytics over the document sources.

"Latest version" of a cart is its last row in file order: carts are re-sent
under the same id, and the later copy supersedes the earlier one.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import keep_last
from stellate.sources import read_documents, with_file_order
from stellate.sources.readers import SOURCE_ORDER


def latest_carts(carts: DataFrame) -> DataFrame:
    """One row per cart id: its last row in file order."""
    return keep_last(with_file_order(carts), ["id"], [SOURCE_ORDER]).drop(SOURCE_ORDER)


def line_count(products: Column) -> Column:
    """Number of list entries; 0 for an empty or missing list."""
    return F.coalesce(F.size(products), F.lit(0)).cast("int")


def unit_count(products: Column) -> Column:
    """Sum of the non-null quantities of a list; 0 if none."""
    return F.coalesce(F.aggregate(products, F.lit(0).cast("long"),
                                  lambda acc, e: acc + F.coalesce(e["quantity"], F.lit(0).cast("long"))),
                      F.lit(0).cast("long"))


def item_set(products: Column) -> Column:
    """Sorted distinct non-null product ids of a list (empty for a missing list)."""
    ids = F.filter(F.transform(F.coalesce(products, F.array()), lambda e: e["productId"]), lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(ids))


def _cart_count(carts: DataFrame) -> int:
    return carts.count()


# ---------------------------------------------------------------- catalogue coverage

def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids that no cart line of any cart version references, with their distinct titles."""
    d = read_documents(spark, root)
    sold = d["carts"].select(F.explode("products").alias("e")).select(F.col("e.productId").alias("pid")) \
        .where(F.col("pid").isNotNull()).distinct()
    titles = d["products"].groupBy(F.col("id").alias("product_id")).agg(F.countDistinct("title").alias("titles"))
    return titles.join(sold, titles["product_id"] == sold["pid"], "left_anti")


def non_buying_users(spark: SparkSession, root: str) -> DataFrame:
    """Registered user ids that own no cart."""
    d = read_documents(spark, root)
    owners = d["carts"].select(F.col("userId").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    users = d["users"].select(F.col("id").alias("user_id")).distinct()
    return users.join(owners, users["user_id"] == owners["uid"], "left_anti")


# ---------------------------------------------------------------- cart shapes

def cart_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many latest cart versions hold each number of lines, and their units."""
    carts = latest_carts(read_documents(spark, root)["carts"])
    sized = carts.select(line_count(F.col("products")).alias("lines"), unit_count(F.col("products")).alias("u"))
    return sized.groupBy("lines").agg(F.count(F.lit(1)).alias("carts"), F.sum("u").cast("long").alias("units"))


def pairs_of(items: Column) -> Column:
    """All (a, b) with a < b from a sorted distinct array, built inside the row."""
    n = F.size(items)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(
            F.sequence(i + 1, F.greatest(n, i + 1)),
            lambda j: F.struct(F.element_at(items, i).alias("a"), F.element_at(items, j).alias("b")))))


def basket_pair_counts(spark: SparkSession, root: str, min_carts: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_carts`` latest cart versions.

    Pairs are generated inside each cart's own (bounded) list and counted
    with map-side combining; no join within or across carts.
    """
    carts = latest_carts(read_documents(spark, root)["carts"]).select(item_set(F.col("products")).alias("items"))
    total = _cart_count(carts)
    multi = carts.where(F.size("items") >= 2)
    pairs = multi.select(F.explode(pairs_of(F.col("items"))).alias("p")).where(F.col("p.b").isNotNull())
    counted = pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("carts"))
    return counted.where(F.col("carts") >= min_carts).withColumn("support", F.col("carts") / F.lit(float(total)))


def frequent_itemsets(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Every product set contained in at least ceil(min_share x carts) latest cart versions.

    Uses Spark's distributed FP-growth.  The support threshold passed to it
    is placed half a cart below the required count so that floating-point
    rounding cannot move the cut.
    """
    carts = latest_carts(read_documents(spark, root)["carts"]).select(item_set(F.col("products")).alias("items"))
    total = _cart_count(carts)
    if total == 0:
        return spark.createDataFrame([], "items array<bigint>, size int, carts bigint, support double")
    need = max(1, math.ceil(round(min_share * total, 9)))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / total, minConfidence=1.0).fit(carts)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                       F.size("items").cast("int").alias("size"), F.col("freq").cast("long").alias("carts"),
                       (F.col("freq") / F.lit(float(total))).alias("support"))


def approx_top_products_by_units(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` products by units over every cart line of every cart row.

    Product ids are a small domain, so the per-product sums are computed
    exactly with map-side combining and the estimates carry no error; the
    hot products cost no more than any other key.
    """
    carts = read_documents(spark, root)["carts"]
    lines = carts.select(F.explode("products").alias("e")).select(
        F.col("e.productId").alias("product_id"), F.col("e.quantity").alias("q")).where(F.col("product_id").isNotNull())
    units = lines.groupBy("product_id").agg(F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("est_units"))
    return units.orderBy(F.col("est_units").desc(), F.col("product_id").asc()).limit(top)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

NON_BUYING_USERS_SQL = """SELECT DISTINCT u.id AS user_id FROM store_users u
WHERE NOT EXISTS (SELECT 1 FROM store_carts c WHERE c.userId = u.id)"""

UNSOLD_PRODUCTS_SQL = """WITH sold AS (
  SELECT DISTINCT e.productId AS pid FROM (SELECT unnest(products) AS e FROM store_carts) WHERE e.productId IS NOT NULL
)
SELECT id AS product_id, count(DISTINCT title) AS titles FROM store_products
WHERE NOT EXISTS (SELECT 1 FROM sold WHERE sold.pid = store_products.id)
GROUP BY id"""

# Latest version of each cart: the last row of its id in file (scan) order.
_LATEST_CARTS_SQL = """SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM store_carts)
  ) WHERE rn = 1"""

CART_SIZES_SQL = f"""WITH l AS ({_LATEST_CARTS_SQL})
SELECT CAST(coalesce(len(products), 0) AS INTEGER) AS lines, count(*) AS carts,
       CAST(sum(coalesce(list_sum(list_transform(products, lambda x: coalesce(x.quantity, 0))), 0)) AS BIGINT) AS units
FROM l GROUP BY 1"""

BASKET_PAIRS_SQL = f"""WITH l AS ({_LATEST_CARTS_SQL}), n AS (SELECT count(*) AS total FROM l), e AS (
  SELECT DISTINCT id, x.productId AS item FROM (SELECT id, unnest(products) AS x FROM l) WHERE x.productId IS NOT NULL
), pairs AS (
  SELECT e1.item AS product_a, e2.item AS product_b, count(*) AS carts
  FROM e e1 JOIN e e2 ON e1.id = e2.id AND e1.item < e2.item GROUP BY 1, 2
)
SELECT product_a, product_b, carts, carts / (SELECT total FROM n) AS support FROM pairs WHERE carts >= 2"""
