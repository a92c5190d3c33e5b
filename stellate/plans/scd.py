"""Customer dimension maintenance: type-1 upserts and type-2 history.

Parquet tables cannot be updated in place, so each merge writes the next
version of the stored table to a new folder and readers take the newest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import sql_text, surrogate_key
from stellate.operators import keep_last, neighbour_times, running_totals
from stellate.session import new_run_dir
from stellate.sources import read_retail, write_table

RENAMES = {"CustomerID": "customer_id", "FirstName": "first_name", "LastName": "last_name", "Email": "email",
           "Phone": "phone_number", "Address": "address", "City": "city", "Country": "country", "Age": "age",
           "Gender": "gender"}
ATTRIBUTES = ["FirstName", "LastName", "Email", "Phone", "Address", "City", "Country", "Age", "Gender"]
UPSERT_COLUMNS = ["customer_key", *RENAMES.values(), "versions"]


def upsert_key(customer_id: Column) -> Column:
    return surrogate_key("dim_customer_current", customer_id)


def upsert_customers(stored: DataFrame | None, export: DataFrame, delivery: int = 1) -> tuple[DataFrame, DataFrame]:
    """Apply an export as upserts keyed by CustomerID, in ``_ord`` order.

    ``delivery`` numbers the exports in the order of their arrival, since each
    of them numbers its rows from the start.

    Returns (new stored table, rejected rows).  Each id keeps one row: the
    attributes of its highest-``_ord`` row, the number of rows applied so
    far (``versions``) and its existing key.  Rows at or below an id's
    stored (``last_delivery``, ``last_ord``) were applied before and are
    skipped, so applying the same export twice changes nothing.
    """
    rejected = export.where(F.col("CustomerID").isNull())
    rows = export.where(F.col("CustomerID").isNotNull())
    if stored is not None:
        seen = stored.select(F.col("customer_id").alias("__id"), F.struct("last_delivery", "last_ord").alias("__last"))
        rows = rows.join(seen, rows["CustomerID"] == seen["__id"], "left") \
            .where(F.col("__last").isNull() | (F.struct(F.lit(delivery), F.col("_ord")) > F.col("__last"))).drop("__id", "__last")
    counts = rows.groupBy(F.col("CustomerID").alias("__cid")).agg(F.count(F.lit(1)).alias("__new"))
    latest = keep_last(rows, ["CustomerID"], ["_ord"])
    latest = latest.join(counts, latest["CustomerID"] == counts["__cid"]).drop("__cid")
    changes = latest.select(*[F.col(s).alias(t) for s, t in RENAMES.items()], F.lit(delivery).alias("last_delivery"), F.col("_ord").alias("last_ord"),
                            F.col("__new").alias("new_rows"))
    if stored is None:
        merged = changes.select(upsert_key(F.col("customer_id")).alias("customer_key"), *RENAMES.values(),
                                F.col("new_rows").alias("versions"), "last_delivery", "last_ord")
        return merged, rejected
    old = stored.select(*[F.col(c).alias(f"__old_{c}") for c in ["customer_key", "customer_id", "versions"]])
    j = changes.join(old, changes["customer_id"] == old["__old_customer_id"], "left")
    updated = j.select(F.coalesce(F.col("__old_customer_key"), upsert_key(F.col("customer_id"))).alias("customer_key"),
                       *RENAMES.values(),
                       (F.coalesce(F.col("__old_versions"), F.lit(0)) + F.col("new_rows")).alias("versions"),
                       "last_delivery", "last_ord")
    untouched = stored.join(changes.select(F.col("customer_id").alias("__cid")),
                            stored["customer_id"] == F.col("__cid"), "left_anti")
    return untouched.select(*updated.columns).unionByName(updated), rejected


def dim_customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the customer export into a stored type-1 dimension, then merge it again (a no-op)."""
    run = new_run_dir(spark, "dim-customer-upsert")
    export = read_retail(spark, root)["customers"]
    stored = None
    for version in (1, 2):
        merged, rejected = upsert_customers(stored, export)
        write_table(merged, f"{run}/dim_customer_v{version}", mode="fail")
        write_table(rejected, f"{run}/rejected_v{version}", mode="fail")
        stored = spark.read.parquet(f"{run}/dim_customer_v{version}")
    return stored.select(*UPSERT_COLUMNS)


def _attrs_equal(a: Column, b: Column) -> Column:
    """Null-safe equality of two attribute records, field by field."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in ATTRIBUTES])


def build_customer_history(customers: DataFrame, bucket_rows: int = 1 << 16) -> DataFrame:
    """Type-2 history: a new version whenever any attribute differs from the id's previous row.

    Rows are taken per CustomerID in ``_ord`` order; nulls compare equal.
    Each version is valid from its first row's ``_ord`` up to (excluding)
    the next version's; the last one is current.

    An id's rows are split into buckets of ``bucket_rows`` export positions:
    the previous row comes from a (id, bucket) window or, for a bucket's
    first row, from the last row of the id's previous bucket; version
    numbers and the next version's start use the bucketed ordered
    operators.  So an id with a huge share of the export still spreads
    over many tasks.
    """
    rows = customers.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", "_ord", F.struct(*ATTRIBUTES).alias("a"),
        F.floor(F.col("_ord") / F.lit(bucket_rows)).alias("bucket"))
    inner = Window.partitionBy("CustomerID", "bucket").orderBy("_ord")
    local = rows.withColumns({"__prev": F.lag("a").over(inner), "__has_prev": F.lag("_ord").over(inner).isNotNull()})
    lasts = rows.groupBy("CustomerID", "bucket").agg(F.max(F.struct("_ord", "a")).alias("__last"))
    across = Window.partitionBy("CustomerID").orderBy("bucket")
    lasts = lasts.select(F.col("CustomerID").alias("__id"), F.col("bucket").alias("__b"),
                         F.lag("__last").over(across).alias("__before"))
    j = local.join(lasts, (local["CustomerID"] == lasts["__id"]) & (local["bucket"] == lasts["__b"]), "inner")
    prev = F.when(F.col("__has_prev"), F.col("__prev")).otherwise(F.col("__before.a"))
    first = ~F.col("__has_prev") & F.col("__before").isNull()
    flagged = j.select("CustomerID", "_ord", "a", "bucket",
                       F.when(first | ~_attrs_equal(F.col("a"), prev), 1).otherwise(0).alias("__start"))
    numbered = running_totals(flagged, ["CustomerID"], "bucket", ["_ord"], "__start", "__rows", "version")
    starts = numbered.where(F.col("__start") == 1)
    bounded = neighbour_times(starts, ["CustomerID"], ["_ord"], "_ord", "bucket", "__p", "valid_to_ord")
    return bounded.select(
        F.col("CustomerID").alias("customer_id"), F.col("version").cast("long"), F.col("_ord").alias("valid_from_ord"),
        "valid_to_ord", F.col("valid_to_ord").isNull().alias("is_current"),
        *[F.col(f"a.{s}").alias(t) for s, t in RENAMES.items() if s != "CustomerID"])


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the type-2 customer history table and return it."""
    run = new_run_dir(spark, "dim-customer-history")
    write_table(build_customer_history(read_retail(spark, root)["customers"]), f"{run}/dim_customer_history",
                mode="fail")
    return spark.read.parquet(f"{run}/dim_customer_history")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_CTES = sql_text.cleaned_exports()
_RENAMED = ", ".join(f'{s} AS {t}' for s, t in RENAMES.items() if s != "CustomerID")

CUSTOMER_UPSERT_SQL = f"""WITH {_CTES}, last AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _ord DESC) AS rn,
         count(*) OVER (PARTITION BY CustomerID) AS versions
  FROM c WHERE CustomerID IS NOT NULL
)
SELECT {sql_text.key('dim_customer_current', 'CustomerID')} AS customer_key, CustomerID AS customer_id, {_RENAMED},
       versions
FROM last WHERE rn = 1"""

CUSTOMER_HISTORY_SQL = f"""WITH {_CTES}, prev AS (
  SELECT *, lag(struct_pack({", ".join(f"{a} := {a}" for a in ATTRIBUTES)})) OVER w AS before,
         row_number() OVER w AS pos
  FROM c WHERE CustomerID IS NOT NULL
  WINDOW w AS (PARTITION BY CustomerID ORDER BY _ord)
), starts AS (
  SELECT * FROM prev
  WHERE pos = 1 OR {" OR ".join(f"{a} IS DISTINCT FROM before.{a}" for a in ATTRIBUTES)}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _ord) AS version,
         lead(_ord) OVER (PARTITION BY CustomerID ORDER BY _ord) AS valid_to_ord
  FROM starts
)
SELECT CustomerID AS customer_id, CAST(version AS BIGINT) AS version, _ord AS valid_from_ord, valid_to_ord,
       valid_to_ord IS NULL AS is_current, {_RENAMED}
FROM numbered"""
