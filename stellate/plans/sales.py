"""Reports and analytics over the snowflake sales model.

All of them start from :func:`stellate.plans.retail.build_sales_view`: the
snowflake fact (one row per transaction) with what its keys lead to.
Aggregations use partial (map-side) aggregation, so the walk-in account
that owns a large share of all sales is reduced before any shuffle; the
order-dependent reports (running totals, purchase gaps, ranked scores)
split each customer by day so that no single task holds a whole customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import sql_text, year_month_text
from stellate.functions.timeparse import months_between_ym
from stellate.operators import consecutive_gaps, global_rank, ntile_of_rank, running_totals
from stellate.plans.retail import build_sales_view
from stellate.session import shared_dir
from stellate.sources import read_retail

MICROS_PER_DAY = 86_400_000_000.0
# Revenue sums are doubles whose last bits depend on summation order; rankings compare them at this
# many decimals so that equal amounts tie (and fall to the stated tie-break) whatever the order.
TIE_DECIMALS = 6


def _view(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return build_sales_view(t["transactions"], t["customers"], t["products"])


def _revenue():
    return F.coalesce(F.sum("sales"), F.lit(0.0))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "8"))


# ---------------------------------------------------------------- grouped reports

def build_monthly_sales_by_category(view: DataFrame) -> DataFrame:
    return view.groupBy("year", "month", "category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        _revenue().alias("revenue"))


def monthly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, units and revenue per (year, month, product category)."""
    return build_monthly_sales_by_category(_view(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its month's revenue (months with a known time only)."""
    monthly = build_monthly_sales_by_category(_view(spark, root)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    month = Window.partitionBy("year", "month")
    out = monthly.withColumn("month_revenue", F.sum("revenue").over(month))
    return out.select("year", "month", "category", "revenue", "month_revenue",
                      F.when(F.col("month_revenue") != 0, F.col("revenue") / F.col("month_revenue")).alias("share"))


def sales_by_country_city(spark: SparkSession, root: str) -> DataFrame:
    """Customers, transactions and revenue per (country, city) of the customer's city row."""
    return _view(spark, root).groupBy("country", "city").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("transactions"),
        _revenue().alias("revenue"))


def weekend_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, revenue and revenue per transaction per (year, weekend flag)."""
    agg = _view(spark, root).groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("transactions"), _revenue().alias("revenue"))
    return agg.withColumn("revenue_per_transaction", F.col("revenue") / F.col("transactions"))


def sales_rollup_geo_time(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over (country, city, year), (country, year), (year) and the grand total."""
    view = _view(spark, root)
    sets = [["country", "city", "year"], ["country", "year"], ["year"], []]
    agg = view.groupingSets(sets, "country", "city", "year").agg(
        F.count(F.lit(1)).alias("transactions"), _revenue().alias("revenue"),
        F.grouping_id("country", "city", "year").alias("gid"))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 2, 2).when(F.col("gid") == 6, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "country", "city", "year", "transactions", "revenue")


def top_products_per_category(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue products of each category (ties: product id, then name)."""
    view = _view(spark, root).where(F.col("product_key").isNotNull())
    # Id and name make up the key.  Grouped by them, sums stay in a hash table; picking texts from a group would sort all lines.
    per_product = view.groupBy("category", "product_id", "product_name").agg(
        _revenue().alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    w = Window.partitionBy("category").orderBy(F.round("revenue", TIE_DECIMALS).desc_nulls_last(),
                                                 F.col("product_id").asc_nulls_last(),
                                                 F.col("product_name").asc_nulls_last())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue", "units")


# ---------------------------------------------------------------- customer analytics

def build_customer_lifetime_value(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("customer_key").isNotNull())
    ym = F.when(F.col("transaction_date").isNotNull(), F.col("year") * 100 + F.col("month"))
    return rows.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"), F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("long").alias("units"),
        _revenue().alias("revenue"), F.countDistinct(ym).alias("active_months"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: first and last purchase, transactions, units, revenue and active months."""
    return build_customer_lifetime_value(_view(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month who buy again 0, 1, 2, ... months later."""
    view = _view(spark, root).where(F.col("customer_key").isNotNull() & F.col("transaction_date").isNotNull())
    months = view.select("customer_id", F.trunc(F.col("transaction_date").cast("date"), "month").alias("m")).distinct()
    months = months.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    active = months.groupBy("cohort", months_between_ym(F.col("m"), F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = months.where(F.col("m") == F.col("cohort")).groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort")
    return out.select(year_month_text(F.col("cohort")).alias("cohort_month"), "months_since", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention"))


def build_monthly_snapshot(view: DataFrame) -> DataFrame:
    """Every customer's purchases to date at the end of each month, from the first purchase to the last month of all.

    Sales are first added up per customer and month, so what is ordered and
    filled up per customer is one row a month, however many purchases there are.
    """
    dated = view.where(F.col("customer_key").isNotNull() & F.col("transaction_date").isNotNull()) \
        .select("customer_id", F.col("transaction_date").cast("date").alias("day"), "sales")
    bought = dated.groupBy("customer_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), _revenue().alias("revenue"), F.max("day").alias("latest"))
    end = dated.agg(F.trunc(F.max("day"), "month").alias("end"))
    customer = Window.partitionBy("customer_id").orderBy("month")
    # Each month with a purchase also stands for those up to the next one.
    until = F.coalesce(F.add_months(F.lead("month").over(customer), -1), F.col("end"))
    so_far = customer.rowsBetween(Window.unboundedPreceding, 0)
    totals = bought.join(F.broadcast(end)).select(
        "*", F.sum("transactions").over(so_far).alias("total_transactions"), F.sum("revenue").over(so_far).alias("total_revenue"), until.alias("until"))
    months = totals.withColumn("at", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    own = F.col("at") == F.col("month")
    return months.select("customer_id", F.col("at").alias("month"), F.when(own, F.col("transactions")).otherwise(0).alias("transactions"),
                         F.when(own, F.col("revenue")).otherwise(0.0).alias("revenue"), "total_transactions", "total_revenue",
                         F.datediff(F.last_day("at"), "latest").alias("days_since_purchase"))


def customer_monthly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return build_monthly_snapshot(_view(spark, root))


def purchase_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: distinct purchase times and the mean and longest gap between consecutive ones, in days."""
    view = _view(spark, root).where(F.col("customer_key").isNotNull() & F.col("transaction_date").isNotNull())
    times = view.select("customer_id", "transaction_date").distinct() \
        .withColumn("day", F.col("transaction_date").cast("date"))
    gaps = consecutive_gaps(times, ["customer_id"], "transaction_date", "day")
    micros_per_day = F.lit(MICROS_PER_DAY)
    span = F.timestamp_diff("MICROSECOND", F.col("first_time"), F.col("last_time")) / micros_per_day
    return gaps.select(
        "customer_id", F.col("times").alias("purchases"),
        F.when(F.col("times") >= 2, span / (F.col("times") - 1)).alias("avg_gap_days"),
        F.when(F.col("times") >= 2, F.col("max_gap_micros") / micros_per_day).alias("max_gap_days"))


def running_customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """For every fact row: the customer's purchase number and cumulative revenue up to and including it."""
    view = _view(spark, root).where(F.col("customer_key").isNotNull()).select(
        "customer_id", "transaction_id", "transaction_date", "sales",
        F.col("transaction_date").cast("date").alias("day"))
    out = running_totals(view, ["customer_id"], "day", ["transaction_date", "transaction_id"], "sales",
                         count_name="purchase_no", sum_name="cumulative_revenue")
    return out.select("customer_id", "transaction_id", "transaction_date", "purchase_no",
                      F.col("cumulative_revenue").cast("double").alias("cumulative_revenue"))


def daily_revenue_moving_average(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Revenue of every calendar day in the sales range, with a trailing ``window_days`` average.

    Each day's revenue is sent to the ``window_days`` days it counts for and
    summed there, so the average needs no single-partition window.
    """
    view = _view(spark, root).where(F.col("transaction_date").isNotNull())
    daily = view.groupBy(F.col("transaction_date").cast("date").alias("day")).agg(_revenue().alias("revenue"))
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(daily, "day", "left").select(
        "day", "first", "last", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
    spread = days.select("day", "first", "last", "revenue").withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))).select(
        F.date_add(F.col("day"), F.col("k")).alias("target"), "first", "last", "revenue")
    trailing = spread.where(F.col("target") <= F.col("last")).groupBy("target", "first").agg(
        F.sum("revenue").alias("window_sum"))
    in_range = F.least(F.lit(window_days), F.datediff(F.col("target"), F.col("first")) + 1)
    avg = trailing.select(F.col("target").alias("day"), (F.col("window_sum") / in_range).alias("avg_7d"))
    return days.select("day", "revenue").join(avg, "day")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (quintiles in worst-to-best order, ties by customer id)."""
    clv = build_customer_lifetime_value(_view(spark, root)).where(F.col("last_purchase").isNotNull())
    shared_dir(spark)
    clv = clv.checkpoint(eager=True)
    latest = clv.agg(F.max(F.col("last_purchase").cast("date")).alias("d")).first()["d"]
    base = clv.select("customer_id",
                      F.datediff(F.lit(latest), F.col("last_purchase").cast("date")).cast("int").alias("recency_days"),
                      F.col("transactions").alias("frequency"), F.col("revenue").alias("monetary"))
    total = base.count()
    parts = _partitions(spark)
    cid = F.col("customer_id").asc_nulls_first()
    ranked = global_rank(base, [F.col("recency_days").desc(), cid], parts, "r_rank")
    ranked = global_rank(ranked, [F.col("frequency").asc(), cid], parts, "f_rank")
    ranked = global_rank(ranked, [F.round("monetary", TIE_DECIMALS).asc(), cid], parts, "m_rank")
    n = F.lit(total)
    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         ntile_of_rank(F.col("r_rank"), n, 5).alias("r_score"),
                         ntile_of_rank(F.col("f_rank"), n, 5).alias("f_score"),
                         ntile_of_rank(F.col("m_rank"), n, 5).alias("m_score"))


# ---------------------------------------------------------------- approximate reports

def approx_sale_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line value per category (Greenwald-Khanna sketch).

    Each percentile is a value of its group whose rank is within
    ``lines / accuracy`` of the exact rank.
    """
    view = _view(spark, root).where(F.col("sales").isNotNull())
    agg = view.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("category", "lines", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                      F.col("p")[2].alias("p99"))


def approx_distinct_customers_monthly(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers and exact line count per month of the sales export.

    Uses mergeable HLL sketches: small months are counted exactly (the
    sketch keeps a list of coupons until it fills), large ones within a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k).
    """
    from stellate.functions import parse_sale_time
    tx = read_retail(spark, root, raw=True)["transactions"]
    ts = parse_sale_time(F.col("Timestamp"))
    dated = tx.where(ts.isNotNull()).select(F.year(ts).alias("year"), F.month(ts).alias("month"), "CustomerID")
    agg = dated.groupBy("year", "month").agg(
        F.hll_sketch_agg("CustomerID", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("lines"))
    return agg.select("year", "month", F.hll_sketch_estimate("sketch").cast("long").alias("customers"), "lines")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# Customer id and parsed time of every snowflake fact row whose customer resolves.
_CUSTOMER_TIMES_SQL = f"""WITH {sql_text.cleaned_exports()}, tx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY _ord) AS rn FROM t) WHERE rn = 1
), fc AS (
  SELECT DISTINCT CustomerID, 1 AS present FROM c
)
SELECT tx.CustomerID AS customer_id, {sql_text.sale_time('tx.Timestamp')} AS ts
FROM tx JOIN fc ON tx.CustomerID IS NOT DISTINCT FROM fc.CustomerID"""

COHORT_RETENTION_SQL = f"""WITH r AS ({_CUSTOMER_TIMES_SQL}), m AS (
  SELECT DISTINCT customer_id, year(ts) * 12 + month(ts) - 1 AS mi FROM r WHERE ts IS NOT NULL
), cohort AS (
  SELECT customer_id, min(mi) AS ci FROM m GROUP BY customer_id
), sizes AS (
  SELECT ci, count(*) AS cohort_size FROM cohort GROUP BY ci
), active AS (
  SELECT cohort.ci, CAST(m.mi - cohort.ci AS INTEGER) AS months_since, count(*) AS active
  FROM m JOIN cohort ON m.customer_id IS NOT DISTINCT FROM cohort.customer_id GROUP BY 1, 2
)
SELECT printf('%04d-%02d', active.ci // 12, active.ci % 12 + 1) AS cohort_month, months_since, cohort_size, active,
       active / cohort_size AS retention
FROM active JOIN sizes ON active.ci = sizes.ci"""

PURCHASE_GAPS_SQL = f"""WITH r AS ({_CUSTOMER_TIMES_SQL}), d AS (
  SELECT DISTINCT customer_id, ts FROM r WHERE ts IS NOT NULL
), g AS (
  SELECT customer_id, ts, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts)) AS gap_us
  FROM d
)
SELECT customer_id, count(*) AS purchases,
       CASE WHEN count(*) >= 2 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 / (count(*) - 1) END
         AS avg_gap_days,
       CASE WHEN count(*) >= 2 THEN max(gap_us) / 86400000000.0 END AS max_gap_days
FROM g GROUP BY customer_id"""
