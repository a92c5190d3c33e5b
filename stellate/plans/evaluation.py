"""How good the predictive jobs are: each is fitted on earlier data and compared with what happened next."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators import global_rank
from stellate.plans.lake import build_sales_clean
from stellate.plans.models import (FEATURES, dated_carts, forecast_from_history, history_of, materialise, propensity_pipeline, recommend,
                                   rfm_features, segment_customers, training_rows)
from stellate.plans.retail import build_sales_view
from stellate.sources import read_documents, read_retail


# ---------------------------------------------------------------- demand forecast

def backtest_forecast(daily: DataFrame, days: int = 28) -> DataFrame:
    """Error of the demand forecast over the last ``days`` days of ``daily`` (category, day, units), per category.

    ``naive_mae`` is the error of forecasting each day by the mean of the
    ``days`` days before.  Days without a row count as zero, and a category
    that is new in the held-out days is forecast as zero.  No rows for an
    empty ``daily``.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.sparkSession.createDataFrame([], "category string, actual_units long, forecast_units double, mae double, naive_mae double")
    cut = last - timedelta(days=days)
    forecast = forecast_from_history(daily.where(F.col("day") <= F.lit(cut)), min(first, cut), cut, days)
    nothing, no_units = F.lit(0.0), F.lit(0).cast("long")
    calendar = F.explode(F.sequence(F.lit(cut + timedelta(days=1)), F.lit(last)))
    by_day = daily.select("category").distinct().select("category", calendar.alias("day"), no_units.alias("actual"), nothing.alias("forecast")) \
        .union(daily.where(F.col("day") > F.lit(cut)).select("category", "day", F.col("units").cast("long"), nothing)) \
        .union(forecast.select("category", "forecast_date", no_units, "units_forecast")) \
        .groupBy("category", "day").agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
    recent = F.col("day").between(F.lit(cut - timedelta(days=days - 1)), F.lit(cut))
    naive = daily.groupBy(F.col("category").alias("of")).agg((F.sum(F.when(recent, F.col("units")).otherwise(0)) / days).alias("naive"))
    return by_day.join(naive, F.col("category").eqNullSafe(F.col("of"))).groupBy("category").agg(
        F.sum("actual").alias("actual_units"), F.sum("forecast").alias("forecast_units"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"), F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))


def category_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the demand forecast per category over the last 28 days of sales, beside that of a naive forecast."""
    t = read_retail(spark, root)
    view = build_sales_view(t["transactions"], t["customers"], t["products"]).where(F.col("transaction_date").isNotNull())
    return backtest_forecast(materialise(view.groupBy("category", F.col("transaction_date").cast("date").alias("day")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))))


# ---------------------------------------------------------------- recommendations

def evaluate_recommendations(purchases: DataFrame, users: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """How many users find a product of their last purchase day among their first k recommendations, for k up to ``top``.

    ``purchases`` holds cart_id, user_id, product_id, quantity and day.  Users
    with purchases on one day only are learnt from, not evaluated.  Repeated
    purchases count once.  ``popular_hit_rate`` recommends to everyone the
    products with the most buyers.
    """
    users, products = users.select("user_id").distinct(), products.select("product_id").distinct()
    known = materialise(purchases.select("cart_id", "user_id", "product_id", "quantity", "day").distinct()
                        .join(users, "user_id", "left_semi").join(products, "product_id", "left_semi"))
    last = known.groupBy("user_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first < last").drop("first")
    dealt = known.join(last, "user_id", "left")
    earlier = materialise(dealt.where("last is null or day < last").drop("last"))
    units = F.coalesce("quantity", F.lit(1))
    ranked = recommend(earlier.where(units > 0).groupBy("user_id", "product_id").agg(F.sum(units).cast("float").alias("units")), users, products, top,
                       only=materialise(last.select("user_id")))
    buyers = earlier.select("user_id", "product_id").distinct().groupBy("product_id").count()
    popular = [r["product_id"] for r in products.join(buyers, "product_id", "left").orderBy(
        F.coalesce("count", F.lit(0)).desc(), "product_id").limit(top).collect()]
    place = F.array_position(F.array(*[F.lit(p) for p in popular]).cast("array<bigint>"), F.col("product_id"))
    found = dealt.where("day = last").select("user_id", "product_id").distinct() \
        .join(ranked.select("user_id", "product_id", "rank"), ["user_id", "product_id"], "left") \
        .groupBy("user_id").agg(F.min("rank").alias("own"), F.min(F.when(place > 0, place)).alias("popular"))
    share = lambda column, k: F.avg(F.coalesce(F.col(column) <= k, F.lit(False)).cast("double"))
    rates = F.array(*[F.struct(F.lit(k).alias("k"), share("own", k).alias("hit_rate"), share("popular", k).alias("popular_hit_rate"))
                      for k in range(1, top + 1)])
    return found.agg(F.count("*").alias("users"), rates.alias("rates")).where("users > 0").select("users", F.explode("rates").alias("r")) \
        .select("r.k", "users", "r.hit_rate", "r.popular_hit_rate")


def product_recommendations_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How often recommendations hit what each user bought on their last purchase day."""
    d = read_documents(spark, root)
    purchases = build_sales_clean(d["carts"]).where("date is not null").select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), F.col("productId").alias("product_id"), "quantity", F.col("date").alias("day"))
    return evaluate_recommendations(purchases, d["users"].select(F.col("id").alias("user_id")), d["products"].select(F.col("id").alias("product_id")))


# ---------------------------------------------------------------- repeat purchase

def evaluate_propensity(carts: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Calibration by score decile, and AUC, of the repeat-purchase model on carts that it has not seen.

    ``carts`` is what ``dated_carts`` returns.  The last two horizons are held
    out: users are scored at their first cart day in the earlier one, and the
    later one shows whether they came back.  Repeated cart rows count once.  If
    there is nothing to learn from, every score is 0.5.
    """
    carts = materialise(carts.groupBy("user_id", "cart_id", "instant", "t", "day").agg(F.max("lines").alias("lines"), F.max("units").alias("units")))
    last = carts.agg(F.max("day")).first()[0]
    if last is None:
        return carts.sparkSession.createDataFrame(
            [], "decile int, users long, mean_score double, repeat_rate double, base_rate double, auc double")
    start, end = (last - timedelta(days=n) for n in (2 * horizon_days - 1, horizon_days))
    at = carts.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("user_id").agg(F.min("day").alias("at"))
    soon = (F.col("day") > F.col("at")) & (F.col("day") <= F.date_add("at", horizon_days))
    newest = F.max(F.when(F.col("day") == F.col("at"), F.struct("t", "cart_id", *FEATURES)))
    examples = history_of(carts, horizon_days).join(at, "user_id").groupBy("user_id").agg(newest.alias("x"), F.max(soon.cast("int")).alias("again")) \
        .select("user_id", "again", "x.*")
    lessons = materialise(training_rows(history_of(carts.where(F.col("day") < F.lit(start)), horizon_days), horizon_days))
    score = F.lit(0.5)
    if not lessons.isEmpty():
        examples = propensity_pipeline().fit(lessons).transform(examples)
        score = vector_to_array("probability")[1]
    parts = int(carts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_rank(examples.select("user_id", "again", score.alias("score")), [F.col("score"), F.col("user_id")], parts)
    # Users with equal scores share their mean place, so a tie between a positive and a negative counts half.
    tied = ranked.groupBy("score").agg(F.sum("again").alias("again"), F.count("*").alias("n"), ((F.min("rank") + F.max("rank")) / 2).alias("place"))
    n, positive, places = tied.agg(F.sum("n"), F.sum("again"), F.sum(F.col("again") * F.col("place"))).first()
    n, positive = n or 0, positive or 0
    auc = (places - positive * (positive + 1) / 2) / (positive * (n - positive)) if 0 < positive < n else None
    decile = F.ceil(F.col("rank") * 10 / F.lit(max(n, 1))).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("users"), F.avg("score").alias("mean_score"), F.avg("again").alias("repeat_rate")) \
        .withColumns({"base_rate": F.lit(positive / max(n, 1)), "auc": F.lit(auc).cast("double")})


def repeat_buyer_propensity_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How well the repeat-purchase model tells who comes back, on the last 180 days of carts."""
    d = read_documents(spark, root)
    return evaluate_propensity(dated_carts(d["carts"]).join(d["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi"))


# ---------------------------------------------------------------- segments

def evaluate_segments(view: DataFrame, days: int = 90) -> DataFrame:
    """What each customer segment, formed on earlier sales, buys in the last ``days`` days of ``view``.

    ``explained`` is the share of the variance of the customers' held-out
    revenue that lies between segments.  No rows without earlier sales.
    """
    view = materialise(view.where("customer_key is not null and transaction_date is not null")
                       .select("customer_id", "customer_key", "transaction_date", "year", "month", "quantity", "sales"))
    day = F.col("transaction_date").cast("date")
    last = view.agg(F.max(day)).first()[0]
    cut = F.date_sub(F.lit(last).cast("date"), days)
    earlier = view.where(day <= cut)
    if earlier.isEmpty():
        return view.sparkSession.createDataFrame(
            [], "segment string, customers long, repeat_rate double, mean_revenue double, explained double")
    later = view.where(day > cut).select("customer_id", F.lit(None).cast("int").alias("segment"), F.coalesce("sales", F.lit(0.0)).alias("sales"), F.lit(1).alias("again"))
    customers = segment_customers(rfm_features(earlier)).select("customer_id", "segment", F.lit(0.0).alias("sales"), F.lit(0).alias("again")).union(later) \
        .groupBy("customer_id").agg(F.max("segment").alias("segment"), F.sum("sales").alias("revenue"), F.max("again").alias("again")) \
        .where("segment is not null")
    groups = customers.groupBy("segment").agg(F.count("*").alias("customers"), F.avg("again").alias("repeat_rate"), F.avg("revenue").alias("mean_revenue"),
                                              F.var_pop("revenue").alias("within"))
    every = Window.partitionBy(F.lit(0))  # one row per segment
    mean = F.sum(F.col("customers") * F.col("mean_revenue")).over(every) / F.sum("customers").over(every)
    groups = groups.withColumn("between", F.pow(F.col("mean_revenue") - mean, F.lit(2.0)))
    between, within = (F.sum(F.col("customers") * F.col(c)).over(every) for c in ("between", "within"))
    return groups.select(F.col("segment").cast("string").alias("segment"), "customers", "repeat_rate", "mean_revenue",
                         F.when(between + within > 0, between / (between + within)).alias("explained"))


def customer_segments_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Whether customer segments predict what is bought in the 90 days after they were formed."""
    t = read_retail(spark, root)
    return evaluate_segments(build_sales_view(t["transactions"], t["customers"], t["products"]))
