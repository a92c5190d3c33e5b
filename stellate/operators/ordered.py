"""Order-dependent computations that stay parallel when one key is hot.

A window partitioned by a customer sends all of that customer's rows to one
task; a walk-in account holding a third of all sales would then run on a
single core.  These operators split each key's ordered rows into buckets of
a coarser order value (for example the day), do the per-row work inside
(key, bucket) partitions, and stitch buckets together from small per-bucket
summaries.  Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], bucket: str, order_by: list[str], value: str,
                   count_name: str = "running_count", sum_name: str = "running_sum") -> DataFrame:
    """Per key, the running row count and running sum of ``value`` in ``order_by`` order.

    ``bucket`` must be a column that is non-decreasing along ``order_by``
    within a key (for example the day of a timestamp, nulls first), and
    ``order_by`` must be unique within a key.  Null values add 0.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumns({
        "__n": F.row_number().over(inner),
        "__s": F.sum(F.coalesce(F.col(value), F.lit(0))).over(
            inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    totals = df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("__bn"), F.sum(F.coalesce(F.col(value), F.lit(0))).alias("__bs"))
    before = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket,
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__os"))
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in keys + [bucket]], "__on", "__os")
    cond = None
    for c in keys + [bucket]:
        e = local[c].eqNullSafe(offsets[f"__o_{c}"])
        cond = e if cond is None else cond & e
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("__n") + F.col("__on")).cast("long").alias(count_name),
        (F.col("__s") + F.col("__os")).alias(sum_name))


def consecutive_gaps(df: DataFrame, keys: list[str], time_col: str, bucket: str) -> DataFrame:
    """Per key: number of distinct times, first and last time, and the largest gap in microseconds.

    ``df`` holds one row per distinct (keys, time) with a non-null time;
    ``bucket`` is a coarser, non-decreasing function of the time.  Gaps
    inside a bucket come from a window over (key, bucket); gaps between
    buckets from a window over the per-bucket first and last times.
    """
    t = _micros(F.col(time_col))
    inner = Window.partitionBy(*keys, bucket).orderBy(F.col(time_col))
    with_gap = df.withColumn("__gap", t - F.lag(t).over(inner))
    per_bucket = with_gap.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("__n"), F.min(time_col).alias("__first"), F.max(time_col).alias("__last"),
        F.max("__gap").alias("__inner_gap"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket))
    per_bucket = per_bucket.withColumn("__edge_gap", _micros(F.col("__first")) - F.lag(_micros(F.col("__last"))).over(across))
    return per_bucket.groupBy(*keys).agg(
        F.sum("__n").cast("long").alias("times"),
        F.min("__first").alias("first_time"),
        F.max("__last").alias("last_time"),
        F.greatest(F.max("__inner_gap"), F.max("__edge_gap")).alias("max_gap_micros"))


def _micros(c: Column) -> Column:
    """Whole microseconds of a ``timestamp_ntz`` since 1970-01-01 00:00 (zone independent, exact)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c)


def global_rank(df: DataFrame, order_by: list[Column], partitions: int, rank_name: str = "rank") -> DataFrame:
    """Exact 1-based position of every row in a total order, computed in parallel.

    Rows are range-partitioned on the order, materialised once with a
    reliable checkpoint (so partition numbering is fixed even if executors
    are lost), numbered within partitions, and offset by the sizes of the
    earlier partitions.  Only one count per partition reaches the driver,
    as with ``zipWithIndex``.  ``order_by`` must be unique per row.
    """
    ranged = df.repartitionByRange(partitions, *order_by).withColumn("__pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = {r["__pid"]: r["n"] for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = running
        running += sizes[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = Window.partitionBy("__pid").orderBy(*order_by)
    return ranged.withColumn(rank_name, (F.row_number().over(local) + F.element_at(offset_map, F.col("__pid"))).cast("long")) \
        .drop("__pid")


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """Group 1..n of a 1-based rank when ``total`` rows are cut into n consecutive groups.

    Groups are as equal as possible, the first ones one larger when sizes
    differ (the ``ntile`` rule).
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((rank - 1 - big) / q) + 1).cast("int")


def max_before(df: DataFrame, order_col: str, value_col: str, bucket_col: str, out: str) -> DataFrame:
    """For every row, the greatest ``value_col`` of the rows before it in ``order_col`` order (null if none).

    Rows are cut into buckets of ``bucket_col`` (non-decreasing in the
    order); each bucket runs its own window, and the maxima of earlier
    buckets come from a window over the per-bucket maxima, which hold one
    row per bucket.
    """
    inner = Window.partitionBy(bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("__local_max", F.max(value_col).over(inner))
    per_bucket = df.groupBy(bucket_col).agg(F.max(value_col).alias("__bucket_max"))
    earlier = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(F.col(bucket_col).alias("__b"), F.max("__bucket_max").over(earlier).alias("__prev"))
    joined = local.join(offsets, local[bucket_col] == offsets["__b"], "inner")
    return joined.withColumn(out, F.greatest("__local_max", "__prev")).drop("__local_max", "__b", "__prev")


def neighbour_times(df: DataFrame, keys: list[str], order_by: list[str], time_col: str, bucket: str,
                    prev_name: str = "prev_time", next_name: str = "next_time") -> DataFrame:
    """For every row, the ``time_col`` of the previous and next row of its key in ``order_by`` order.

    ``order_by`` starts with the time and is unique within a key; ``bucket``
    is a coarser, non-decreasing function of the time.  Neighbours inside a
    bucket come from a (key, bucket) window, across buckets from a window
    over per-bucket first and last times.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    local = df.withColumns({"__p": F.lag(time_col).over(inner), "__n": F.lead(time_col).over(inner)})
    across = Window.partitionBy(*keys).orderBy(bucket)
    edges = df.groupBy(*keys, bucket).agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"))
    edges = edges.select(*[F.col(c).alias(f"__e_{c}") for c in keys + [bucket]],
                         F.lag("__last").over(across).alias("__bp"), F.lead("__first").over(across).alias("__bn"))
    cond = None
    for c in keys + [bucket]:
        e = local[c].eqNullSafe(edges[f"__e_{c}"])
        cond = e if cond is None else cond & e
    joined = local.join(edges, cond, "inner")
    return joined.select(*df.columns, F.coalesce("__p", "__bp").alias(prev_name),
                         F.coalesce("__n", "__bn").alias(next_name))
