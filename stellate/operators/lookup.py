"""Key lookups and ``UPDATE ... FROM`` semantics on immutable DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, on: list[tuple[str, str]], take: dict[str, str],
           null_safe: bool = True) -> DataFrame:
    """Left lookup: add ``take`` (dim column -> new name) to every fact row.

    ``dim`` must be unique on its side of ``on`` so that the fact keeps its
    row count.  With ``null_safe`` a null fact key matches a null dim key.
    The join strategy is left to Spark: AQE broadcasts the dimension when its
    measured size allows and otherwise splits skewed fact partitions.
    """
    d = dim.select(*[F.col(dk).alias(f"__k{i}") for i, (_, dk) in enumerate(on)],
                   *[F.col(src).alias(dst) for src, dst in take.items()])
    cond = None
    for i, (fk, _) in enumerate(on):
        c = fact[fk].eqNullSafe(d[f"__k{i}"]) if null_safe else fact[fk] == d[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = fact.join(d, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(on))])


def update_from(target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str]) -> DataFrame:
    """``UPDATE target SET col = source.col FROM source WHERE keys match`` as a new DataFrame.

    Unmatched rows keep their values; a matched null overwrites.  A target
    row matching more than one source row raises an error, as a warehouse
    update would.
    """
    counts = source.groupBy(*on).agg(F.count(F.lit(1)).alias("__matches"))
    src = source.select(*on, *[F.col(s).alias(f"__src_{t}") for t, s in assignments.items()])
    src = src.join(counts, on, "inner")
    joined = target.join(src, on, "left")
    checked = joined.withColumn(
        "__matches",
        F.when(F.col("__matches") > 1, F.raise_error(F.lit("update source matches a target row more than once")))
        .otherwise(F.col("__matches")))
    out = checked.withColumns({
        t: F.when(F.col("__matches").isNotNull(), F.col(f"__src_{t}")).otherwise(F.col(t))
        for t in assignments})
    return out.drop("__matches", *[f"__src_{t}" for t in assignments]).select(*target.columns)


def fill_nulls_from(target: DataFrame, source: DataFrame, on: dict[str, str], assignments: dict[str, str]) -> DataFrame:
    """Fill null columns of ``target`` from the ``source`` row with the same key; other values never change.

    ``on`` and ``assignments`` map columns of the target to those of the source.
    Keys may have several columns, and nulls match nulls.  A row with something
    to fill whose key occurs in several source rows raises an error.
    """
    found = source.groupBy(*[F.col(s).alias(f"__k{i}") for i, s in enumerate(on.values())]).agg(
        F.count(F.lit(1)).alias("__matches"), F.min(F.struct(*[F.col(s).alias(f"v{i}") for i, s in enumerate(assignments.values())])).alias("__new"))
    same = reduce(Column.__and__, (target[t].eqNullSafe(found[f"__k{i}"]) for i, t in enumerate(on)))
    only = F.when(F.col("__matches") > 1, F.raise_error(F.lit(f"several rows have the same {', '.join(on.values())}"))).otherwise(F.col("__matches"))
    filled = {t: F.coalesce(F.col(t), F.when(only == 1, F.col(f"__new.v{i}"))) for i, t in enumerate(assignments)}
    return target.join(found, same, "left").select(*[filled[c].alias(c) if c in filled else F.col(c) for c in target.columns])


def left_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    right_keys: DataFrame | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` built to survive hot keys on the right.

    A plain left outer join cannot split skewed partitions of its right
    side.  This form is an inner join (either side can be split) plus the
    left rows whose key has no partner, found against the right keys only.
    ``right_keys`` (one column) gives those where they can be had without
    computing ``right`` again.  Columns: left's, then right's.
    """
    keys = (right.select(right_key) if right_keys is None else right_keys).toDF("__rk").where("__rk is not null").distinct()
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    unmatched = left.join(keys, left[left_key] == keys["__rk"], "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.select(*left.columns, *right.columns).unionByName(unmatched.select(*left.columns, *nulls))


def full_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    left_keys: DataFrame | None = None) -> DataFrame:
    """``left FULL JOIN right ON left_key = right_key`` without a skew-bound full outer join.

    A left join, whose left partitions can be split however hot a key is (null
    included), plus the right rows that no left row refers to, found against the
    left keys only.  ``left_keys`` (one column) gives those where they can be had
    without computing ``left`` again.  Columns: left's, then right's.
    """
    keys = (left.select(left_key) if left_keys is None else left_keys).toDF("__lk").where("__lk is not null").distinct()
    looked = left.join(right, left[left_key] == right[right_key], "left").select(*left.columns, *right.columns)
    orphans = right.join(keys, right[right_key] == keys["__lk"], "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    return looked.unionByName(orphans.select(*nulls, *right.columns))
