"""Deterministic deduplication.

``keep_first`` is a ``row_number() = 1`` filter.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so a key that holds a large
share of the rows is cut down to one row per map partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _orders(order_by, descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def keep_first(df: DataFrame, keys: list[str], order_by: list, descending: bool = False) -> DataFrame:
    """One row per key (nulls form a group): the first in ``order_by`` (the last if ``descending``).

    ``order_by`` must make rows unique within a key for the result to be
    deterministic; pass a unique column such as a source row position last.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order_by, descending))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """One row per key: the last in ``order_by``."""
    return keep_first(df, keys, order_by, descending=True)


def first_values(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                 prefix: str = "", where: Column | None = None) -> DataFrame:
    """Per key, the ``values`` of the row with the smallest ``order_col``.

    An aggregate (``min`` of a struct led by the order column) rather than a
    window: partial aggregation collapses hot keys before the shuffle.  Rows
    failing ``where`` are ignored; a key with no remaining row gets nulls.
    """
    fields = [F.col(order_col).alias("o")] + [F.col(v).alias(v) for v in values]
    packed = F.struct(*fields)
    if where is not None:
        packed = F.when(where, packed)
    agg = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return agg.select(*keys, *[F.col(f"__first.{v}").alias(prefix + v) for v in values])


def distinct_rows(df: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Rows equal in every column (except ``ignore``) collapse to one."""
    cols = [c for c in df.columns if c not in (ignore or [])]
    return df.select(*cols).distinct()
