"""Flattening of records and lists, driven by the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(prefix: list[str], st: StructType):
    for f in st.fields:
        path = prefix + [f.name]
        if isinstance(f.dataType, StructType):
            yield from _leaves(path, f.dataType)
        else:
            yield path


def flatten_struct(df: DataFrame, column: str, nested_sep: str = "_") -> DataFrame:
    """Replace a record column by its leaf fields, in place.

    Direct fields keep their names; fields of records inside it are named by
    their path below ``column`` joined with ``nested_sep`` (``geolocation.lat``
    becomes ``geolocation_lat``).  A null record gives null fields.  A name
    that clashes with an existing column raises an error.
    """
    st = df.schema[column].dataType
    if not isinstance(st, StructType):
        raise TypeError(f"{column} is not a record")
    leaf_cols: list[Column] = []
    names: list[str] = []
    for path in _leaves([], st):
        name = nested_sep.join(path)
        names.append(name)
        leaf_cols.append(F.col(".".join([f"`{column}`"] + [f"`{p}`" for p in path])).alias(name))
    others = [c for c in df.columns if c != column]
    clash = set(names) & set(others)
    if clash:
        raise ValueError(f"flattening {column} would duplicate columns {sorted(clash)}")
    out: list[Column] = []
    for c in df.columns:
        if c == column:
            out.extend(leaf_cols)
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def flatten_all(df: DataFrame, nested_sep: str = "_") -> DataFrame:
    """Flatten every top-level record column (see :func:`flatten_struct`)."""
    for f in list(df.schema.fields):
        if isinstance(f.dataType, StructType):
            df = flatten_struct(df, f.name, nested_sep)
    return df


def explode_records(df: DataFrame, column: str) -> DataFrame:
    """One row per element of a list of records, its fields beside the parent columns.

    An empty or null list still gives one row, with null element fields.
    """
    element = df.schema[column].dataType.elementType
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    exploded = df.select(*others, F.explode_outer(F.col(column)).alias("__e"))
    return exploded.select(*others, *[F.col(f"__e.`{f.name}`").alias(f.name) for f in element.fields])
