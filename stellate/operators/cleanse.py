"""Cleansing: type coercion, fills by type, masking.

Each operator is one projection, so Catalyst merges a chain of them into a
single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegralType, NumericType, StringType,
                               StructType)

from stellate.functions.numeric import to_bigint, to_double
from stellate.functions.text import MASK_TEXT


def coerce(df: DataFrame, target: StructType) -> DataFrame:
    """Cast columns to the types of ``target`` (matched by name); bad values become null.

    Integers accept integer text and whole numbers, doubles accept decimal
    text, strings take any value's text.  Columns not in ``target`` are kept.
    """
    wanted = {f.name: f.dataType for f in target.fields}
    cols = []
    for f in df.schema.fields:
        t = wanted.get(f.name)
        c = F.col(f"`{f.name}`")
        if t is None or t == f.dataType:
            cols.append(c)
        elif isinstance(t, IntegralType):
            cols.append(to_bigint(c, f.dataType).cast(t).alias(f.name))
        elif isinstance(t, (DoubleType, FloatType)):
            cols.append(to_double(c, f.dataType).cast(t).alias(f.name))
        elif isinstance(t, StringType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(c.try_cast(t).alias(f.name))
    return df.select(*cols)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes null (Spark keeps the two apart)."""
    return df.withColumns({
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))})


def fill_by_type(df: DataFrame, text: str = "NA", number=0, flag: bool = False) -> DataFrame:
    """Fill nulls: strings with ``text``, numbers with ``number``, booleans with ``flag``.

    Dates and timestamps stay null.
    """
    fills = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            fills[f.name] = F.coalesce(c, F.lit(text))
        elif isinstance(f.dataType, NumericType):
            fills[f.name] = F.coalesce(c, F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, BooleanType):
            fills[f.name] = F.coalesce(c, F.lit(flag))
    return df.withColumns(fills)


def mask(df: DataFrame, columns: list[str], text: str = MASK_TEXT) -> DataFrame:
    """Overwrite every value of ``columns``, missing or not, with a constant."""
    return df.withColumns({c: F.lit(text) for c in columns})


def add_null_columns(df: DataFrame, columns: list[str], data_type: str = "string") -> DataFrame:
    """Add empty (typed null) columns."""
    return df.withColumns({c: F.lit(None).cast(data_type) for c in columns})


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order and types; missing ones become null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])

