"""Surrogate keys.

A key is the MD5 of the table name and the natural key, each part encoded
as ``length:text`` (``~`` for null) so that different tuples never encode
alike.  Keys are stable across runs, so a dimension and the facts that point
to it can be built independently and a rerun reproduces every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType


def _as_text(c: Column, data_type=None) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.cast("double").cast("string")
    if isinstance(data_type, StringType):
        return c
    return c.cast("string")


def encode_part(c: Column, data_type=None) -> Column:
    """``length:text`` of a value, or ``~`` for null."""
    text = _as_text(c, data_type)
    return F.when(c.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def surrogate_key(namespace: str, *parts: Column, types: list | None = None) -> Column:
    """Opaque stable key of ``parts`` within ``namespace`` (normally the table name).

    ``types`` gives the Spark type of each part where its text form needs a
    fixed format (timestamps, dates, doubles); strings and integers need none.
    """
    types = types or [None] * len(parts)
    encoded = [encode_part(p, t) for p, t in zip(parts, types)]
    return F.md5(F.concat_ws("|", F.lit(namespace), *encoded))


def key_of(df, namespace: str, columns: list[str]) -> Column:
    """Surrogate key over columns of ``df``, using their types from its schema."""
    types = [df.schema[c].dataType for c in columns]
    return surrogate_key(namespace, *[F.col(c) for c in columns], types=types)


def _keys_of(df: DataFrame, kind: type) -> list[str]:
    return [f.name for f in df.schema.fields if f.name.endswith("_key") and isinstance(f.dataType, kind)]


def packed_keys(df: DataFrame) -> DataFrame:
    """``df`` with its surrogate keys (columns named ``*_key``) as 16 bytes instead of 32 digits, for the way through a shuffle."""
    return df.withColumns({c: F.unhex(c) for c in _keys_of(df, StringType)})


def unpacked_keys(df: DataFrame) -> DataFrame:
    """Undo :func:`packed_keys`."""
    return df.withColumns({c: F.lower(F.hex(c)) for c in _keys_of(df, BinaryType)})
