"""Lenient numeric coercion: bad values become null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

# A decimal number: optional sign, digits, optional point and digits,
# optional exponent, surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*\z"


def is_decimal_text(c: Column) -> Column:
    """True when text is a plain decimal number with a point as separator."""
    return c.rlike(DECIMAL_TEXT)


def to_double(c: Column, data_type=None) -> Column:
    """A double from a number, or from decimal text; anything else gives null."""
    if data_type is not None and not isinstance(data_type, StringType):
        return c.try_cast("double")
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def to_bigint(c: Column, data_type=None) -> Column:
    """A bigint from integer text or a whole number; fractions and other text give null."""
    if data_type is not None and isinstance(data_type, IntegralType):
        return c.cast("long")
    if data_type is not None and isinstance(data_type, (DoubleType, FloatType)):
        return F.when(c % 1 == 0, c.try_cast("long"))
    text = F.trim(c.cast("string"))
    as_long = text.try_cast("long")
    as_double = F.when(is_decimal_text(text), text.try_cast("double"))
    whole = F.when(as_double % 1 == 0, as_double.try_cast("long"))
    return F.coalesce(as_long, whole)
