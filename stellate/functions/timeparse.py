"""Date and time expressions.

Everything here is independent of the session time zone: local sale times
are parsed as ``timestamp_ntz`` and instants are reduced to UTC dates with
epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"
INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)\z"
BARE_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
MICROS_PER_DAY = 86_400_000_000


def parse_sale_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or ``T`` between date and time) as ``timestamp_ntz``.

    Anything else, impossible dates and times included, gives null.
    """
    text = F.regexp_replace(c, "T", " ")
    return F.when(c.rlike(SALE_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def parse_instant(c: Column) -> Column:
    """An instant from ISO date-time text with ``Z`` or a numeric offset, or a bare date at 00:00 UTC.

    Returns a ``timestamp``; other text gives null.
    """
    with_zone = F.when(c.rlike(INSTANT_SHAPE), c.try_cast("timestamp"))
    bare_date = F.when(c.rlike(BARE_DATE_SHAPE), c.try_cast("date"))
    from_date = F.timestamp_micros(F.unix_date(bare_date).cast("long") * F.lit(MICROS_PER_DAY))
    return F.coalesce(with_zone, from_date)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a ``timestamp``."""
    day = F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_hour(instant: Column) -> Column:
    """The start of the UTC hour holding a ``timestamp``."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def is_weekend(c: Column) -> Column:
    """Saturday or Sunday; false for a missing value."""
    return F.coalesce(F.weekday(c) >= 5, F.lit(False))


def half_year(c: Column) -> Column:
    """1 for January to June, 2 for July to December."""
    return (F.floor((F.month(c) - 1) / 6) + 1).cast("long")


def year_month_text(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def months_between_ym(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (dates or timestamps)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
