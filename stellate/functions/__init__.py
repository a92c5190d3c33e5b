"""Column expressions shared by the operators and plans."""

from stellate.functions.keys import key_of, packed_keys, surrogate_key, unpacked_keys
from stellate.functions.numeric import is_decimal_text, to_bigint, to_double
from stellate.functions.text import (MASK_TEXT, MISSING_TOKENS, digits_only, fold_case, is_blank,
                                     null_if_missing, null_missing_tokens, strip_space, title_case)
from stellate.functions.timeparse import (half_year, is_weekend, months_between_ym, parse_instant,
                                          parse_sale_time, utc_date, utc_hour, year_month_text)

__all__ = [
    "key_of", "packed_keys", "surrogate_key", "unpacked_keys", "is_decimal_text", "to_bigint", "to_double", "MASK_TEXT",
    "MISSING_TOKENS", "digits_only", "fold_case", "is_blank", "null_if_missing",
    "null_missing_tokens", "strip_space", "title_case", "half_year", "is_weekend",
    "months_between_ym", "parse_instant", "parse_sale_time", "utc_date", "utc_hour",
    "year_month_text",
]
