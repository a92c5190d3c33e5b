"""Text expressions: missing-value tokens, casing and normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Texts that exports use for a missing value; each counts as null.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

MASK_TEXT = "***Masked***"


def null_if_missing(c: Column) -> Column:
    """Null when the text is empty or a missing-value token, else the text unchanged."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`null_if_missing` to the given (default: every string) column."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({n: null_if_missing(F.col(n)) for n in names})


_WORD_MARK = ""


def _title_case_by_runs(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap``, a new word starts after any non-letter, so
    ``o'neil`` gives ``O'Neil`` and ``3rd ave`` gives ``3Rd Ave``.  Done
    with ``initcap`` after putting a marked space behind every non-letter
    (then removing the marks), which stays in generated code; text that
    already holds the mark character takes the slower run-by-run form.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _WORD_MARK + " ")
    fast = F.regexp_replace(F.initcap(marked), _WORD_MARK + " ", "")
    return F.when(c.contains(_WORD_MARK), _title_case_by_runs(c)).otherwise(fast)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


# Unicode case folding beyond lower case: sharp s (both cases) folds to "ss"
# and Greek final sigma to sigma.
FOLD_EXPANSIONS = [("ß", "ss"), ("ẞ", "ss"), ("ς", "σ")]


def fold_case(c: Column) -> Column:
    """Unicode-aware case folding: lower case plus the folding expansions lower case lacks."""
    out = F.lower(c)
    for src, dst in FOLD_EXPANSIONS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def digits_only(c: Column) -> Column:
    """Keep only the decimal digits of a text."""
    return F.regexp_replace(c, r"[^0-9]", "")


def is_blank(c: Column) -> Column:
    """True for text that is empty or only white space."""
    return F.coalesce(c.rlike(r"^[\s\p{Z}]*$"), F.lit(False))
