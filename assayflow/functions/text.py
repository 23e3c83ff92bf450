"""Text normalisation of SMILES and active-site sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace, Unicode spaces (no-break, em space, ...) included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE = r"(?U)\s"

# Tokens that mean "no value" when they are the whole (stripped) text, in any case.
NULL_TOKENS = ("", "nan", "none", "null")


def strip_unicode(col: Column | str) -> Column:
    """Remove surrounding whitespace, including tabs, line breaks and Unicode spaces.

    Few texts have any, and their first and last characters tell: only those are searched whole.
    """
    c = F.col(col) if isinstance(col, str) else col
    ends = F.concat(F.substring(c, 1, 1), F.substring(c, -1, 1))
    return F.when(ends.rlike(_SPACE), F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def clean_smiles(col: Column | str) -> Column:
    """Stripped SMILES text, or NULL when it is missing or a null-like token.

    Inner characters and their case are left alone, so applying it twice or
    padding the input does not change the result.
    """
    stripped = strip_unicode(col)
    return F.when(F.lower(stripped).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(stripped)


def normalize_sequence(col: Column | str) -> Column:
    """Active-site sequence stripped and upper-cased."""
    return F.upper(strip_unicode(col))


def is_number(col: Column | str) -> Column:
    """True for a double that is neither NULL nor NaN (infinities count)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return is_number(c) & (F.abs(c) != F.lit(float("inf")))


def utc(col: str) -> Column:
    """A timestamp whose days and months are those of UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(F.col(col), F.current_timezone())
