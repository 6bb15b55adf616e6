"""String helpers for whitespace, blank values and normalizing names for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``F.trim`` only removes U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return false for blank text (null, empty or whitespace-only), else true."""
    return as_column(text).isNotNull() & (ltrim(text, lit(WHITE_SPACE)) != "")


def blank_to_null(text: Column | str) -> Column:
    """Replace blank text with null, leaving other values untrimmed."""
    return when(has_text(text), as_column(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def prefer_non_blank(text: Column | str, fallback: Column | str) -> Column:
    """Return ``text`` if it is not blank, else ``fallback``, even if that is also blank."""
    return coalesce(blank_to_null(text), fallback)


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase the text, preserving accents, inner whitespace and nulls."""
    return lower(strip(text))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group like ``F.regexp_extract``, but return null instead of an empty string."""
    return empty_to_null(regexp_extract(text, pattern, group))
