"""Parse integers that the feed sends as free text."""

from __future__ import annotations

from pyspark.sql import Column

from lanewatch.functions.text import regexp_extract_or_null


def _parse_integer(text: Column | str, pattern: str) -> Column:
    return regexp_extract_or_null(
        text, rf"(?U)\A\s*+({pattern})(?:\.0+)?\s*+\z"
    ).try_cast("bigint")


def whole_number(text: Column | str) -> Column:
    """Parse a signed integer of up to nine digits (``012``, ``-1``, ``12.0``).

    Surrounding whitespace is ignored. Other text, such as ``N/A`` or ``5.5``, returns null.
    """
    return _parse_integer(text, "[+-]?[0-9]{1,9}")


def parse_non_negative_int(text: Column | str) -> Column:
    """Parse an integer, returning null if negative: the feed uses ``-1`` for an unknown count."""
    return _parse_integer(text, r"\+?[0-9]{1,9}|-0{1,9}")


def identifier(text: Column | str) -> Column:
    """Parse a row id, which may be any integer that fits in 64 bits."""
    return _parse_integer(text, "[+-]?[0-9]+")
