"""Parse delimited text stored in a column rather than at a path Spark's CSV reader could open.

That reader also requires the same encoding and header for all files, and cannot distinguish quoted
from unquoted null markers. Two regular expressions cover these cases and keep parsing in the JVM.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring,
    when,
)

from lanewatch.functions.text import as_column

# Possessive quantifiers give linear-time matching and constant stack depth for any field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{re.escape(separator)}\r\n]*+'


def detect_encoding(content: Column | str) -> Column:
    """Return ``utf-8`` if the content is valid UTF-8, else ``latin-1``."""
    return when(is_valid_utf8(content), "utf-8").otherwise("latin-1")


def decode(content: Column | str) -> Column:
    """Decode file content (see :func:`detect_encoding`), stripping any leading byte order mark."""
    bom = codecs.BOM_UTF8
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    body = when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(
        as_column(content)
    )
    latin1_text = F.decode(body, "ISO-8859-1")
    return when(is_valid_utf8(content), body.cast("string")).otherwise(latin1_text)


def split_records(text: Column | str, separator: str = ",") -> Column:
    """Split text into raw records. Quoted fields may span lines; empty lines are skipped."""
    field_pattern = _field_pattern(separator)
    record_pattern = (
        rf"(?=[^\r\n]){field_pattern}(?:{re.escape(separator)}{field_pattern})*+"
    )
    return regexp_extract_all(text, lit(record_pattern), 0)


def split_fields(record: Column | str, separator: str = ",") -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = f"{re.escape(separator)}({_field_pattern(separator)})"
    return regexp_extract_all(concat(lit(separator), record), lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes inside them. Backslashes are literal."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    value = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def quote(value: Column) -> Column:
    """Wrap the value in double quotes, escaping embedded quotes by doubling them."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
