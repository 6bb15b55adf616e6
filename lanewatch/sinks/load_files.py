"""Headerless database bulk-load files that distinguish nulls from empty strings.

Null is written as an unquoted ``\\N``. A string is quoted only if it equals that marker or contains
the separator, a double quote or a line break. Spark's CSV writer cannot quote the marker, nor can
its reader distinguish the quoted form from the unquoted one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lanewatch.functions.delimited import quote, split_fields, split_records, unquote

NULL_MARKER = "\\N"
SEPARATORS = {"csv": ",", "tsv": "\t"}

# Records may span lines, so each file is read whole and must be kept small.
RECORDS_PER_FILE = 50_000


def format_load_record(columns: Sequence[str], separator: str) -> Column:
    """Serialize a row as a delimited record, without the trailing newline."""
    fields = []
    for name in columns:
        text = col(name).cast("string")
        needs_quoting = (text == NULL_MARKER) | text.rlike(
            rf'[{re.escape(separator)}"\r\n]'
        )
        fields.append(
            coalesce(when(needs_quoting, quote(text)), text, lit(NULL_MARKER))
        )
    return concat_ws(separator, *fields)


def write_load_files(rows: DataFrame, folder: str, separator: str) -> None:
    """Write ``rows`` to a new folder of UTF-8 load files."""
    records = rows.select(format_load_record(rows.columns, separator).alias("record"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        folder, lineSep="\n"
    )


def read_load_records(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    """Read a folder of load files as one unparsed ``record`` per row."""
    files = spark.read.text(folder, wholetext=True)
    return files.select(explode(split_records("value", separator)).alias("record"))


def read_load_files(
    spark: SparkSession, folder: str, separator: str, schema: StructType
) -> DataFrame:
    """Parse files written by :func:`write_load_files`, restoring the original rows exactly."""
    fields = split_fields("record", separator)
    values = transform(fields, lambda field: when(field != NULL_MARKER, unquote(field)))
    columns = (
        col("values")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    )
    records = read_load_records(spark, folder, separator)
    return records.select(values.alias("values")).select(*columns)
