"""Conform DataFrames to the schema of a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` missing from ``df``."""
    existing_cols = set(df.columns)
    missing = [field for field in schema if field.name not in existing_cols]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order. Failed casts become null."""
    return with_missing_columns(df, schema).select(
        *(col(field.name).try_cast(field.dataType) for field in schema)
    )
