"""An exact edit-distance join that avoids an all-pairs comparison.

If a name is split into ``k + 1`` segments, ``k`` edits leave at least one intact and shift it by at
most ``k`` positions. An equi-join on segments therefore finds every pair within distance ``k`` (Li,
Deng, Wang and Feng, "Pass-Join", 2011), and the distance is computed only for those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    substr,
)


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return explode(sequence(lit(low), lit(high)))


def _explode_segments(names: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Explode names into candidate segments, varying name length and offset by up to ``slack``."""
    start, end = (
        ((col("_part") + n) * col("_length") / num_segments).cast("int") for n in (0, 1)
    )
    length = F.length("name")
    return (
        names.filter(col("name") != "")
        .withColumn(
            "_length", _explode_range(greatest(length - slack, lit(1)), length + slack)
        )
        .withColumn("_part", _explode_range(0, num_segments - 1))
        .withColumn(
            "_start", _explode_range(greatest(start - slack, lit(0)), start + slack)
        )
        .withColumn("_segment", substr("name", col("_start") + 1, end - start))
        .drop("_start")
    )


def fuzzy_join_names(
    names: DataFrame, lookup: DataFrame, within: str, max_distance: int
) -> DataFrame:
    """Join ``names`` to the ``lookup`` rows within Levenshtein distance ``max_distance``.

    Both sides need ``name`` and the blocking key ``within``, which must be equal and non-null.
    Empty names never match. The result adds ``listed_name`` and ``distance``, and may contain
    duplicate pairs.
    """
    num_segments = max_distance + 1
    index = _explode_segments(lookup, num_segments, slack=0).withColumnRenamed(
        "name", "listed_name"
    )
    return (
        _explode_segments(names, num_segments, slack=max_distance)
        .join(index, [within, "_length", "_part", "_segment"])
        .drop("_length", "_part", "_segment")
        .withColumn("distance", levenshtein("name", "listed_name"))
        .filter(col("distance") <= max_distance)
    )
