"""Many-to-one join helpers shared by all lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, to_json

from lanewatch.functions.text import as_column

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column | str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join.

    ``lookup`` must have at most one row per join key. ``on`` maps each of its key columns to an
    expression over ``df``, or lists shared column names.

    There is no broadcast hint: Spark broadcasts ``lookup`` if its size is under the session's
    threshold, and shuffles otherwise. Null-safe keys put a shuffle directly under both sides of
    the join, which is the plan shape that adaptive query execution needs to split a skewed key.
    """
    keys = on if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_key_{name}" for name in keys}
    conditions = [
        as_column(keys[name]).eqNullSafe(col(key_aliases[name])) for name in keys
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small when uncompressed, and a sort-merge join otherwise.

    The planner estimates from file sizes, but repetitive text can compress by 20x or more.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")
