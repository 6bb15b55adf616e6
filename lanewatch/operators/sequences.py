"""Skew-resistant window operators for sequences too long for one task.

A plain window sends all rows of a key to one task, and the busiest crossing is in nearly every
pull. These operators split each sequence into blocks, process the blocks in parallel, and merge
the results using one or two summary rows per block.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from lanewatch.runtime import checkpoint


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    block: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run-length encode ``value_col`` for each key, using null-safe equality.

    ``order_by`` must be unique within a key, and ``block`` (such as its day) must be non-decreasing
    in that order. Each run has the keys, the value, ``run_start``, ``run_end`` (the start of the
    next run, null for the last) and ``run_length`` in rows. Sorting uses ``num_partitions``
    partitions, or the session default if unset.
    """

    def repartition_by_block(input_df: DataFrame, block_col: str) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *keys, block_col)
            if num_partitions
            else input_df
        )

    def continues_run(window: WindowSpec) -> Column:
        same_value = lag(value_col).over(window).eqNullSafe(col(value_col))
        return same_value & (row_number().over(window) > 1)

    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_runs = (
        df.select(*keys, order_by, value_col, block.alias("_block"))
        .transform(repartition_by_block, "_block")
        .withColumns(
            {
                "_row": row_number().over(block_window),
                "_rows": count("*").over(full_block_window),
                "_continues": continues_run(block_window),
            }
        )
        .filter(~col("_continues"))
        .withColumns(
            {
                "_end": lead(order_by).over(block_window),
                "_next_row": coalesce(
                    lead("_row").over(block_window), col("_rows") + 1
                ),
            }
        )
    )

    # Only a block's first and last runs can cross a block boundary, so only those are merged in
    # one window per key. Inner runs are already complete and stay partitioned by block.
    is_inner = (col("_row") > 1) & col("_end").isNotNull()
    merge_window = Window.partitionBy(*keys, "_inner_block").orderBy(order_by)
    cumulative_window = merge_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        block_runs.withColumn("_inner_block", when(is_inner, col("_block")))
        .transform(repartition_by_block, "_inner_block")
        .withColumns(
            {
                "_end": coalesce("_end", lead(order_by).over(merge_window)),
                "_continues": (col("_row") == 1) & continues_run(merge_window),
            }
        )
        .withColumn(
            "run_start",
            F.max(when(~col("_continues"), col(order_by))).over(cumulative_window),
        )
        .groupBy(*keys, "_inner_block", "run_start", value_col)
        .agg(
            max_by("_end", order_by).alias("run_end"),
            F.sum(col("_next_row") - col("_row")).alias("run_length"),
        )
        .drop("_inner_block")
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into balanced ranges, adding partition id ``_range`` and sequential id ``_serial``.

    ``_serial`` is consecutive only within a partition. Spark picks the range bounds by sampling,
    so the result is checkpointed to keep them stable.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpoint(df.orderBy(*order_by).withColumns(id_cols))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` for each value column: the key's last preceding non-null value."""
    partitioned = _range_partition(df, [*keys, *order_by])
    last_values = (
        max_by(v, when(col(v).isNotNull(), col("_serial"))).alias(v) for v in value_cols
    )
    preceding_ranges = _preceding_rows(Window.partitionBy(*keys).orderBy("_range"))
    seed_rows = (
        partitioned.groupBy(*keys, "_range")
        .agg(*last_values)
        .withColumns(
            {v: last(v, ignorenulls=True).over(preceding_ranges) for v in value_cols}
        )
    )

    # In each partition, a key starts with a seed row holding the last values of earlier partitions.
    preceding_rows = _preceding_rows(
        Window.partitionBy(*keys, "_range").orderBy("_serial")
    )
    previous_cols = {
        f"previous_{v}": last(v, ignorenulls=True).over(preceding_rows)
        for v in value_cols
    }
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(previous_cols)
        .filter(col("_serial").isNotNull())
        .drop("_range", "_serial")
    )


def _lookup_by_partition(values: dict[int, int | None]) -> Column:
    """Look up the row's partition id, ``_range``, in ``values``."""
    values_json = json.dumps(
        [values.get(index) for index in range(max(values, default=0) + 1)]
    )
    return get(from_json(lit(values_json), "array<bigint>"), col("_range"))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively by ``order_by``. Only one count per partition is collected."""
    partitioned = _range_partition(df, order_by)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = {}
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_serial
        start += row_count
    return partitioned.withColumn(
        output_col, col("_serial") + _lookup_by_partition(offsets)
    ).drop("_range", "_serial")


def with_preceding_max(
    df: DataFrame, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of the integer ``value`` by ``order_by``, excluding the current row.

    ``order_by`` must be unique. Only one maximum per partition is collected.
    """
    partitioned = _range_partition(df, [order_by])
    preceding_maxima, running_max = {}, None
    for partition_id, partition_max in sorted(
        partitioned.groupBy("_range").agg(F.max(value)).collect()
    ):
        preceding_maxima[partition_id] = running_max
        running_max = max(
            (n for n in (running_max, partition_max) if n is not None), default=None
        )
    local_max = F.max(value).over(
        _preceding_rows(Window.partitionBy("_range").orderBy(order_by))
    )
    return partitioned.withColumn(
        output_col, greatest(local_max, _lookup_by_partition(preceding_maxima))
    ).drop("_range", "_serial")
