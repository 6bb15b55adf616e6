"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    floor,
    log2,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from lanewatch.runtime import repartition_if_small, materialize_to_parquet
from lanewatch.sources.tables import read_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value per key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct(df["*"])
    max_row = max_by(row_struct, struct(order_by, xxhash64(to_json(row_struct))))
    return df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def with_struct_fields(
    df: DataFrame, result: Column, of: str | None = None
) -> DataFrame:
    """Append the fields of ``result`` to the columns of ``df``, or the fields of its struct ``of``.

    A field of ``result`` replaces a column of the same name.
    """
    packed_df = df.select(
        (col(of) if of else struct("*")).alias("own"), result.alias("new")
    )
    input_names, new_names = (field.dataType.names for field in packed_df.schema)
    passthrough = (
        col("own")[name].alias(name)
        for name in input_names
        if name.lower() not in new_names
    )
    return packed_df.select(*passthrough, "new.*")


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and release its shuffle files and broadcasts.

    Spark otherwise keeps them until their objects are garbage collected, so a job with several
    corpus-sized steps would need space for all of them at once.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        spark._jvm.System.gc()


def collect_in_blocks(
    df: DataFrame, weight: Column, max_weight: int
) -> Iterator[list[Row]]:
    """Collect rows to the driver in blocks with a total ``weight`` of at most ``max_weight``.

    A row that exceeds the limit by itself is yielded as its own block.
    """
    weighted_df = df.select(struct("*").alias("row"), weight.alias("weight"))
    total = weighted_df.agg(F.sum("weight")).first()[0] or 0
    block, block_weight = [], 0
    for row, row_weight in weighted_df.repartition(
        max(1, math.ceil(total / max_weight))
    ).toLocalIterator():
        if block and block_weight + row_weight > max_weight:
            yield block
            block, block_weight = [], 0
        block.append(row)
        block_weight += row_weight
    if block:
        yield block


def compute_frequency_cutoff(
    counts_df: DataFrame, max_rows: int, *group_cols: str
) -> DataFrame:
    """Compute a cutoff ``least`` per group so that at most ``max_rows`` rows have ``n >= least``.

    The cutoff is the lowest qualifying edge of a log-scale histogram with eight bins per doubling.
    """
    bin_index = floor(8 * log2("n")).alias("level")
    bins_df = counts_df.groupBy(*group_cols, bin_index).agg(
        count("*").alias("rows"), F.min("n").alias("n")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy(desc("level"))
    )
    top_bins_df = bins_df.withColumn("reached_by", cumulative_rows).filter(
        col("reached_by") <= max_rows
    )
    return top_bins_df.groupBy(*group_cols).agg(F.min("n").alias("least"))
