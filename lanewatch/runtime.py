"""Spark runtime helpers for sessions, shared storage, materialization and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This many history rows use about 150 MB in a sort or aggregation task.
ROWS_PER_TASK = 300_000

# Below this on-disk size per core, a table has too few row groups to keep all cores busy.
SMALL_BYTES_PER_CORE = 4 * 2**20

# Maximum input split size per table, in on-disk bytes. History compresses about 80x, so Spark's
# default split size would give each task about 25 million rows to sort or aggregate.
SPLIT_BYTES = {"lane_history": 4 * 2**20}
_FILES_PER_SPLIT = 32

# Maximum concurrent output file writers per task. Each holds its own Parquet buffers.
MAX_OPEN_FILES = 64

# These settings do not affect query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A megabyte of history holds 200,000 rows, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    # A refresh generates a hundred or more codegen classes. Cache them across runs and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. Leave ``master`` unset with ``spark-submit``."""
    builder = SparkSession.builder.appName("lanewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lanewatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, for jobs with no output location."""
    return f"{get_shared_root(spark)}/lanewatch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving the planner accurate size statistics.

    Use this instead of :func:`checkpoint` in loops. A checkpoint inherits its plan's size estimate,
    and every join multiplies that estimate until computing it takes longer than the job itself.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most :data:`ROWS_PER_TASK` rows each.

    Spark sizes partitions by compressed bytes, which is a poor measure for such repetitive data.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(rows.count() / ROWS_PER_TASK))


def repartition_if_small(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` if they, or their ``source``, are too small to be read in parallel.

    The feed compresses about 20x and is expensive to process, so an unsplittable file can still
    take seconds. Larger inputs are returned unchanged to avoid a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    plan = (rows if source is None else source)._jdf.queryExecution().optimizedPlan()
    is_small = int(str(plan.stats().sizeInBytes())) < cores * SMALL_BYTES_PER_CORE
    return rows.repartition(cores) if is_small else rows


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` so that settings can be changed without affecting the original session."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to ``spark`` so that actions run with that session's settings."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return spark.range(1).select(*null_columns).limit(0).union(rows)


def scan_parquet(
    spark: SparkSession,
    table: str,
    paths: list[str],
    schema: StructType | None,
    **options: str,
) -> DataFrame:
    """Read the Parquet files of ``table``, capping splits at its :data:`SPLIT_BYTES` entry, if any.

    Spark takes the split size from the session that opened the files, so they are read in a cloned
    session and the result is rebound to ``spark``, whose own settings stay unchanged.
    """
    if table not in SPLIT_BYTES:
        return spark.read.load(paths, "parquet", schema, **options)
    cloned_session = _clone_session(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(max_partition_bytes, SPLIT_BYTES[table])
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    cloned_session.conf.set(
        "spark.sql.files.openCostInBytes", split_bytes // _FILES_PER_SPLIT
    )
    return _bind_to_session(
        spark, cloned_session.read.load(paths, "parquet", schema, **options)
    )


def for_unsorted_write(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with concurrent file writers enabled, so partitioned writes skip the sort.

    By default Spark first sorts all rows in a task, which spills on large row groups because they
    cannot be split. With this setting it sorts only the rows remaining once a task reaches
    :data:`MAX_OPEN_FILES` output partitions.
    """
    cloned_session = _clone_session(rows.sparkSession)
    cloned_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    return _bind_to_session(cloned_session, rows)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
