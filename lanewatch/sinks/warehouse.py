"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Every write
therefore goes to a new directory, and a versioned commit file lists the directories of each table::

    <root>/lanes/batch=<random>/part-...parquet
    <root>/lane_history/batch=<random>/snapshot_date=2025-03-09/part-...parquet
    <root>/history_csv/<random>/part-...csv.gz
    <root>/_commits/v0000/000/0000000007.json

Readers use the latest commit. A failed job leaves only unreferenced directories, and nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lanewatch.filesystem import HadoopDirectory
from lanewatch.runtime import new_scratch_path, scan_parquet

_COMMITS = "_commits"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The next append compacts any partition that spans more directories than this. The latest partition
# is still being written to, while older ones only receive occasional late-arriving pulls.
MAX_FOLDERS_LATEST_PARTITION = 48
MAX_FOLDERS_OLDER_PARTITION = 4

Days = Collection[date | None]


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> Days:
    """Collect the distinct values of a date expression. Low cardinality keeps the result small."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _commit_path(version: int) -> str:
    """Return a commit's path, sharded by version prefix to cap directories at 1,000 entries."""
    digits = f"{version:010d}"
    return f"{_COMMITS}/v{digits[:4]}/{digits[4:7]}/{digits}.json"


def _find_latest_commit(root: HadoopDirectory, path: str = _COMMITS) -> str | None:
    if path.endswith(".json"):
        return path
    candidates = (
        _find_latest_commit(root, f"{path}/{name}")
        for name in root.names_descending(path)
    )
    return next(filter(None, candidates), None)


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, spark: SparkSession, root: HadoopDirectory) -> None:
        self._spark = spark
        self._root = root
        self._state = {"version": 0, "tables": {}, "exports": {}, "marks": {}}
        if latest_commit := _find_latest_commit(root):
            self._state |= json.loads(root.read_text(latest_commit))

    def folder_counts(self) -> dict[str, int]:
        """Return the number of data directories for each table."""
        return {table: len(self._folders(table)) for table in self._state["tables"]}

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def mark(self, name: str) -> int | None:
        """Return a progress marker that was committed with the tables."""
        return self._state["marks"].get(name)

    def export_folder(self, name: str) -> str | None:
        """Return the path of an export's current version, if one has been published."""
        folder = self._state["exports"].get(name)
        return folder and f"{self._root.path}/{folder}"

    def days(self, table: str) -> set[date | None]:
        """Return the partition dates of a date-partitioned table."""
        return set(map(_parse_partition_date, self._folders(table)))

    def read(self, table: str, days: Days | None = None) -> DataFrame:
        """Read a table. If ``days`` is given, other partitions are pruned before file listing."""
        if not self.has(table):
            raise LookupError(
                f"No table {table} has been committed in {self._root.path}."
            )
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        folders = [
            f
            for f in self._folders(table)
            if days is None or _parse_partition_date(f) in days
        ]
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(1).select(*null_cols).limit(0)
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        df = scan_parquet(
            self._spark, table, paths, schema, basePath=f"{self._root.path}/{table}"
        )
        return df.select(*schema.names)

    def read_or(self, table: str, default_df: DataFrame) -> DataFrame:
        """Read a table, or return ``default_df`` if it does not exist yet."""
        return self.read(table) if self.has(table) else default_df

    def _folders(self, table: str) -> list[str]:
        return self._state["tables"][table]["folders"] if self.has(table) else []


class Transaction(Snapshot):
    """A set of writes committed atomically. Only the transaction can read its uncommitted writes.

    ``by_day`` names a date column to partition by, and must be the same for all writes to a table.
    """

    _has_changes = False

    def append(self, table: str, df: DataFrame, by_day: str | None = None) -> None:
        """Append rows to a table and compact partitions that span too many directories."""
        if not by_day and self.has(table) and df.isEmpty():
            return
        self._write(table, df, by_day, keep=self._folders(table))
        if by_day:
            self._merge_days(
                table, MAX_FOLDERS_OLDER_PARTITION, MAX_FOLDERS_LATEST_PARTITION
            )

    def replace(self, table: str, df: DataFrame, by_day: str | None = None) -> None:
        """Replace all rows of a table. ``df`` may be derived from the same table."""
        self._write(table, df, by_day, keep=[])

    def replace_days(self, table: str, df: DataFrame, by_day: str, days: Days) -> None:
        """Drop the partitions for ``days`` and append ``df``, retaining all other partitions."""
        retained_folders = [
            folder
            for folder in self._folders(table)
            if _parse_partition_date(folder) not in days
        ]
        self._write(table, df, by_day, retained_folders)

    def consolidate(self, table: str) -> None:
        """Compact the small files left by repeated appends, without changing any rows.

        For a date-partitioned table, only partitions that span multiple directories are rewritten.
        """
        if self._state["tables"][table]["by_day"]:
            self._merge_days(table, most=1, most_of_newest=1)
        elif len(self._folders(table)) > 1:
            self.replace(table, self.read(table).hint("rebalance"))

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of export ``name`` with ``write_fn`` and return its directory."""
        folder = f"{name}/{uuid.uuid4()}"
        write_fn(f"{self._root.path}/{folder}")
        self._state["exports"][name] = folder
        self._has_changes = True
        return self.export_folder(name)

    def set_mark(self, name: str, value: int) -> None:
        """Set a progress marker so that a retry can detect whether this commit succeeded."""
        self._state["marks"][name] = value
        self._has_changes = True

    def commit(self) -> None:
        """Commit pending changes. The transaction stays open for further writes and commits.

        Raises ``FileExistsError`` if another writer has committed since the transaction began.
        """
        if self._has_changes:
            state = self._state | {"version": self._state["version"] + 1}
            self._root.create_text(_commit_path(state["version"]), json.dumps(state))
            self._state, self._has_changes = state, False

    def _merge_days(self, table: str, most: int, most_of_newest: int) -> None:
        counts = Counter(map(_parse_partition_date, self._folders(table)))
        latest_day = max(filter(None, counts), default=None)
        days = {
            day
            for day, n in counts.items()
            if n > (most_of_newest if day == latest_day else most)
        }
        if days:
            by_day = self._state["tables"][table]["by_day"]
            self.replace_days(
                table, self.read(table, days).hint("rebalance", by_day), by_day, days
            )

    def _write(
        self, table: str, df: DataFrame, by_day: str | None, keep: list[str]
    ) -> None:
        batch_folder = f"{table}/batch={uuid.uuid4()}"
        df.write.parquet(f"{self._root.path}/{batch_folder}", partitionBy=by_day)
        partitions = self._root.names_descending(batch_folder)
        new_folders = (
            [f"{batch_folder}/{name}" for name in partitions]
            if by_day
            else [batch_folder]
        )
        metadata = {
            "schema": df.schema.jsonValue(),
            "by_day": by_day,
            "folders": keep + new_folders,
        }
        self._state["tables"][table] = metadata
        self._has_changes = True


class Warehouse:
    """A job's output location. Defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._spark = spark
        self._root = HadoopDirectory(spark, root or new_scratch_path(spark))

    @property
    def root(self) -> str:
        return self._root.path

    def latest(self) -> Snapshot:
        """Return a consistent snapshot of all tables, isolated from later commits."""
        return Snapshot(self._spark, self._root)

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest commit. Its writes are published only on commit."""
        if set(self.root) & set("*?[]{}"):
            raise ValueError(f"Spark would read {self.root} back as a pattern.")
        return Transaction(self._spark, self._root)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it only if the block exits without an exception."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def publish(
        self, table: str, df: DataFrame, by_day: str | None = None
    ) -> DataFrame:
        """Atomically replace one table and return a DataFrame that reads the committed data."""
        with self.transaction() as transaction:
            transaction.replace(table, df, by_day)
        return transaction.read(table)
