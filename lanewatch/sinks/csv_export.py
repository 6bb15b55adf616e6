"""Read and write UTF-8 CSV with a header, preserving whitespace and embedded line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewatch.schemas import OBSERVATION_COLUMNS, text_schema
from lanewatch.sinks.warehouse import Warehouse

# Name of the dashboard extract within an output location.
EXTRACT = "history_csv"

# Multiline CSV files cannot be split across tasks, so keep them small.
RECORDS_PER_FILE = 500_000

# An uncompressed extract is over 30x the size of the source history table.
EXTRACT_COMPRESSION = "gzip"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, compression: str = "none") -> None:
    """Write ``rows`` as CSV to a new folder. Nulls and empty strings both become empty fields."""
    writer = rows.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(folder, compression=compression)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`. Empty fields are read as null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)


def publish_extract(
    history: DataFrame, warehouse: Warehouse, compression: str = EXTRACT_COMPRESSION
) -> None:
    """Publish ``history`` as a new extract version. The previous one stays current until commit."""
    rows = history.select(*OBSERVATION_COLUMNS)
    with warehouse.transaction() as transaction:
        transaction.export(EXTRACT, lambda folder: write_csv(rows, folder, compression))


def read_current_extract(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the current extract at ``location`` as strings, or return ``None`` if there is none."""
    folder = Warehouse(spark, location).latest().export_folder(EXTRACT)
    return read_csv(spark, folder, text_schema(OBSERVATION_COLUMNS)) if folder else None
