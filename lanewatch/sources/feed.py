"""Parse fetched XML documents into port records without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    when,
)
from pyspark.sql.types import StructType

from lanewatch.functions.text import has_text
from lanewatch.jobs import job
from lanewatch.operators.conform import with_missing_columns
from lanewatch.operators.reshape import flatten_ports, record_slots, get_schema_slots
from lanewatch.schemas import CONTEXT_COLUMNS, PORT, PULLS, RECORD_ID, text_schema
from lanewatch.sources.tables import read_folder, read_pulls
from lanewatch.sources.xml_reader import xml_leaves, xml_records, xml_root_record

PORT_TAG = "port"
ACCEPTED = "accepted"

# Matches from an opening port tag through the next closing tag or the end of a truncated document.
_PORT_FRAGMENT_PATTERN = r"(?sU)<port(?=[>\s]).*?(?:</port>|\z)"


def parse_pulls(
    pulls_df: DataFrame, schema: StructType = PORT, first_wins: bool = False
) -> DataFrame:
    """Parse each ``payload`` once, adding ``ports`` and ``status`` columns.

    The status is ``empty``, ``malformed``, ``no_ports`` or ``accepted``; any parse error rejects
    the whole pull. Only rejected pulls keep their payload, which the quarantine table needs.
    """
    status = (
        when(size("ports") > 0, ACCEPTED)
        .when(col("ports").isNotNull(), "no_ports")
        .when(has_text("payload"), "malformed")
        .otherwise("empty")
    )
    return (
        pulls_df.withColumn(
            "ports", xml_records("payload", PORT_TAG, schema, first_wins)
        )
        .withColumn("status", status)
        .withColumn("payload", when(~is_accepted(), col("payload")))
    )


def is_accepted() -> Column:
    """Return whether a parsed pull can be loaded."""
    return col("status") == ACCEPTED


def get_rejected_pulls(parsed_df: DataFrame) -> DataFrame:
    """Return a quarantine row for each rejected pull, with its rejection reason and payload."""
    return parsed_df.filter(~is_accepted()).select(
        "pull_id", "snapshot_ts", col("status").alias("reason"), "payload"
    )


def port_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted pulls into one nested record per port element.

    The ``pull_slots`` bitmask is computed before the explode, while a pull's records are still in
    one row. Context columns that were not parsed are null.
    """
    parsed_slots = get_schema_slots(parsed_df.schema["ports"].dataType.elementType)

    def merge_slot_mask(acc: Column, port: Column) -> Column:
        return acc.bitwiseOR(record_slots(port.getField, parsed_slots))

    records_df = (
        parsed_df.withColumn("pull_slots", aggregate("ports", lit(0), merge_slot_mask))
        .select("*", posexplode("ports").alias("port_pos", "port"))
        .select(*RECORD_ID, "port.*", "pull_slots")
    )
    return with_missing_columns(records_df, text_schema(CONTEXT_COLUMNS))


def extract_port_leaves(pulls_df: DataFrame) -> DataFrame:
    """Return one row per port element, with a ``leaves`` map that includes unknown tags."""
    parsed_df = pulls_df.withColumn("records", xml_leaves("payload", PORT_TAG))
    return parsed_df.select(
        "pull_id", "snapshot_ts", posexplode("records").alias("port_pos", "leaves")
    )


def recover_port_fragments(pulls_df: DataFrame) -> DataFrame:
    """Split malformed documents at their port tags and parse each fragment independently.

    ``piece`` holds the fragment and ``port`` its record, or null if the fragment is also malformed.
    """
    malformed_df = parse_pulls(pulls_df, PORT[:1]).filter(col("status") == "malformed")
    fragments = regexp_extract_all("payload", lit(_PORT_FRAGMENT_PATTERN), 0)
    return malformed_df.select(
        "pull_id", "snapshot_ts", posexplode(fragments).alias("piece_pos", "piece")
    ).withColumn("port", xml_root_record("piece", PORT))


@job
def scan_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's well-formed XML files into one flat row of 42 leaf fields per port."""
    return flatten_ports(
        port_records(parse_pulls(read_folder(spark.read, folder, PULLS)))
    )


@job
def flatten_port_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every port element to dotted leaf paths without a schema, keeping unknown tags."""
    return extract_port_leaves(read_pulls(spark, data_dir)).select(
        "pull_id", "port_pos", explode("leaves").alias("path", "value")
    )


@job
def feed_port_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched documents into a ``port_records`` table for downstream jobs."""
    return port_records(parse_pulls(read_pulls(spark, data_dir))).drop("pull_slots")
