"""Parse the legacy archive format: RSS items whose description is a tab-separated table.

A description has a header line, then a commercial, a passenger and a pedestrian line::

    hours TAB TAB date TAB TAB [label TAB max lanes TAB cell TAB cell TAB ...]

A cell has the form ``General Lanes: At 4:00 pm CDT 15 min delay 2 lane(s) open``, or has a status
after the colon. The crossing's construction notice follows the last tab and may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lanewatch.functions.file_names import parse_pull_timestamp
from lanewatch.functions.text import regexp_extract_or_null, strip, strip_to_null
from lanewatch.schemas import STANDARD, STANDARD_SLOTS, text_schema
from lanewatch.sources.xml_reader import xml_records

ITEM = text_schema(["title", "description", "link", "pubDate", "guid"])

# Maps the archive's lane labels to lane_subtype values.
CELL_SUBTYPES = {
    "General Lanes": STANDARD,
    "Fast Lanes": "FAST lanes",
    "Sentri Lanes": "NEXUS SENTRI lane",
    "Ready Lanes": "ready_lanes",
}

_TITLE_SEPARATOR = " - "
_FIELD_PATTERN = r"[^\t\n]*+\t"
_CELL_PATTERN = rf" *(?:{'|'.join(CELL_SUBTYPES)}):{_FIELD_PATTERN}"
_LINE_PATTERN = rf"\n{_FIELD_PATTERN}\t{_FIELD_PATTERN}\t(?:{_FIELD_PATTERN}{_FIELD_PATTERN}(?:{_CELL_PATTERN})*+)?"
_LAYOUT_PATTERN = rf"\A[^\n]*+(?:{_LINE_PATTERN}){{3}}[^\t]*+\z"
_READING_PATTERN = r"(?s)\A(At .*) ([0-9]{1,9}) min delay ([0-9]{1,9}) lane\(s\) open\z"


def parse_archive_items(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per RSS item, or one row with null ``item_pos`` per malformed file.

    ``reason`` is ``malformed`` or ``broken_layout`` for invalid rows, and null otherwise.
    """
    is_malformed = col("items").isNull()
    has_valid_layout = col("title").contains(_TITLE_SEPARATOR) & col(
        "description"
    ).rlike(_LAYOUT_PATTERN)
    reason = (
        when(col("item_pos").isNull(), "malformed")
        .when(has_valid_layout, None)
        .otherwise("broken_layout")
    )
    return (
        files_df.withColumn("items", xml_records("payload", "item", ITEM))
        .filter(is_malformed | (size("items") > 0))
        .withColumn("payload", when(is_malformed, col("payload")))
        .select("*", posexplode_outer("items").alias("item_pos", "item"))
        .select(
            "file_id",
            "file_name",
            "item_pos",
            "item.title",
            "item.description",
            "payload",
        )
        .withColumn("reason", reason)
    )


def archive_lanes(items_df: DataFrame) -> DataFrame:
    """Explode valid :func:`parse_archive_items` rows into one row per cell, trimming all text."""
    title_parts = split("title", _TITLE_SEPARATOR, 2)
    lines = F.slice(
        split("description", "\n", len(STANDARD_SLOTS) + 1), 2, len(STANDARD_SLOTS)
    )
    lane_types = array(*(lit(slot.lane_type) for slot in STANDARD_SLOTS))

    def extract_cells(fields, line_index):
        # Skip the six leading fields and the text after the line's last tab, which are not cells.
        cells = F.slice(fields, 7, greatest(size(fields) - 7, lit(0)))
        shared_fields = {
            "hours": fields[0],
            "date": fields[2],
            "lane_type": lane_types[line_index],
            "max_lanes": get(fields, 5),
        }
        shared_cols = [value.alias(name) for name, value in shared_fields.items()]
        return transform(cells, lambda cell: struct(*shared_cols, cell.alias("text")))

    cells = flatten(
        transform(transform(lines, lambda line: split(line, "\t")), extract_cells)
    )
    label_and_body = split("cell.text", ":", 2)
    subtype_map = create_map(
        *(lit(value) for pair in CELL_SUBTYPES.items() for value in pair)
    )
    return (
        items_df.filter(col("reason").isNull())
        .withColumns(
            {
                "snapshot_ts": parse_pull_timestamp("file_name"),
                "port_name": strip_to_null(title_parts[0]),
                "crossing_name": strip_to_null(get(title_parts, 1)),
                "construction_notice": strip_to_null(
                    substring_index("description", "\t", -1)
                ),
            }
        )
        .select("*", posexplode(cells).alias("cell_pos", "cell"))
        .withColumn("body", strip_to_null(label_and_body[1]))
        .select(
            "file_id",
            "item_pos",
            "cell_pos",
            "snapshot_ts",
            "port_name",
            "crossing_name",
            strip_to_null("cell.hours").alias("hours"),
            strip_to_null("cell.date").alias("date"),
            "cell.lane_type",
            subtype_map[strip(label_and_body[0])].alias("lane_subtype"),
            strip_to_null("cell.max_lanes").alias("max_lanes"),
            strip(regexp_extract_or_null("body", _READING_PATTERN, 1)).alias(
                "update_time"
            ),
            regexp_extract_or_null("body", _READING_PATTERN, 2)
            .cast("bigint")
            .alias("delay_minutes"),
            regexp_extract_or_null("body", _READING_PATTERN, 3)
            .cast("bigint")
            .alias("lanes_open"),
            when(~col("body").rlike(_READING_PATTERN), col("body")).alias(
                "status_text"
            ),
            "construction_notice",
        )
    )
