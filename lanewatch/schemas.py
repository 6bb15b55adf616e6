"""Schemas for the wait-time feed and the tables derived from it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STANDARD = "standard"


@dataclass(frozen=True)
class LaneSlot:
    """One of the seven lane type/subtype combinations, with its XML tags in a port record."""

    lane_type: str
    lane_subtype: str
    section: str
    block: str

    @property
    def is_standard(self) -> bool:
        return self.lane_subtype == STANDARD

    def path(self, field: str) -> str:
        """Return the dotted path to one of the :data:`BLOCK_FIELDS` in a port record."""
        return f"{self.section}.{self.block}.{field}"


# Stored lane labels and their tag names in the feed. "pedestrain" is the feed's spelling.
LANE_SLOTS = (
    LaneSlot("commercial", STANDARD, "commercial_vehicle_lanes", "standard_lanes"),
    LaneSlot("passenger", STANDARD, "passenger_vehicle_lanes", "standard_lanes"),
    LaneSlot("pedestrian", STANDARD, "pedestrian_lanes", "standard_lanes"),
    LaneSlot("commercial", "FAST lanes", "commercial_vehicle_lanes", "FAST_lanes"),
    LaneSlot(
        "passenger",
        "NEXUS SENTRI lane",
        "passenger_vehicle_lanes",
        "NEXUS_SENTRI_lanes",
    ),
    LaneSlot("passenger", "ready_lanes", "passenger_vehicle_lanes", "ready_lanes"),
    LaneSlot("pedestrian", "ready_lanes", "pedestrian_lanes", "ready_lanes"),
)
AUTOMATION_TAGS = {
    "commercial": "commercial_automation_type",
    "passenger": "passenger_automation_type",
    "pedestrian": "pedestrain_automation_type",
}
CONTEXT_COLUMNS = (
    "port_number",
    "border",
    "port_name",
    "crossing_name",
    "hours",
    "date",
    "port_status",
    "construction_notice",
)
BLOCK_FIELDS = ("update_time", "operational_status", "delay_minutes", "lanes_open")

STANDARD_SLOTS = tuple(slot for slot in LANE_SLOTS if slot.is_standard)
LANE_COLUMNS = (
    "lane_type",
    "automation_type",
    "max_lanes",
    "update_time",
    "lane_subtype",
    "lanes_open",
    "operational_status",
    "delay_minutes",
)
OBSERVATION_COLUMNS = (*CONTEXT_COLUMNS, *LANE_COLUMNS, "time", "time_zone", "time_mdt")
COUNT_COLUMNS = ("lanes_open", "delay_minutes", "max_lanes")

# Columns identifying a record's source, and the sort keys for applying pulls and records in order.
RECORD_ID = ("pull_id", "snapshot_ts", "port_pos")
PULL_ORDER = ("snapshot_ts", "pull_id")
RECORD_ORDER = (*PULL_ORDER, "port_pos")

# Composite key that identifies a lane in the history table.
LANE_KEY_COLUMNS = ("port_number", "lane_type", "lane_subtype")


def text_schema(names: Iterable[str], integers: Iterable[str] = ()) -> StructType:
    """Build a schema from ``names``, with longs for those in ``integers`` and strings otherwise."""
    integers = set(integers)
    return StructType(
        [
            StructField(name, LongType() if name in integers else StringType())
            for name in names
        ]
    )


def leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted path of every leaf field in a nested schema, in field order."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [f"{field.name}.{path}" for path in leaf_paths(field.dataType)]
        else:
            paths.append(field.name)
    return paths


def port_schema(
    slots: Sequence[LaneSlot] = LANE_SLOTS, context: Sequence[str] = CONTEXT_COLUMNS
) -> StructType:
    """Build the port record schema, optionally pruned to the given slots and context columns."""

    def build_section_field(name: str) -> StructField:
        block_names = (slot.block for slot in slots if slot.section == name)
        block_fields = [
            StructField(block, text_schema(BLOCK_FIELDS)) for block in block_names
        ]
        return StructField(
            name, StructType([*text_schema(["maximum_lanes"]), *block_fields])
        )

    automation_tags = [
        AUTOMATION_TAGS[slot.lane_type] for slot in slots if slot.is_standard
    ]
    section_names = dict.fromkeys(slot.section for slot in slots)
    return StructType(
        [
            *text_schema([*context, *automation_tags]),
            *map(build_section_field, section_names),
        ]
    )


PORT = port_schema()

_PULL_ID = StructField("pull_id", LongType())
_SNAPSHOT_TS = StructField("snapshot_ts", TimestampType())
_PORT_POS = StructField("port_pos", IntegerType())
_FILE_FIELDS = text_schema(["file_id", "file_name"], integers=["file_id"])

PULLS = StructType([_PULL_ID, _SNAPSHOT_TS, StructField("payload", StringType())])
PORT_RECORDS = StructType([_PULL_ID, _SNAPSHOT_TS, _PORT_POS, *PORT])
HISTORY = StructType([_SNAPSHOT_TS, _PORT_POS, *text_schema(OBSERVATION_COLUMNS)])
BINARY_FILES = StructType([*_FILE_FIELDS, StructField("content", BinaryType())])
TEXT_FILES = StructType([*_FILE_FIELDS, StructField("payload", StringType())])

TRAFFIC_COUNTS = StructType(
    [
        StructField("hour_start", TimestampType()),
        *text_schema([*LANE_KEY_COLUMNS, "arrivals"], integers=["arrivals"]),
    ]
)

PORTS = text_schema(["id", "port_name", "border"], integers=["id"])
LEGACY_LANES = text_schema(
    [
        "id",
        "crossing_name",
        "port_id",
        "lane_type",
        "lane_subtype",
        "lanes_open",
        "delay_minutes",
        "time",
        "time_zone",
        "max_lanes",
        "update_time",
        "operational_status",
        "construction_notice",
    ],
    integers=["id", "port_id", *COUNT_COLUMNS],
)
