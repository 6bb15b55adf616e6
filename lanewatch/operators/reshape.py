"""Reshape nested port records into one row per lane."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    get,
    getbit,
    lit,
    max_by,
    posexplode,
    stack,
    when,
)
from pyspark.sql.types import StructType

from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup
from lanewatch.runtime import repartition_if_small, materialize_to_parquet
from lanewatch.schemas import (
    AUTOMATION_TAGS,
    BLOCK_FIELDS,
    CONTEXT_COLUMNS,
    LANE_COLUMNS,
    PORT,
    PULL_ORDER,
    RECORD_ID,
    LANE_SLOTS,
    STANDARD,
    STANDARD_SLOTS,
    LaneSlot,
    leaf_paths,
)
from lanewatch.sources.tables import read_port_records

METRICS = tuple(
    name for name in LANE_COLUMNS if name not in ("lane_type", "lane_subtype")
)
METRIC_FEED_KEY = ("pull_id", "port_number", "lane_type")

# Sets of slots are encoded as bitmasks: bit n represents LANE_SLOTS[n].
ALL_SLOTS = 2 ** len(LANE_SLOTS) - 1

_WIDE_COLUMNS = [name for name in PORT.names if name not in CONTEXT_COLUMNS]


def _metric_field_paths(slot: LaneSlot) -> dict[str, str]:
    """Map each metric of a standard slot to its field path in a port record."""
    return {
        "automation_type": AUTOMATION_TAGS[slot.lane_type],
        "max_lanes": f"{slot.section}.maximum_lanes",
        **{field: slot.path(field) for field in BLOCK_FIELDS},
    }


def get_schema_slots(schema: StructType) -> list[LaneSlot]:
    """Return the slots whose block is present in ``schema``."""
    paths = set(leaf_paths(schema))
    return [slot for slot in LANE_SLOTS if slot.path(BLOCK_FIELDS[0]) in paths]


def record_slots(
    get_field: Callable[[str], Column] = col, slots: Sequence[LaneSlot] = LANE_SLOTS
) -> Column:
    """Return a record's slot bitmask: all standard slots, plus others with any non-null field.

    ``get_field`` resolves the record's top-level fields by name. Only ``slots`` are checked.
    """
    mask = lit(2 ** len(STANDARD_SLOTS) - 1)
    for slot in slots:
        if not slot.is_standard:
            block = get_field(slot.section)[slot.block]
            is_reported = coalesce(*(block[name] for name in BLOCK_FIELDS)).isNotNull()
            mask += is_reported.cast("int") * 2 ** LANE_SLOTS.index(slot)
    return mask


def with_pull_slots(records: DataFrame) -> DataFrame:
    """Add ``pull_slots``, a bitmask of the slots reported by any record in the same pull.

    A column-pruned scan finds the few pulls that are missing a slot entirely. Materializing them
    gives the planner their size, so the join shuffles the records only if that lookup is large.
    """
    incomplete_pulls = materialize_to_parquet(
        records.groupBy(*PULL_ORDER)
        .agg(bit_or(record_slots()).alias("pull_slots"))
        .filter(col("pull_slots") != ALL_SLOTS)
    )
    joined = join_lookup(repartition_if_small(records), incomplete_pulls, PULL_ORDER)
    return joined.fillna({"pull_slots": ALL_SLOTS})


def explode_lanes(records: DataFrame) -> DataFrame:
    """Explode each record into one row per slot in ``pull_slots``, with its index in ``slot``.

    The lane columns replace the nested ones and all other columns are repeated. Values are not
    modified. Records read with a pruned schema produce only the lanes in that schema.
    """
    slots = get_schema_slots(records.schema)

    def get_slot_value(slot_values: Column) -> Column:
        return get(slot_values, col("_place"))

    values = {name: col(f"_block.{name}") for name in BLOCK_FIELDS}
    for name in ("lane_type", "lane_subtype"):
        values[name] = get_slot_value(lit([getattr(slot, name) for slot in slots]))
    for name in ("automation_type", "max_lanes"):
        paths = (_metric_field_paths(slot)[name] for slot in slots if slot.is_standard)
        values[name] = get_slot_value(array(*paths).cast("array<string>"))
    blocks = array(*(f"{slot.section}.{slot.block}" for slot in slots))
    return (
        records.select("*", posexplode(blocks).alias("_place", "_block"))
        .withColumn(
            "slot", get_slot_value(lit([LANE_SLOTS.index(slot) for slot in slots]))
        )
        .filter(getbit("pull_slots", col("slot")) == 1)
        .withColumns({name: values[name] for name in LANE_COLUMNS})
        .drop("pull_slots", "_place", "_block", *_WIDE_COLUMNS)
    )


def flatten_ports(records: DataFrame) -> DataFrame:
    """Flatten each known leaf field into a column, such as ``commercial_fast_delay_minutes``."""
    aliases = {slot.section: slot.lane_type for slot in LANE_SLOTS}
    aliases |= {
        slot.block: slot.block.lower().removesuffix("_lanes") for slot in LANE_SLOTS
    }
    return records.select(
        *(
            col(path).alias("_".join(aliases.get(tag, tag) for tag in path.split(".")))
            for path in leaf_paths(PORT)
        )
    )


def unpivot_metrics(records: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot standard-lane metrics into ``(lane_type, metric, value)`` rows, keeping nulls."""
    stack_args = []
    for slot in STANDARD_SLOTS:
        for metric in metrics:
            stack_args += [
                lit(slot.lane_type),
                lit(metric),
                _metric_field_paths(slot)[metric],
            ]
    long_rows = stack(lit(len(STANDARD_SLOTS) * len(metrics)), *stack_args)
    return records.select(
        "pull_id",
        "port_pos",
        "port_number",
        long_rows.alias("lane_type", "metric", "value"),
    )


def join_metric_feeds(
    feeds: Mapping[str, DataFrame], anchor: str = "automation_type"
) -> DataFrame:
    """Combine one feed per metric into one row per key of the ``anchor`` feed.

    Each feed has ``pull_id``, ``port_number``, ``lane_type``, ``port_pos`` and ``value``, and is
    deduplicated by keeping the highest ``port_pos`` per key. This is equivalent to chained left
    joins, but a union and an aggregation need only one shuffle and avoid join fan-out.
    """
    combined, *remaining_feeds = (
        feed.select(*METRIC_FEED_KEY, "port_pos", "value", lit(index).alias("_feed"))
        for index, feed in enumerate(feeds.values())
    )
    for feed in remaining_feeds:
        combined = combined.union(feed)
    is_from_feed = {metric: col("_feed") == index for index, metric in enumerate(feeds)}
    latest = (
        max_by("value", when(is_from_feed[m], col("port_pos"))).alias(m) for m in feeds
    )
    return (
        combined.groupBy(*METRIC_FEED_KEY)
        .agg(bool_or(is_from_feed[anchor]).alias("_anchored"), *latest)
        .filter("_anchored")
        .select(*METRIC_FEED_KEY, lit(STANDARD).alias("lane_subtype"), *feeds)
    )


@job
def lane_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the nested port records into one row per lane, preserving the raw text."""
    lanes = explode_lanes(with_pull_slots(read_port_records(spark, data_dir)))
    return lanes.select(*RECORD_ID, *CONTEXT_COLUMNS, *LANE_COLUMNS)


@job
def unpivot_lane_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the standard-lane metrics of every port record into long format."""
    return unpivot_metrics(read_port_records(spark, data_dir))
