"""Change logs, validity intervals and daily snapshots, which the state tables do not retain."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    last,
    lead,
    lit,
    sequence,
    stack,
)

from lanewatch.functions.aggregates import last_non_blank
from lanewatch.functions.numbers import whole_number
from lanewatch.functions.periods import utc_date
from lanewatch.functions.text import (
    empty_to_null,
    normalize_text,
    has_text,
    strip,
    strip_to_null,
)
from lanewatch.jobs import job
from lanewatch.operators.sequences import runs, with_previous
from lanewatch.reports.series import drop_null_port_numbers
from lanewatch.runtime import estimate_num_partitions
from lanewatch.schemas import (
    COUNT_COLUMNS,
    LANE_KEY_COLUMNS,
    RECORD_ID,
    RECORD_ORDER,
    LANE_SLOTS,
)
from lanewatch.sources.tables import read_history, read_port_records

LOGGED_FIELDS = ("delay_minutes", "lanes_open", "operational_status")
DAILY_FIELDS = (*LOGGED_FIELDS, "update_time")


def build_change_log(records: DataFrame) -> DataFrame:
    """Return one row for each lane field's initial value and for each subsequent change.

    Values are stripped and blanks are skipped. The window runs over wide rows that hold all of a
    crossing's fields, and the changes are unpivoted afterwards.
    """
    slot_fields = {
        f"cell_{i}": pair for i, pair in enumerate(product(LANE_SLOTS, LOGGED_FIELDS))
    }
    values = (
        strip_to_null(slot.path(field)).alias(name)
        for name, (slot, field) in slot_fields.items()
    )
    crossings = records.filter(has_text("port_number")).select(
        "port_number", *RECORD_ID, *values
    )
    lagged = with_previous(
        crossings.distinct(), ["port_number"], RECORD_ORDER, list(slot_fields)
    )
    stack_args = []
    for name, (slot, field) in slot_fields.items():
        stack_args += [
            *map(lit, (slot.lane_type, slot.lane_subtype, field)),
            f"previous_{name}",
            name,
        ]
    stack_columns = ("lane_type", "lane_subtype", "field", "old_value", "new_value")
    return (
        lagged.select(
            "*", stack(lit(len(slot_fields)), *stack_args).alias(*stack_columns)
        )
        .filter(
            col("new_value").isNotNull()
            & ~col("new_value").eqNullSafe(col("old_value"))
        )
        .select(*LANE_KEY_COLUMNS, "field", *RECORD_ID, "old_value", "new_value")
    )


def compute_status_intervals(history: DataFrame) -> DataFrame:
    """Return each lane's intervals of unchanged status.

    Blank statuses and missing hours do not end an interval.
    """
    statuses = (
        drop_null_port_numbers(history)
        .filter(has_text("operational_status"))
        .groupBy("snapshot_ts", *LANE_KEY_COLUMNS)
        .agg(F.max(strip("operational_status")).alias("operational_status"))
    )
    day = utc_date("snapshot_ts")
    num_partitions = estimate_num_partitions(history)
    return runs(
        statuses,
        LANE_KEY_COLUMNS,
        "snapshot_ts",
        "operational_status",
        day,
        num_partitions,
    ).select(
        *LANE_KEY_COLUMNS,
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "operational_status",
        col("run_length").alias("snapshots"),
    )


def compute_notice_intervals(history: DataFrame) -> DataFrame:
    """Return the intervals in which a crossing showed the same notice, by normalized text."""
    notices = (
        drop_null_port_numbers(history)
        .select("port_number", "snapshot_ts", "construction_notice")
        .distinct()
        .groupBy("port_number", "snapshot_ts")
        .agg(
            F.max(empty_to_null(normalize_text("construction_notice"))).alias("notice")
        )
    )
    day = utc_date("snapshot_ts")
    num_partitions = estimate_num_partitions(history)
    return (
        runs(notices, ["port_number"], "snapshot_ts", "notice", day, num_partitions)
        .filter(col("notice").isNotNull())
        .select(
            "port_number",
            col("run_start").alias("posted_ts"),
            col("run_end").alias("withdrawn_ts"),
            "notice",
            col("run_length").alias("snapshots"),
        )
    )


def compute_end_of_day_state(history: DataFrame) -> DataFrame:
    """Return each lane's latest non-blank values as of the end of every UTC day.

    Values are forward-filled between the lane's first and last observed days. Ties on pull time
    resolve to the greatest value, so the result does not depend on arrival order.
    """
    lane_window = Window.partitionBy(*LANE_KEY_COLUMNS).orderBy("day")
    running_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_exprs = {
        name: last(name, ignorenulls=True).over(running_window) for name in DAILY_FIELDS
    }
    fill_exprs["last_day_covered"] = coalesce(
        date_sub(lead("day").over(lane_window), 1), "day"
    )
    return (
        drop_null_port_numbers(history)
        .groupBy(*LANE_KEY_COLUMNS, utc_date("snapshot_ts").alias("day"))
        .agg(
            *(
                last_non_blank(name, ["snapshot_ts"]).alias(name)
                for name in DAILY_FIELDS
            ),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .withColumns(fill_exprs)
        .select(
            *LANE_KEY_COLUMNS,
            explode(sequence("day", "last_day_covered")).alias("snapshot_date"),
            *(
                whole_number(c).alias(c) if c in COUNT_COLUMNS else c
                for c in DAILY_FIELDS
            ),
            "last_seen",
        )
    )


@job
def lane_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every change that successive pulls make to a lane's delay, open lanes or status."""
    return build_change_log(read_port_records(spark, data_dir))


@job
def lane_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into intervals of unchanged lane status, such as closures."""
    return compute_status_intervals(read_history(spark, data_dir))


@job
def notice_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each construction notice was posted and when it was withdrawn."""
    return compute_notice_intervals(read_history(spark, data_dir))


@job
def daily_lane_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each lane's end-of-day state from the history."""
    return compute_end_of_day_state(read_history(spark, data_dir))
