"""DuckDB SQL equivalents of the operators."""

from lanewatch.schemas import CONTEXT_COLUMNS, LANE_COLUMNS
from lanewatch.sql_terms import (
    RECORDS,
    is_non_blank,
    normalize_text,
    local_to_mountain_time,
    lookup_port_id,
    strip_whitespace,
)

_CONTEXT = ", ".join(CONTEXT_COLUMNS)

ALL_SLOTS = f"""
SELECT pull_id, snapshot_ts, port_pos, {_CONTEXT}, lane_type, automation_type, max_lanes,
       block.update_time, lane_subtype, block.lanes_open, block.operational_status,
       block.delay_minutes
FROM {RECORDS}, LATERAL (VALUES
    ('commercial', 'standard', commercial_vehicle_lanes.standard_lanes,
     commercial_automation_type, commercial_vehicle_lanes.maximum_lanes),
    ('passenger', 'standard', passenger_vehicle_lanes.standard_lanes,
     passenger_automation_type, passenger_vehicle_lanes.maximum_lanes),
    ('pedestrian', 'standard', pedestrian_lanes.standard_lanes,
     pedestrain_automation_type, pedestrian_lanes.maximum_lanes),
    ('commercial', 'FAST lanes', commercial_vehicle_lanes.FAST_lanes, NULL, NULL),
    ('passenger', 'NEXUS SENTRI lane', passenger_vehicle_lanes.NEXUS_SENTRI_lanes, NULL, NULL),
    ('passenger', 'ready_lanes', passenger_vehicle_lanes.ready_lanes, NULL, NULL),
    ('pedestrian', 'ready_lanes', pedestrian_lanes.ready_lanes, NULL, NULL)
) slots(lane_type, lane_subtype, block, automation_type, max_lanes)
"""

LANE_ROWS = f"""
FROM ({ALL_SLOTS})
QUALIFY lane_subtype = 'standard'
     OR count(coalesce(update_time, operational_status, delay_minutes, lanes_open))
        OVER (PARTITION BY snapshot_ts, pull_id, lane_type, lane_subtype) > 0
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({c}, '') AS {c}" for c in (*CONTEXT_COLUMNS, *LANE_COLUMNS)
)

OBSERVATIONS = rf"""
WITH cleaned AS (SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({LANE_ROWS})),
spelled AS (
    SELECT * REPLACE (replace(update_time, 'At Noon', 'At 12:00 pm') AS update_time) FROM cleaned),
matched AS (
    SELECT *, regexp_extract(update_time, 'At (\d{{1,2}}:\d{{2}} (?:am|pm)) (\w{{3}})',
                             ['clock', 'label']) AS found
    FROM spelled),
timed AS (
    SELECT * EXCLUDE (found),
           strftime(try_strptime(regexp_replace(found.clock, '^0:', '12:'), '%I:%M %p'),
                    '%H:%M:%S') AS time,
           nullif(found.label, '') AS time_zone
    FROM matched)
SELECT *, {local_to_mountain_time("time", "time_zone")} AS time_mdt FROM timed
"""

UNPIVOTED_METRICS = f"""
SELECT pull_id, port_pos, port_number, lane_type, metric, value
FROM (FROM ({ALL_SLOTS}) WHERE lane_subtype = 'standard')
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    automation_type, max_lanes, update_time, lanes_open, operational_status, delay_minutes))
"""


def group_id_sql(alias: str) -> str:
    """Build a subquery for the smallest group id matching the port and crossing of ``alias``."""
    return f"""(SELECT min(g.id) FROM crossing_groups g
                WHERE g.port_id = {alias}.port_id
                  AND coalesce({normalize_text("g.crossing_name")}, '')
                      = coalesce({normalize_text(alias + ".crossing_name")}, ''))"""


def with_ids_sql(relation: str) -> str:
    """Build a subquery that strips the port key and adds ``port_id`` and ``crossing_group_id``."""
    name, border = (
        strip_whitespace(f"nullif({column}, '')") for column in ("port_name", "border")
    )
    return f"""(
        SELECT *, {group_id_sql("b")} AS crossing_group_id
        FROM (SELECT *, {lookup_port_id("a")} AS port_id
              FROM (SELECT * REPLACE ({name} AS port_name, {border} AS border) FROM {relation}) a) b)"""


RECORDS_WITH_IDS = f"""
SELECT pull_id, snapshot_ts, port_pos, port_number, port_name, border, crossing_name, port_id,
       crossing_group_id
FROM {with_ids_sql(RECORDS)}
"""

OBSERVATIONS_WITH_IDS = with_ids_sql(f"({OBSERVATIONS})")


def _first_non_blank_sql(column: str) -> str:
    return f"first(r.{column} ORDER BY port_pos) FILTER ({is_non_blank('r.' + column)})"


GROUPS_PER_PULL = f"""
SELECT pull_id, snapshot_ts, port_id, {normalize_text("r.crossing_name")} AS crossing_name_norm,
       {_first_non_blank_sql("crossing_name")} AS crossing_name, {_first_non_blank_sql("hours")} AS hours,
       {_first_non_blank_sql("construction_notice")} AS construction_notice,
       {_first_non_blank_sql("port_status")} AS operational_status,
       min(crossing_group_id) AS stored_id, min(crossing_group_id) IS NULL AS is_new
FROM {with_ids_sql(RECORDS)} r
WHERE port_id IS NOT NULL AND {is_non_blank("r.crossing_name")}
GROUP BY 1, 2, 3, 4
"""
