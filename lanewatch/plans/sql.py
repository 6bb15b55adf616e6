"""DuckDB reference queries for the jobs that operate on stored tables."""

from lanewatch.operators.sql import OBSERVATIONS_WITH_IDS, group_id_sql
from lanewatch.schemas import OBSERVATION_COLUMNS
from lanewatch.sql_terms import (
    HISTORY,
    is_non_blank,
    normalize_text,
    local_to_mountain_time,
    to_utc,
    parse_integer,
)

_COUNT_COLUMNS = ("lanes_open", "delay_minutes", "max_lanes")
_TEXT_COLUMNS = ("time", "time_zone", "update_time", "operational_status", "hours")

_LATEST_VALUE_EXPRS = ", ".join(
    f"last(o.{c} ORDER BY snapshot_ts, pull_id, port_pos) FILTER ({is_non_blank('o.' + c)}) AS {c}"
    for c in (*_COUNT_COLUMNS, *_TEXT_COLUMNS)
)
_OVERWRITE_EXPRS = ", ".join(
    [
        f"CASE WHEN n.{c} IS NULL THEN l.{c} ELSE {parse_integer('n.' + c)} END AS {c}"
        for c in _COUNT_COLUMNS
    ]
    + [f"coalesce(n.{c}, l.{c}) AS {c}" for c in (*_TEXT_COLUMNS, "crossing_group_id")]
)

MERGED_LANES = f"""
WITH latest AS (
    SELECT l.id, {_LATEST_VALUE_EXPRS}, max(o.crossing_group_id) AS crossing_group_id
    FROM lanes l JOIN {OBSERVATIONS_WITH_IDS} o
      ON l.port_id = o.port_id
     AND {normalize_text("l.crossing_name")} IS NOT DISTINCT FROM {normalize_text("o.crossing_name")}
     AND {normalize_text("l.lane_type")} = {normalize_text("o.lane_type")}
     AND {normalize_text("l.lane_subtype")} = {normalize_text("o.lane_subtype")}
    GROUP BY l.id)
SELECT l.* REPLACE ({_OVERWRITE_EXPRS}) FROM lanes l LEFT JOIN latest n ON l.id = n.id
"""


def _clear_group_notices_sql(lanes: str) -> str:
    notices_match = "trim(lower(l.construction_notice), ' ') = trim(lower(g.construction_notice), ' ')"
    return f"""
    SELECT l.* REPLACE (if({notices_match}, NULL, l.construction_notice) AS construction_notice),
           coalesce({notices_match}, false) AS cleared
    FROM {lanes} l LEFT JOIN crossing_groups g ON g.id = l.crossing_group_id"""


CLEARED_LANES = _clear_group_notices_sql("lanes")

_LINKED_LEGACY_LANES = f"""(
    (FROM lanes LIMIT 0) UNION ALL BY NAME
    SELECT *, {group_id_sql("old")} AS crossing_group_id FROM legacy_lanes old)"""

MIGRATED_LANES = f"SELECT * EXCLUDE (cleared) FROM ({_clear_group_notices_sql(_LINKED_LEGACY_LANES)})"

LOAD_RECORDS = r"""
SELECT id, format, list_reduce([
    CASE WHEN text IS NULL THEN '\N'
         WHEN text = '\N' OR contains(text, separator) OR regexp_matches(text, '["\r\n]')
         THEN '"' || replace(text, '"', '""') || '"'
         ELSE text END
    FOR text IN fields], lambda so_far, field: so_far || separator || field) AS record
FROM (SELECT id, [id::VARCHAR, crossing_name, port_id::VARCHAR, lane_type, lane_subtype,
                  lanes_open::VARCHAR, delay_minutes::VARCHAR, time, time_zone, max_lanes::VARCHAR,
                  update_time, operational_status, hours, crossing_group_id::VARCHAR,
                  construction_notice] AS fields,
             unnest(['csv', 'tsv']) AS format, unnest([',', chr(9)]) AS separator
      FROM lanes)
"""

COMPACTED_DAYS = f"""
SELECT snapshot_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT port_number) AS crossings
FROM (SELECT *, count(*) AS copies FROM {HISTORY} GROUP BY ALL) GROUP BY ALL
"""

REPAIRED_MIDNIGHTS = f"""
SELECT * REPLACE ({local_to_mountain_time("time", "time_zone")} AS time_mdt)
FROM (SELECT * REPLACE ({to_utc("snapshot_ts")} AS snapshot_ts, '00:00:00' AS time,
                        regexp_extract(update_time, 'At Midnight ([A-Za-z]{{3}})', 1) AS time_zone)
      FROM lane_history h
      WHERE h.time IS NULL AND regexp_matches(update_time, 'At Midnight [A-Za-z]{{3}}'))
"""

EXPORTED_HISTORY = "SELECT {} FROM lane_history".format(
    ", ".join(f"nullif({column}, '') AS {column}" for column in OBSERVATION_COLUMNS)
)
