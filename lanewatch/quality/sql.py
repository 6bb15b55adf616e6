"""DuckDB reference queries for the data quality checks."""

from lanewatch.operators.sql import (
    OBSERVATIONS,
    OBSERVATIONS_WITH_IDS,
    RECORDS_WITH_IDS,
)
from lanewatch.sql_terms import (
    HISTORY_WITH_PORT_NUMBER,
    LANE_KEY_COLUMNS,
    count,
    is_non_blank,
    normalize_text,
    minute_of_day,
    to_mountain_time,
    strip_whitespace,
    to_utc,
    parse_date,
    parse_integer,
)

ARRIVAL_AUDIT = f"""
SELECT pull_id, {to_utc("snapshot_ts")} AS snapshot_ts,
       greatest(max(epoch_us(p.snapshot_ts)) OVER (ORDER BY pull_id) - epoch_us(p.snapshot_ts), 0)
           // 1000000 AS late_seconds,
       if(payload IS NULL, NULL,
          nullif(min(pull_id) OVER (PARTITION BY p.snapshot_ts, payload), pull_id)) AS repeat_of
FROM feed_pulls p
"""

INVALID_VALUE_COUNTS = f"""
WITH checked AS (
    SELECT port_number, snapshot_ts, count(*) OVER (PARTITION BY port_number) AS all_rows,
           {is_non_blank("update_time")} AND time_zone IS NULL AS clock_unmatched,
           time_zone IS NOT NULL AND time IS NULL AS clock_invalid,
           time IS NOT NULL AND time_mdt IS NULL AS zone_unknown,
           {parse_date("date")} IS NULL AS date_invalid,
           {is_non_blank("delay_minutes")} AND {count("delay_minutes")} IS NULL AS delay_unreadable,
           {is_non_blank("lanes_open")} AND {count("lanes_open")} IS NULL AS lanes_open_unreadable
    FROM ({OBSERVATIONS}))
SELECT port_number, problem, count(*) AS bad_rows, all_rows,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM checked UNPIVOT (occurs FOR problem IN (
    clock_unmatched, clock_invalid, zone_unknown, date_invalid, delay_unreadable,
    lanes_open_unreadable))
WHERE occurs GROUP BY ALL
"""


def _encode_single_byte(column: str) -> str:
    """Encode each character as one byte, because DuckDB measures edit distance in bytes."""
    codes = f"[chr(list_position(letters, c)) FOR c IN string_split({column}, '')]"
    return f"array_to_string({codes}, '')"


PORT_SUGGESTIONS = f"""
WITH unlisted AS (
    SELECT port_name, border, count(*) AS records,
           min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
    FROM ({RECORDS_WITH_IDS}) WHERE port_id IS NULL GROUP BY ALL),
pairs AS (
    SELECT u.port_name, u.border, p.id, {normalize_text("u.port_name")} AS sent,
           {normalize_text("p.port_name")} AS listed,
           list_distinct(string_split(sent || listed, '')) AS letters
    FROM unlisted u JOIN ports p ON u.border = {strip_whitespace("p.border")}),
measured AS (
    SELECT *, levenshtein({_encode_single_byte("sent")}, {_encode_single_byte("listed")}) AS edits
    FROM pairs WHERE sent <> '' AND listed <> ''),
nearest AS (
    SELECT port_name, border, first(id ORDER BY edits, id) AS suggested_port_id,
           min(edits)::INTEGER AS distance
    FROM measured WHERE edits <= 2 GROUP BY ALL)
FROM unlisted LEFT JOIN nearest USING (port_name, border)
"""

_LANE_KEY = f"""port_id, {normalize_text("crossing_name")} AS crossing_name,
    {normalize_text("lane_type")} AS lane_type, {normalize_text("lane_subtype")} AS lane_subtype"""

RECONCILED_LANE_KEYS = f"""
SELECT port_id, crossing_name, lane_type, lane_subtype,
       concat(crossing_name, '|', port_id, '|', lane_type, '|', lane_subtype) AS merge_key,
       if(count(DISTINCT side) = 2, 'both', min(side) || '_only') AS presence,
       count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'state') AS state_rows
FROM (SELECT {_LANE_KEY}, 'feed' AS side FROM {OBSERVATIONS_WITH_IDS}
      UNION ALL SELECT {_LANE_KEY}, 'state' FROM lanes)
WHERE port_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CROSSING_IDENTITIES = f"""
WITH RECURSIVE sightings AS (
    SELECT port_number,
           if({is_non_blank("border")} AND {is_non_blank("port_name")} AND {is_non_blank("crossing_name")},
              [{normalize_text("border")}, {normalize_text("port_name")}, {normalize_text("crossing_name")}], NULL) AS name,
           min(snapshot_ts) AS earliest, max(snapshot_ts) AS latest
    FROM {HISTORY_WITH_PORT_NUMBER} GROUP BY 1, 2),
reached(port_number, other) AS (
    SELECT port_number, port_number FROM sightings
    UNION
    SELECT r.port_number, b.port_number
    FROM reached r JOIN sightings a ON a.port_number = r.other JOIN sightings b ON a.name = b.name)
SELECT r.port_number, min(other) AS canonical_number, count(DISTINCT other) AS numbers,
       count(DISTINCT name) AS names, min(earliest) AS first_seen, max(latest) AS last_seen
FROM reached r JOIN sightings s ON s.port_number = r.other GROUP BY 1
"""


def _latest_non_null(column: str) -> str:
    return (
        f"last({column} ORDER BY snapshot_ts, {column}) FILTER ({column} IS NOT NULL)"
    )


DEDUPLICATED_READINGS = f"""
SELECT {LANE_KEY_COLUMNS}, date, update_time, count(*) AS copies,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       {_latest_non_null("wait")} AS delay_minutes, {_latest_non_null("booths")} AS lanes_open,
       count(DISTINCT wait) > 1 AS revised
FROM (SELECT *, {parse_integer("delay_minutes")} AS wait, {parse_integer("lanes_open")} AS booths FROM {HISTORY_WITH_PORT_NUMBER})
WHERE {is_non_blank("update_time")} GROUP BY ALL
"""

STALENESS = f"""
WITH compared AS (
    SELECT port_number, snapshot_date,
           hour({to_mountain_time("snapshot_ts")}) * 60 + minute({to_mountain_time("snapshot_ts")})
           - ({minute_of_day("time_mdt")}) AS gap,
           CASE WHEN gap < -180 THEN gap + 1440 WHEN gap > 1259 THEN gap - 1440 ELSE gap END AS age
    FROM {HISTORY_WITH_PORT_NUMBER})
SELECT port_number, snapshot_date, count(*) AS readings, avg(age) AS mean_age_minutes,
       max(age)::INTEGER AS max_age_minutes, count(*) FILTER (age > 90) AS stale_readings,
       count(*) FILTER (age < 0) AS future_readings
FROM compared WHERE age IS NOT NULL GROUP BY ALL
"""

COVERAGE_GAPS = f"""
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT port_number, hour_start + INTERVAL 1 HOUR AS gap_start,
             lead(hour_start) OVER (PARTITION BY port_number ORDER BY hour_start) AS gap_end
      FROM {HISTORY_WITH_PORT_NUMBER})
WHERE gap_end > gap_start
"""


def _parse_boundary_minute(part_index: int) -> str:
    boundary = f"split_part(hours, '-', {part_index})"
    parsed_time = f"try_strptime({boundary}, ['%I %p', '%I:%M %p'])"
    return f"""CASE WHEN {boundary} = 'Noon' THEN 720 WHEN {boundary} = 'Midnight' THEN 0
                    WHEN regexp_full_match({boundary}, '[0-9][0-9]?(:[0-9][0-9])? [ap]m')
                    THEN hour({parsed_time}) * 60 + minute({parsed_time}) END"""


READINGS_OUTSIDE_HOURS = f"""
WITH timed AS (
    SELECT port_number, {strip_whitespace("hours")} AS hours, {minute_of_day("time")} AS at_minute
    FROM {HISTORY_WITH_PORT_NUMBER}),
sides AS (
    SELECT *, {_parse_boundary_minute(1)} AS a, {_parse_boundary_minute(2)} AS b,
           a + b IS NOT NULL AND len(string_split(hours, '-')) = 2 AS readable
    FROM timed WHERE hours <> '' AND at_minute IS NOT NULL),
parsed AS (
    SELECT *, if(hours = '24 hrs/day', 0, if(readable, a, NULL))::INTEGER AS opens_minute,
           if(hours = '24 hrs/day', 1440, if(readable, b, NULL))::INTEGER AS closes_minute,
           (at_minute - opens_minute + 1440) % 1440
               > (closes_minute - opens_minute + 1439) % 1440 AS outside
    FROM sides)
SELECT port_number, hours, opens_minute, closes_minute, count(*) AS readings,
       sum(outside::INTEGER)::BIGINT AS outside_readings
FROM parsed GROUP BY ALL
"""

_GROUP_NAME = f"coalesce({normalize_text('crossing_name')}, '')"

INTEGRITY_VIOLATIONS = f"""
WITH p AS (
    SELECT id, min(id) OVER (PARTITION BY {strip_whitespace("port_name")}, {strip_whitespace("border")}) AS original
    FROM ports),
g AS (
    SELECT id, port_id, {_GROUP_NAME} AS name,
           min(id) OVER (PARTITION BY port_id, {_GROUP_NAME}) AS original
    FROM crossing_groups),
l AS (
    SELECT id, port_id, {_GROUP_NAME} AS name, crossing_group_id,
           min(id) OVER (PARTITION BY port_id, {normalize_text("crossing_name")}, {normalize_text("lane_type")},
                                      {normalize_text("lane_subtype")}) AS original
    FROM lanes),
owned AS (
    SELECT 'crossing_groups' AS table_name, id, port_id, original FROM g
    UNION ALL SELECT 'lanes', id, port_id, original FROM l)
SELECT 'ports' AS table_name, id, 'duplicate' AS fault, original AS related_id
FROM p WHERE original < id
UNION ALL SELECT table_name, id, 'duplicate', original
FROM owned WHERE original < id AND port_id IS NOT NULL
UNION ALL SELECT table_name, id, 'unknown_port', port_id FROM owned ANTI JOIN p ON port_id = p.id
UNION ALL SELECT table_name, owned.id, 'shadowed_port', p.original
FROM owned JOIN p ON port_id = p.id AND p.original < p.id
UNION ALL SELECT 'lanes', id, 'unknown_group', crossing_group_id
FROM l ANTI JOIN g ON crossing_group_id = g.id WHERE crossing_group_id IS NOT NULL
UNION ALL SELECT 'lanes', l.id, 'wrong_group', g.id
FROM l JOIN g ON crossing_group_id = g.id
WHERE l.port_id IS DISTINCT FROM g.port_id OR l.name <> g.name
"""
