"""DuckDB SQL equivalents of the reports."""

from lanewatch.operators.sql import ALL_SLOTS
from lanewatch.sql_terms import (
    HISTORY,
    HOURLY_DELAYS,
    HISTORY_WITH_PORT_NUMBER,
    LANE_KEY_COLUMNS,
    PASSENGER_STANDARD,
    count,
    is_non_blank,
    normalize_text,
    minute_of_day,
    to_mountain_time,
    lookup_port_id,
    strip_whitespace,
    to_utc,
    parse_integer,
)


def build_hourly_summary_sql(observations_table: str) -> str:
    """Build the query for the dashboard's hourly totals per lane from ``observations_table``."""
    return f"""
    SELECT port_name, crossing_name, lane_type, lane_subtype, date,
           ({minute_of_day("time_mdt")}) // 60 AS hour_mdt, count(*) AS observations,
           sum({parse_integer("delay_minutes")})::BIGINT AS total_delay_minutes,
           sum({parse_integer("lanes_open")})::BIGINT AS total_lanes_open
    FROM {observations_table}
    WHERE {parse_integer("port_number")} IS NULL OR {parse_integer("port_number")} BETWEEN 10401 AND 535504
    GROUP BY ALL"""


HOURLY_SUMMARY = build_hourly_summary_sql("lane_history")

WAIT_BOARD = f"""
SELECT l.id, {strip_whitespace("p.port_name")} AS port_name, {strip_whitespace("p.border")} AS border,
       if({is_non_blank("g.crossing_name")}, g.crossing_name, l.crossing_name) AS crossing_name,
       g.operational_status AS port_status, if({is_non_blank("l.hours")}, l.hours, g.hours) AS hours,
       if({is_non_blank("l.construction_notice")}, l.construction_notice, g.construction_notice)
           AS construction_notice,
       lane_type, lane_subtype, l.operational_status, delay_minutes, lanes_open, update_time
FROM lanes l
LEFT JOIN ports p ON p.id = l.port_id
LEFT JOIN crossing_groups g ON g.id = l.crossing_group_id
"""

WEEKLY_PROFILE = f"""
SELECT {LANE_KEY_COLUMNS}, isodow({to_mountain_time("hour_start")})::INTEGER AS weekday,
       hour({to_mountain_time("hour_start")})::INTEGER AS hour_mdt,
       count(*) AS hours_seen, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM {HOURLY_DELAYS} GROUP BY ALL
"""

DAILY_PERCENTILES = f"""
SELECT port_number, lane_type, snapshot_date, readings,
       delays[(50 * readings + 99) // 100] AS p50_delay,
       delays[(90 * readings + 99) // 100] AS p90_delay,
       delays[(99 * readings + 99) // 100] AS p99_delay, delays[readings] AS max_delay
FROM (SELECT port_number, lane_type, snapshot_date, count(*) AS readings,
             list(delay ORDER BY delay) AS delays
      FROM {HISTORY_WITH_PORT_NUMBER} WHERE delay IS NOT NULL GROUP BY ALL)
"""

ROLLUP_BY_LOCATION = f"""
WITH named AS (
    SELECT lane_type, delay, {strip_whitespace("port_name")} AS port_name, {strip_whitespace("border")} AS border,
           nullif({normalize_text("crossing_name")}, '') AS crossing
    FROM {HISTORY} WHERE delay IS NOT NULL)
SELECT CASE grouping(border, port_id, crossing)
           WHEN 0 THEN 'crossing' WHEN 1 THEN 'port' WHEN 3 THEN 'border' ELSE 'all' END AS level,
       lane_type, border, port_id, crossing,
       count(*) AS readings, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT *, {lookup_port_id("named")} AS port_id FROM named)
GROUP BY lane_type, ROLLUP (border, port_id, crossing)
"""

SLOWEST_CROSSINGS = f"""
WITH days AS (
    SELECT hour_start::DATE AS snapshot_date, lane_type, port_number,
           count(*) AS hours_seen, sum(delay)::DOUBLE / count(*) AS mean_delay
    FROM {HOURLY_DELAYS} WHERE lane_subtype = 'standard' GROUP BY ALL HAVING count(*) >= 6)
SELECT d.snapshot_date, d.lane_type,
       row_number() OVER (PARTITION BY d.snapshot_date, d.lane_type
                          ORDER BY d.mean_delay DESC, d.port_number)::INTEGER AS position,
       d.port_number, d.hours_seen, d.mean_delay, w.mean_delay AS week_before_delay
FROM days d LEFT JOIN days w
  ON w.port_number = d.port_number AND w.lane_type = d.lane_type
 AND w.snapshot_date = d.snapshot_date - 7
QUALIFY position <= 10
"""

FASTEST_CROSSINGS = f"""
SELECT port_name, border, hour_start, count(*) AS crossings,
       first(port_number ORDER BY wait, port_number) AS best_port_number,
       min(wait) AS best_delay, max(wait) - min(wait) AS minutes_saved
FROM (SELECT {strip_whitespace("port_name")} AS port_name, {strip_whitespace("border")} AS border, hour_start,
             port_number, max(delay) AS wait
      FROM {PASSENGER_STANDARD}
      WHERE delay IS NOT NULL AND port_status IS DISTINCT FROM 'Closed' GROUP BY 1, 2, 3, 4)
WHERE port_name <> '' AND border <> '' GROUP BY ALL HAVING count(*) >= 2
"""

SAVINGS_OVER_STANDARD = f"""
SELECT {LANE_KEY_COLUMNS}, count(*) AS hours_compared, count(*) FILTER (saving > 0) AS hours_faster,
       count(*) FILTER (saving < 0) AS hours_slower,
       avg(saving) AS mean_saving, max(saving) AS max_saving
FROM (SELECT port_number, lane_type, own.lane_subtype, plain.delay - own.delay AS saving
      FROM {HOURLY_DELAYS} own JOIN {HOURLY_DELAYS} plain USING (port_number, lane_type, hour_start)
      WHERE own.lane_subtype <> 'standard' AND plain.lane_subtype = 'standard')
GROUP BY ALL
"""

NOTICE_EFFECT = f"""
WITH hourly AS (
    SELECT port_number, hour_start, max(delay) AS wait,
           bool_or({is_non_blank("construction_notice")}) AS noticed
    FROM {PASSENGER_STANDARD} GROUP BY ALL),
matched AS (
    SELECT port_number, hour(hour_start), avg(wait) FILTER (noticed) AS posted,
           avg(wait) FILTER (NOT noticed) AS plain
    FROM hourly GROUP BY ALL)
SELECT port_number, count(*) AS hours_of_day, avg(posted) AS delay_with_notice,
       avg(plain) AS delay_without_notice
FROM matched WHERE posted IS NOT NULL AND plain IS NOT NULL GROUP BY ALL
"""

UTILIZATION = f"""
WITH subtypes AS (
    SELECT {LANE_KEY_COLUMNS}, snapshot_ts, max({count("lanes_open")}) AS booths,
           max({count("max_lanes")}) AS most, max(delay) AS longest
    FROM {HISTORY_WITH_PORT_NUMBER} GROUP BY ALL),
moments AS (
    SELECT port_number, lane_type, snapshot_ts,
           sum(booths) AS opened, max(most) AS capacity, max(longest) AS wait
    FROM subtypes GROUP BY ALL)
SELECT port_number, lane_type, snapshot_ts::DATE AS snapshot_date, count(*) AS moments,
       sum(opened) / sum(capacity) AS utilization,
       count(*) FILTER (opened > capacity) AS over_capacity,
       count(*) FILTER (wait >= 60 AND opened < capacity / 2) AS understaffed
FROM moments WHERE opened IS NOT NULL AND capacity > 0 GROUP BY ALL
"""

DELAY_AGAINST_OPEN_LANES = f"""
SELECT {LANE_KEY_COLUMNS}, count(*) AS points, avg(booths) AS mean_lanes_open, avg(delay) AS mean_delay,
       if(min(booths) < max(booths), regr_slope(delay, booths), NULL) AS slope,
       if(min(booths) < max(booths) AND min(delay) < max(delay), corr(delay, booths), NULL)
           AS correlation
FROM (SELECT DISTINCT {LANE_KEY_COLUMNS}, hour_start, {count("lanes_open")} AS booths, delay FROM {HISTORY_WITH_PORT_NUMBER})
WHERE booths IS NOT NULL AND delay IS NOT NULL GROUP BY ALL
"""

FORWARD_FILLED_DELAYS = f"""
WITH hourly AS {HOURLY_DELAYS},
grid AS (
    SELECT {LANE_KEY_COLUMNS}, unnest(generate_series(earliest, latest, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT {LANE_KEY_COLUMNS}, min(hour_start) AS earliest, max(hour_start) AS latest
          FROM hourly GROUP BY ALL))
SELECT {LANE_KEY_COLUMNS}, hour_start, if(age <= 3, delay, NULL) AS delay_minutes, age AS hours_since_reading
FROM (SELECT grid.*, delay, date_diff('hour', hourly.hour_start, grid.hour_start)::INTEGER AS age
      FROM grid ASOF JOIN hourly USING ({LANE_KEY_COLUMNS}, hour_start))
"""

LONG_WAIT_EPISODES = f"""
WITH marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY {LANE_KEY_COLUMNS} ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS begins
    FROM {HOURLY_DELAYS} WHERE delay >= 60),
numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY {LANE_KEY_COLUMNS} ORDER BY hour_start) AS episode
    FROM marked)
SELECT {LANE_KEY_COLUMNS}, min(hour_start) AS start_ts, max(hour_start) + INTERVAL 1 HOUR AS end_ts,
       count(*) AS duration_hours, max(delay) AS peak_delay,
       first(hour_start ORDER BY delay DESC, hour_start) AS peak_ts, avg(delay) AS mean_delay
FROM numbered GROUP BY {LANE_KEY_COLUMNS}, episode
"""

ANOMALIES = f"""
WITH hourly AS {HOURLY_DELAYS},
shifted AS (
    SELECT {LANE_KEY_COLUMNS}, hour_start + to_days(unnest(range(1, 8))) AS hour_start, delay AS earlier
    FROM hourly)
SELECT {LANE_KEY_COLUMNS}, hour_start, delay AS delay_minutes, count(*) AS baseline_days,
       median(earlier::DOUBLE) AS baseline_delay
FROM hourly JOIN shifted USING ({LANE_KEY_COLUMNS}, hour_start) GROUP BY ALL
HAVING baseline_days >= 3 AND delay >= 2 * baseline_delay AND delay >= baseline_delay + 30
"""

CHANGE_LOG = f"""
SELECT {LANE_KEY_COLUMNS}, field, pull_id, snapshot_ts, port_pos,
       lag(new_value) OVER (PARTITION BY {LANE_KEY_COLUMNS}, field
                            ORDER BY snapshot_ts, pull_id, port_pos) AS old_value, new_value
FROM (SELECT *, {strip_whitespace("sent")} AS new_value FROM ({ALL_SLOTS})
      UNPIVOT (sent FOR field IN (delay_minutes, lanes_open, operational_status)))
WHERE {is_non_blank("port_number")} AND new_value <> ''
QUALIFY old_value IS DISTINCT FROM new_value
"""


def _build_intervals_sql(key: str, source_query: str) -> str:
    """Build a gaps-and-islands query that groups consecutive equal ``shown`` values into intervals.

    ``source_query`` must return one row per ``key`` and ``snapshot_ts``.
    """
    return f"""(
    SELECT *, lead(began) OVER (PARTITION BY {key} ORDER BY began) AS ended
    FROM (SELECT {key}, shown, min(snapshot_ts) AS began, count(*) AS snapshots
          FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY snapshot_ts)
                        - row_number() OVER (PARTITION BY {key}, shown ORDER BY snapshot_ts) AS run
                FROM ({source_query}))
          GROUP BY {key}, shown, run))"""


_STATUSES = f"""
SELECT {LANE_KEY_COLUMNS}, snapshot_ts, max({strip_whitespace("operational_status")}) AS shown
FROM {HISTORY_WITH_PORT_NUMBER} WHERE {is_non_blank("operational_status")} GROUP BY ALL"""

STATUS_INTERVALS = f"""
SELECT {LANE_KEY_COLUMNS}, began AS valid_from, ended AS valid_to, shown AS operational_status, snapshots
FROM {_build_intervals_sql(LANE_KEY_COLUMNS, _STATUSES)}
"""

_NOTICES = f"""
SELECT port_number, snapshot_ts, max(nullif({normalize_text("construction_notice")}, '')) AS shown
FROM {HISTORY_WITH_PORT_NUMBER} GROUP BY ALL"""

NOTICE_INTERVALS = f"""
SELECT port_number, began AS posted_ts, ended AS withdrawn_ts, shown AS notice, snapshots
FROM {_build_intervals_sql("port_number", _NOTICES)} WHERE shown IS NOT NULL
"""


def _latest_non_blank(column: str) -> str:
    return f"last(h.{column} ORDER BY snapshot_ts, h.{column}) FILTER ({is_non_blank('h.' + column)})"


END_OF_DAY_STATE = f"""
WITH days AS (
    SELECT {LANE_KEY_COLUMNS}, unnest(generate_series(earliest, latest, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT {LANE_KEY_COLUMNS}, min(snapshot_date) AS earliest, max(snapshot_date) AS latest
          FROM {HISTORY_WITH_PORT_NUMBER} GROUP BY ALL))
SELECT {LANE_KEY_COLUMNS}, day AS snapshot_date, {parse_integer(_latest_non_blank("delay_minutes"))} AS delay_minutes,
       {parse_integer(_latest_non_blank("lanes_open"))} AS lanes_open,
       {_latest_non_blank("operational_status")} AS operational_status,
       {_latest_non_blank("update_time")} AS update_time, max(snapshot_ts) AS last_seen
FROM days JOIN {HISTORY_WITH_PORT_NUMBER} h USING ({LANE_KEY_COLUMNS})
WHERE h.snapshot_date <= day GROUP BY {LANE_KEY_COLUMNS}, day
"""

LOST_TIME = f"""
WITH counts AS (
    SELECT {LANE_KEY_COLUMNS}, date_trunc('hour', {to_utc("hour_start")}) AS hour_start, max(arrivals) AS n
    FROM traffic_counts WHERE port_number IS NOT NULL AND arrivals >= 0 GROUP BY ALL
), waits AS (
    SELECT *, hour_start::DATE AS count_date, CASE WHEN delay IS NOT NULL THEN n ELSE 0 END AS timed
    FROM counts LEFT JOIN {HOURLY_DELAYS} USING ({LANE_KEY_COLUMNS}, hour_start)
), ranked AS (
    SELECT *, sum(timed) OVER (one_day ORDER BY delay) AS reached, sum(timed) OVER one_day AS total
    FROM waits WINDOW one_day AS (PARTITION BY port_number, lane_type, count_date)
)
SELECT port_number, lane_type, count_date, sum(n)::BIGINT AS arrivals,
       sum(timed)::BIGINT AS timed_arrivals,
       sum(timed * delay) FILTER (total > 0) / 60 AS hours_lost,
       sum(timed * delay) / nullif(sum(timed), 0) AS mean_wait,
       min(delay) FILTER (total > 0 AND 10 * reached >= 9 * total) AS p90_wait
FROM ranked GROUP BY ALL"""
