"""DuckDB SQL equivalents of the library's core expressions.

Each package's ``sql`` module uses these to build reference queries, written for clarity rather
than scale. The tests compare the output of the Spark jobs against those queries.
"""

_WHITESPACE_PATTERN = r"[\s\x{0b}\x{85}\pZ]"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"lower({strip_whitespace(text)})"


def is_non_blank(text: str) -> str:
    return f"coalesce({strip_whitespace(text)} <> '', false)"


def parse_integer(text: str) -> str:
    digits = (
        rf"regexp_extract({strip_whitespace(text)}, '^([+-]?[0-9]{{1,9}})(\.0+)?$', 1)"
    )
    return f"try_cast({digits} AS BIGINT)"


def count(text: str) -> str:
    return f"CASE WHEN {parse_integer(text)} >= 0 THEN {parse_integer(text)} END"


def minute_of_day(time: str) -> str:
    minutes = (
        f"try_cast({time}[1:2] AS INTEGER) * 60 + try_cast({time}[4:5] AS INTEGER)"
    )
    return f"CASE WHEN regexp_full_match({time}, '{_TIME_PATTERN}') THEN {minutes} END"


def parse_date(text: str) -> str:
    matches_format = f"regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%m/%d/%Y')::DATE END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def to_mountain_time(utc_time: str) -> str:
    return f"timezone('America/Denver', timezone('UTC', {utc_time}))"


def local_to_mountain_time(time: str, zone: str) -> str:
    """Convert a local ``time`` to Mountain Time on the row's date, or its pull date as fallback."""
    zone_id = f"""CASE WHEN {zone} IN ('EST', 'EDT') THEN 'America/New_York'
                      WHEN {zone} IN ('CST', 'CDT') THEN 'America/Chicago'
                      WHEN {zone} IN ('MST', 'MDT') THEN 'America/Denver'
                      WHEN {zone} IN ('PST', 'PDT') THEN 'America/Los_Angeles' END"""
    local_ts = f"coalesce({parse_date('date')}, {PULL_DAY}) + {time}::TIME"
    return f"strftime(timezone('America/Denver', timezone({zone_id}, {local_ts})), '%H:%M:%S')"


def lookup_port_id(alias: str) -> str:
    """Look up the smallest ``ports`` id for the already trimmed name and border of ``alias``."""
    return f"""(SELECT min(p.id) FROM ports p
                WHERE {strip_whitespace("p.port_name")} IS NOT DISTINCT FROM {alias}.port_name
                  AND {strip_whitespace("p.border")} IS NOT DISTINCT FROM {alias}.border)"""


LANE_KEY_COLUMNS = "port_number, lane_type, lane_subtype"
PULL_DAY = f"{to_utc('snapshot_ts')}::DATE"

# Input tables with pull timestamps in UTC, and history filtered to rows with a port number.
RECORDS = (
    f"(SELECT * REPLACE ({to_utc('snapshot_ts')} AS snapshot_ts) FROM port_records)"
)
HISTORY = f"""(
    SELECT * REPLACE ({to_utc("snapshot_ts")} AS snapshot_ts), {PULL_DAY} AS snapshot_date,
           date_trunc('hour', {to_utc("snapshot_ts")}) AS hour_start, {count("delay_minutes")} AS delay
    FROM lane_history)"""
HISTORY_WITH_PORT_NUMBER = f"(FROM {HISTORY} WHERE port_number IS NOT NULL)"
PASSENGER_STANDARD = f"(FROM {HISTORY_WITH_PORT_NUMBER} WHERE lane_type = 'passenger' AND lane_subtype = 'standard')"
HOURLY_DELAYS = f"""(
    SELECT {LANE_KEY_COLUMNS}, hour_start, max(delay) AS delay
    FROM {HISTORY_WITH_PORT_NUMBER} WHERE delay IS NOT NULL GROUP BY ALL)"""
