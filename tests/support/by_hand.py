"""Pure-Python reference implementations of the jobs, computed row by row without Spark."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

from lanewatch.schemas import (
    AUTOMATION_TAGS,
    BLOCK_FIELDS,
    CONTEXT_COLUMNS,
    COUNT_COLUMNS,
    LEGACY_LANES,
    OBSERVATION_COLUMNS,
    LANE_SLOTS,
)

TIME_ZONE_CITIES = {"E": "New_York", "C": "Chicago", "M": "Denver", "P": "Los_Angeles"}
READING_COLUMNS = [
    "lanes_open",
    "delay_minutes",
    "time",
    "time_zone",
    "max_lanes",
    "update_time",
]
NOTICE = "construction_notice"


def strip(text):
    return text and text.strip()


def normalize_text(text):
    return text and text.strip().lower()


def parse_integer(text, digits=9):
    match = re.fullmatch(rf"([+-]?[0-9]{{1,{digits}}})(\.0+)?", strip(text) or "")
    return int(match[1]) if match else None


def parse_datetime(text, pattern, datetime_format):
    try:
        return (
            datetime.strptime(text, datetime_format)
            if re.fullmatch(pattern, text or "")
            else None
        )
    except ValueError:
        return None


def parse_date(text):
    return parse_datetime(text, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")


def parse_time(text):
    return parse_datetime(text, r"\d\d:\d\d:[0-5]\d", "%H:%M:%S")


def parse_xml_root(text):
    try:
        return minidom.parseString(text or "").documentElement
    except ExpatError:
        return None


def child_elements(element):
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def element_text(element):
    text_node_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
    return "".join(
        node.data for node in element.childNodes if node.nodeType in text_node_types
    )


def leaves(element):
    text_by_path = {}
    for descendant in element.getElementsByTagName("*"):
        if not child_elements(descendant):
            tags, node = [], descendant
            while node is not element:
                tags = [node.tagName, *tags]
                node = node.parentNode
            text_by_path[".".join(tags)] = element_text(descendant)
    return text_by_path


def port_elements(pull):
    root = parse_xml_root(pull["payload"])
    return list(root.getElementsByTagName("port")) if root else []


def status(pull):
    if not strip(pull["payload"]):
        return "empty"
    if not parse_xml_root(pull["payload"]):
        return "malformed"
    return "accepted" if port_elements(pull) else "no_ports"


def quarantine(pulls):
    return [
        pull | {"reason": status(pull)} for pull in pulls if status(pull) != "accepted"
    ]


def compute_time_columns(row):
    time_columns = {"time": None, "time_zone": None, "time_mdt": None}
    match = re.search(
        r"At (\d\d?):(\d\d) ([ap]m) (\w{3})", row["update_time"] or "", re.ASCII
    )
    if not match:
        return time_columns
    hour, minute, am_pm, time_columns["time_zone"] = match.groups()
    parsed_time = parse_datetime(
        f"{12 if hour == '0' else hour}:{minute} {am_pm}", ".*", "%I:%M %p"
    )
    if not parsed_time:
        return time_columns
    time_columns["time"] = f"{parsed_time:%H:%M:%S}"
    if re.fullmatch("[ECMP][SD]T", time_columns["time_zone"]):
        local_tz = ZoneInfo(f"America/{TIME_ZONE_CITIES[time_columns['time_zone'][0]]}")
        day = parse_date(row["date"]) or row["snapshot_ts"]
        local_ts = datetime.combine(day.date(), parsed_time.time(), local_tz)
        utc_offset = min(local_ts.replace(fold=fold).utcoffset() for fold in (0, 1))
        mountain_ts = local_ts.replace(tzinfo=timezone(utc_offset)).astimezone(
            ZoneInfo("America/Denver")
        )
        time_columns["time_mdt"] = f"{mountain_ts:%H:%M:%S}"
    return time_columns


def observations(pull):
    """Return the normalized rows for one pull, ordered by lane slot and then port position."""
    records = [leaves(element) for element in port_elements(pull)]
    rows = []
    for slot in LANE_SLOTS:
        paths = {name: f"{slot.section}.{slot.block}.{name}" for name in BLOCK_FIELDS}
        if slot.is_standard:
            paths["max_lanes"] = f"{slot.section}.maximum_lanes"
            paths["automation_type"] = AUTOMATION_TAGS[slot.lane_type]
        elif not any(path in record for record in records for path in paths.values()):
            continue
        paths |= {name: name for name in CONTEXT_COLUMNS}
        for position, record in enumerate(records):
            row = {
                name: record.get(paths.get(name)) or None
                for name in OBSERVATION_COLUMNS
            }
            row |= {"pull_id": pull["pull_id"], "snapshot_ts": pull["snapshot_ts"]}
            row |= {"port_pos": position, "lane_type": slot.lane_type}
            row["lane_subtype"] = slot.lane_subtype
            if row["update_time"]:
                row["update_time"] = row["update_time"].replace(
                    "At Noon", "At 12:00 pm"
                )
            rows.append(row | compute_time_columns(row))
    return rows


def history(pulls):
    return [row for pull in pulls for row in observations(pull)]


def make_port_lookup(ports):
    port_ids = {}
    for port in sorted(ports, key=lambda port: port["id"]):
        port_ids.setdefault(
            (strip(port["port_name"]), strip(port["border"])), port["id"]
        )
    return lambda row: port_ids.get(
        (strip(row["port_name"] or None), strip(row["border"] or None))
    )


def iter_rows_by_pull(rows, ports):
    """Group rows by pull chronologically, keeping known ports in position order and adding ``port_id``."""
    lookup_port_id = make_port_lookup(ports)
    rows_by_pull = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["snapshot_ts"], row["pull_id"], row["port_pos"])
    ):
        matched_rows = rows_by_pull[row["snapshot_ts"], row["pull_id"]]
        if lookup_port_id(row) is not None:
            matched_rows.append(row | {"port_id": lookup_port_id(row)})
    return list(rows_by_pull.values())


def group_key(row):
    return row["port_id"], normalize_text(row["crossing_name"]) or ""


def lane_key(row):
    return row["port_id"], *(
        normalize_text(row[n]) for n in ("crossing_name", "lane_type", "lane_subtype")
    )


def index_by(rows, key):
    index = defaultdict(list)
    for row in rows:
        index[key(row)].append(row)
    return index


def upsert_groups(groups, pull_rows, max_reserved_id=0):
    """Upsert the crossing groups from one pull into ``groups`` in place."""
    source_columns = {name: name for name in ("crossing_name", "hours", NOTICE)}
    source_columns["operational_status"] = "port_status"
    groups_by_key = index_by(groups, group_key)
    for key, rows in sorted(index_by(pull_rows, group_key).items()):
        if not key[1]:
            continue
        if key not in groups_by_key:
            new_id = max([max_reserved_id, *(group["id"] for group in groups)]) + 1
            groups.append(
                {"id": new_id, "port_id": key[0], **dict.fromkeys(source_columns)}
            )
            groups_by_key[key].append(groups[-1])
        for group in groups_by_key[key]:
            for target, source in source_columns.items():
                group[target] = next(
                    (row[source] for row in rows if strip(row[source])), group[target]
                )


def update_lanes(lanes_by_key, row, columns):
    for lane in lanes_by_key[lane_key(row)]:
        for name in columns:
            if row[name] is not None and str(row[name]).strip():
                lane[name] = (
                    parse_integer(row[name]) if name in COUNT_COLUMNS else row[name]
                )


def merge_lanes(lanes, rows, ports, columns):
    lanes = [dict(lane) for lane in lanes]
    lanes_by_key = index_by(lanes, lane_key)
    for pull_rows in iter_rows_by_pull(rows, ports):
        for row in pull_rows:
            update_lanes(lanes_by_key, row, columns)
    return lanes


def replay_refresh(pulls, ports, groups, lanes):
    """Return the groups and lanes expected after running the production job once per pull."""
    groups, lanes = [dict(group) for group in groups], [dict(lane) for lane in lanes]
    lanes_by_key = index_by(lanes, lane_key)
    max_reserved_id = max((lane["crossing_group_id"] or 0 for lane in lanes), default=0)
    columns = [*READING_COLUMNS, "operational_status", "hours", "crossing_group_id"]
    for pull_rows in iter_rows_by_pull(history(pulls), ports):
        upsert_groups(groups, pull_rows, max_reserved_id)
        groups_by_key = index_by(groups, group_key)
        for row in pull_rows:
            group_id = min(
                (group["id"] for group in groups_by_key[group_key(row)]), default=None
            )
            update_lanes(lanes_by_key, row | {"crossing_group_id": group_id}, columns)
        group_notices = {
            g["id"]: g[NOTICE].lower().strip(" ")
            for g in groups
            if g[NOTICE] is not None
        }
        for lane in lanes:
            notice = lane[NOTICE]
            if notice is not None and notice.lower().strip(" ") == group_notices.get(
                lane["crossing_group_id"]
            ):
                lane[NOTICE] = None
    return groups, lanes


def with_group_names(groups, lanes):
    names_by_id = {group["id"]: group["crossing_name"] for group in groups}
    return [
        lane | {"group_name": names_by_id.get(lane["crossing_group_id"])}
        for lane in lanes
    ]


def drop_stale_pulls(pulls):
    accepted_pulls = []
    for pull in sorted(pulls, key=lambda pull: pull["pull_id"]):
        is_late = (
            accepted_pulls and pull["snapshot_ts"] < accepted_pulls[-1]["snapshot_ts"]
        )
        if status(pull) == "accepted" and not is_late:
            accepted_pulls.append(pull)
    return accepted_pulls


def csv_rows(files, columns):
    for file in files:
        try:
            encoding, text = "utf-8", file["content"].decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "latin-1", file["content"].decode("latin-1")
        for record in csv.DictReader(io.StringIO(text, newline=""), restkey="overlong"):
            if "overlong" not in record:
                values = {name: record.get(name) or None for name in columns}
                yield {"file_id": file["file_id"], "encoding": encoding} | values


def overlong_records(files):
    """Return ``(file_id, record_pos)`` for each record with more fields than its file's header."""
    keys = []
    for file in files:
        buffer = io.StringIO(file["content"].decode("latin-1"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        keys += [
            (file["file_id"], pos)
            for pos, record in enumerate(records)
            if len(record) > len(header)
        ]
    return sorted(keys)


def state_rows(files):
    return [
        row
        | {name: parse_integer(row[name]) for name in COUNT_COLUMNS}
        | {name: parse_integer(row[name], digits=18) for name in ("id", "port_id")}
        for row in csv_rows(files, LEGACY_LANES.names)
    ]


def dashboard_types(row):
    numbers = {
        name: parse_integer(row[name])
        for name in ("port_number", "lanes_open", "delay_minutes")
    }
    times = {name: parse_time(row[name]) and row[name] for name in ("time", "time_mdt")}
    return row | numbers | times


def extract_rows(files):
    rows = csv_rows(files, OBSERVATION_COLUMNS)
    return [drop_keys(dashboard_types(row), "encoding") for row in rows]


def drop_keys(row, *keys):
    return {key: value for key, value in row.items() if key not in keys}


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def sum_measures(rows):
    measures = ("delay_minutes", "lanes_open")
    return {f"total_{name}": total(row[name] for row in rows) for name in measures}


def hour_of(row):
    return row["snapshot_ts"].replace(minute=0, second=0, microsecond=0)


def history_lane_key(row):
    return row["port_number"], row["lane_type"], row["lane_subtype"]


def compute_hourly_delays(rows):
    """Return the maximum delay for each ``(lane key, hour start)``."""
    max_delays = {}
    for row in rows:
        delay = parse_integer(row["delay_minutes"])
        if row["port_number"] is not None and delay is not None and delay >= 0:
            key = history_lane_key(row), hour_of(row)
            max_delays[key] = max(delay, max_delays.get(key, 0))
    return max_delays


def hours(count):
    return timedelta(hours=count)
