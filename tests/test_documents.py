"""Test the raw XML document jobs against a DOM-based reference implementation."""

import hashlib
import re
from collections import Counter

from lanewatch.operators.normalize import lane_observations
from lanewatch.plans import documents
from lanewatch.quality.pulls import feed_schema_drift
from lanewatch.schemas import PORT, PULLS, leaf_paths
from lanewatch.sinks.xml_files import write_xml_files
from lanewatch.sources.feed import (
    feed_port_records,
    flatten_port_leaves,
    parse_pulls,
    scan_xml_folder,
)
from lanewatch.sources.tables import read_pulls
from tests.support import by_hand
from tests.support.rows import (
    assert_same_rows,
    make_df,
    to_dicts,
    read_parquet_rows,
    parse_utc,
)


def iter_port_elements(data_dir):
    for pull in read_parquet_rows(data_dir, "feed_pulls"):
        for position, element in enumerate(by_hand.port_elements(pull)):
            yield pull, {"pull_id": pull["pull_id"], "port_pos": position}, element


def test_feed_validation_reports_status_and_quarantines_invalid_pulls(
    spark, tables, warehouse
):
    pulls = read_parquet_rows(tables, "feed_pulls")
    expected = []
    for pull in pulls:
        ports = by_hand.port_elements(pull)
        port_numbers = [
            n for port in ports if (n := by_hand.leaves(port).get("port_number"))
        ]
        validation_result = {"status": by_hand.status(pull), "port_count": len(ports)}
        validation_result["repeated_ports"] = len(port_numbers) - len(set(port_numbers))
        expected.append(by_hand.drop_keys(pull, "payload") | validation_result)
    assert_same_rows(documents.feed_validation(spark, tables, warehouse.root), expected)
    assert_same_rows(warehouse.read("validation_quarantine"), by_hand.quarantine(pulls))


def test_malicious_xml_does_not_affect_other_documents(spark):
    # These documents are synthetic test data.
    def declare_entity(level):
        return f'<!ENTITY e{level} "{f"&e{level - 1};" * 10}">'

    nested_entities = '<!ENTITY e0 "x">' + "".join(map(declare_entity, range(1, 11)))
    expected_statuses = {
        f"<!DOCTYPE a [{nested_entities}]><a><port>&e10;</port></a>": "malformed",
        '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///made-up">]><a><port>&e;</port></a>': "malformed",
        "<a><port>\x00</port></a>": "malformed",
        "<a><port/></a><a/>": "malformed",
        "<a><!-- <port/> --><![CDATA[<port/>]]></a>": "no_ports",
        '<?xml version="1.0" encoding="made-up"?><a><port/></a>': "accepted",
        '\N{BYTE ORDER MARK}<?xml version="1.0" encoding="UTF-16"?><a><port/></a>': "accepted",
        '<a xmlns="urn:made-up"><port/></a>': "accepted",
        '<a xmlns:x="urn:made-up"><x:port/></a>': "no_ports",
        "<a><x:note/><port/></a>": "accepted",
        "<a>" * 50_000 + "<port/>" + "</a>" * 50_000: "accepted",
    }
    parsed_df = parse_pulls(
        make_df(spark, [{"payload": payload} for payload in expected_statuses], PULLS)
    )
    assert [row.status for row in parsed_df.collect()] == list(
        expected_statuses.values()
    )


def test_passenger_summary_uses_first_occurrence_of_duplicate_tags(spark, tables):
    def find_first_text(element, path):
        for tag in path.split("."):
            element = next(
                (c for c in by_hand.child_elements(element) if c.tagName == tag), None
            )
            if element is None:
                return None
        return by_hand.element_text(element) or None

    expected = [
        key
        | {
            name: find_first_text(port, path)
            for name, path in documents.PASSENGER_SUMMARY.items()
        }
        for _, key, port in iter_port_elements(tables)
    ]
    assert_same_rows(documents.passenger_summary_extract(spark, tables), expected)


def test_flattening_keeps_unknown_leaves(spark, tables):
    expected = [
        key | {"path": path, "value": value}
        for _, key, port in iter_port_elements(tables)
        for path, value in by_hand.leaves(port).items()
    ]
    assert_same_rows(flatten_port_leaves(spark, tables), expected)


def test_schema_drift_counts_known_and_unknown_paths(spark, tables):
    known_paths, expected = leaf_paths(PORT), []
    assert len(known_paths) == 42
    ports_by_day = by_hand.index_by(
        iter_port_elements(tables), lambda port: port[0]["snapshot_ts"].date()
    )
    for day, ports in ports_by_day.items():
        leaves = [leaf for _, _, port in ports for leaf in by_hand.leaves(port).items()]
        present_counts = Counter(path for path, _ in leaves)
        non_blank_counts = Counter(path for path, value in leaves if value.strip())
        for path in {*known_paths, *present_counts}:
            row = {"snapshot_date": day, "path": path, "is_known": path in known_paths}
            counts = {
                "records": len(ports),
                "present": present_counts[path],
                "non_blank": non_blank_counts[path],
            }
            expected.append(row | counts)
    assert_same_rows(feed_schema_drift(spark, tables), expected)


def test_salvage_recovers_well_formed_fragments(spark, tables, warehouse):
    paths = {name: name for name in ("port_number", "port_name", "crossing_name")}
    paths["passenger_delay"] = "passenger_vehicle_lanes.standard_lanes.delay_minutes"
    expected = []
    for pull in read_parquet_rows(tables, "feed_pulls"):
        remaining = pull["payload"] if by_hand.status(pull) == "malformed" else ""
        position = 0
        while match := re.search(r"<port[>\s]", remaining):
            body, end_tag, remaining = remaining[match.start() :].partition("</port>")
            root = by_hand.parse_xml_root(body + end_tag)
            text_by_path = by_hand.leaves(root) if root else {}
            row = {
                "pull_id": pull["pull_id"],
                "piece_pos": position,
                "piece": body + end_tag,
            }
            row |= {
                name: text_by_path.get(path) or None for name, path in paths.items()
            }
            expected.append(row | {"recovered": root is not None})
            position += 1
    assert_same_rows(
        documents.salvage_port_records(spark, tables, warehouse.root), expected
    )
    assert set(PORT.names) <= set(warehouse.read("salvaged_records").columns)


def test_archive_preserves_bytes_and_is_idempotent(spark, tables, warehouse):
    expected = [
        by_hand.drop_keys(pull, "payload")
        | {
            "archive_name": f"rss-{pull['snapshot_ts']:%Y-%m-%d_%H-%M-%S}.xml",
            "size_bytes": len(pull["payload"].encode()),
            "sha256": hashlib.sha256(pull["payload"].encode()).hexdigest(),
        }
        for pull in read_parquet_rows(tables, "feed_pulls")
        if pull["payload"] is not None
    ]
    for _ in range(2):
        assert_same_rows(
            documents.archive_raw_pulls(spark, tables, warehouse.root), expected
        )


def test_xml_files_can_be_scanned_and_read_as_pulls(spark, tables, tmp_path):
    pulls = [
        pull for pull in read_parquet_rows(tables, "feed_pulls") if pull["payload"]
    ]
    assert write_xml_files(
        make_df(spark, pulls, PULLS), tmp_path / "feed_pulls"
    ) == len(pulls)

    scanned_df = scan_xml_folder(spark, tmp_path / "feed_pulls")
    assert "passenger_nexus_sentri_lanes_open" in scanned_df.columns
    values = (
        map(by_hand.leaves(port).get, leaf_paths(PORT))
        for _, _, port in iter_port_elements(tables)
    )
    assert_same_rows(scanned_df, [dict(zip(scanned_df.columns, row)) for row in values])

    pulls_df = read_pulls(spark, str(tmp_path))
    expected = [by_hand.drop_keys(pull, "pull_id") for pull in pulls]
    assert_same_rows(pulls_df.select("snapshot_ts", "payload"), expected)
    assert len({row["pull_id"] for row in to_dicts(pulls_df)}) == len(pulls)


def parse_archive_cells(item):
    """Parse one RSS item into rows, or return ``None`` if its layout is invalid."""
    subtypes = {
        "General": "standard",
        "Fast": "FAST lanes",
        "Sentri": "NEXUS SENTRI lane",
    }
    subtypes["Ready"] = "ready_lanes"
    table_text, _, notice = item["description"].rpartition("\t")
    port, separator, crossing = item["title"].partition(" - ")
    lines = (table_text + "\t").split("\n")[1:]
    rows = []
    if len(lines) != 3 or not separator:
        return None
    for lane_type, line in zip(("commercial", "passenger", "pedestrian"), lines):
        fields = line.split("\t")
        for cell in fields[6:-1]:
            label, body = cell.split(" Lanes:")
            if label not in subtypes:
                return None
            match = re.fullmatch(
                r"(At .*) (\d+) min delay (\d+) lane\(s\) open", body.strip()
            )
            raw_values = {
                "port_name": port,
                "crossing_name": crossing,
                "construction_notice": notice,
            }
            raw_values |= {
                "hours": fields[0],
                "date": fields[2],
                "max_lanes": fields[5],
            }
            raw_values |= {"lane_type": lane_type, "lane_subtype": subtypes[label]}
            raw_values["update_time"] = match[1] if match else None
            raw_values["status_text"] = None if match else body
            row = {
                name: by_hand.strip(value) or None for name, value in raw_values.items()
            }
            row["delay_minutes"] = match and int(match[2])
            rows.append(
                row | {"lanes_open": match and int(match[3]), "cell_pos": len(rows)}
            )
    return rows


def test_rss_archive_load(spark, tables, warehouse):
    expected, expected_rejects = [], []
    for file in read_parquet_rows(tables, "rss_archive"):
        root = by_hand.parse_xml_root(file["payload"])
        if root is None:
            expected_rejects.append(
                {"file_id": file["file_id"], "item_pos": None, "reason": "malformed"}
            )
            continue
        file_ts = by_hand.parse_datetime(
            file["file_name"][-27:], ".*", "rss-%Y-%m-%d_%H-%M-%S.xml"
        )
        for position, item in enumerate(root.getElementsByTagName("item")):
            key = {"file_id": file["file_id"], "item_pos": position}
            cells = parse_archive_cells(by_hand.leaves(item))
            if cells is None:
                expected_rejects.append(key | {"reason": "broken_layout"})
            expected += [
                key | c | {"snapshot_ts": file_ts and parse_utc(str(file_ts))}
                for c in cells or []
            ]
    assert_same_rows(
        documents.rss_archive_load(spark, tables, warehouse.root), expected
    )
    quarantine_df = warehouse.read("archive_lanes_quarantine")
    assert_same_rows(
        quarantine_df.select("file_id", "item_pos", "reason"), expected_rejects
    )


def test_parsed_records_and_raw_xml_yield_same_observations(spark, tables, tmp_path):
    feed_port_records(spark, tables).write.parquet(
        str(tmp_path / "port_records.parquet")
    )
    expected = by_hand.history(read_parquet_rows(tables, "feed_pulls"))
    assert_same_rows(lane_observations(spark, str(tmp_path)), expected)
