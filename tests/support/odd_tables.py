"""Generate small input tables dominated by edge cases. All data is synthetic,
including the corrupted documents and files.

"""

import csv
import io
import random
from datetime import timedelta
from xml.sax.saxutils import escape

from lanewatch import schemas
from tests.support.rows import write_parquet_rows, parse_utc

GROUPS = schemas.text_schema(
    [
        "id",
        "port_id",
        "crossing_name",
        "hours",
        "construction_notice",
        "operational_status",
    ],
    integers=["id", "port_id"],
)
LANES = schemas.text_schema(
    [
        *schemas.LEGACY_LANES.names[:-1],
        "hours",
        "crossing_group_id",
        "construction_notice",
    ],
    integers=["id", "port_id", "crossing_group_id", *schemas.COUNT_COLUMNS],
)

PORTS = [
    (3, "Valdorra", "South"),
    (1, "\tValdorra\xa0", "South "),
    (2, "Río Seco", "South"),
    (4, "Río Seco", "North"),
    (5, None, "North"),
    (6, "VALDORRA", "North"),
    (7, " ", None),
    (8, "Io", "South"),
]

BLANKS = [None, "", " ", "\xa0\n"]
COUNTS = [
    "1",
    "2",
    "5",
    "5.0",
    "012",
    " 7 ",
    "+3",
    "-1",
    "-0",
    "5.5",
    "N/A",
    "1234567890",
    *BLANKS,
]
TIMES = [
    "00:00:00",
    "05:00:00",
    "07:29:59",
    "12:00:00",
    "23:59:00",
    "24:00:00",
    "7:00:00",
    None,
]
VALUES = {
    "port_number": ["047100"] * 4
    + ["47100", "010400", "535504", "535505", "x1", " ", "", None],
    "border": ["South"] * 9 + [" South", "North", "North", "", None],
    "port_name": ["Valdorra"] * 8
    + ["Río Seco\n", "Río Seco", "Rio Sec", "valdorra", "O", *BLANKS],
    "crossing_name": ["Grey Heron Bridge"] * 6
    + [
        " GREY HERON BRIDGE",
        "Écluse",
        "éCLUSE\t",
        "a|b",
        'Old "Span"',
        "none",
        *BLANKS,
    ],
    "hours": ["24 hrs/day", "5 am-11 pm ", "7:30 am-Midnight", "9 pm-5 am", "Noon-Noon"]
    + ["5 AM-9 PM", "13 pm-2 am", "Seasonal, ask", *BLANKS],
    "date": [
        "3/9/2025",
        "03/09/2025",
        "11/2/2025",
        "11/2/2025",
        "7/1/2025",
        "2/30/2025",
    ]
    + ["2025-11-02", " 3/9/2025", "3/9/25", "", None],
    "port_status": ["Open"] * 4 + ["Closed", *BLANKS],
    "construction_notice": [
        "Works",
        " WORKS ",
        "works\n",
        "Ice",
        'a,"b"\t\\ <c> & 🚧\r\nend',
        "\\N",
    ]
    + BLANKS * 2,
    "automation_type": ["Manual", "Automated", *BLANKS],
    "max_lanes": COUNTS + ["12", "0"],
    "lanes_open": COUNTS,
    "delay_minutes": COUNTS + ["30", "59", "60", "60", "75", "120"],
    "operational_status": ["delay"] * 3
    + ["no delay", " delay", "Lanes Closed", "Update Pending", "N/A", *BLANKS],
    "update_time": ["At Noon PDT", "At Midnight EST", "At Midnight AKDT"]
    + ["At Midnight 12", "At 2:00 am"]
    + [
        "At 1:30 am EST",
        "At 2:30 am CST",
        "At 1:30 am MDT",
        "At 2:30 am MST",
        "At 11:30 pm PST",
    ]
    + [
        "At 0:02 am EDT",
        "At 00:02 am EDT",
        "At 13:00 pm MDT",
        "At 2:60 pm MDT",
        "At 2:00 PM MDT",
    ]
    + [" At 09:00 am AKDT (est.)", *BLANKS],
    "time": TIMES + [None] * 3,
    "time_mdt": TIMES,
    "time_zone": ["MDT", None],
    "port_id": [1, 1, 1, 2, 3, 5, 99, None],
    "crossing_group_id": [*range(1, 16), None],
}


class RowGenerator:
    """Generate random rows by sampling from :data:`VALUES`."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def chance(self, probability):
        return self.random.random() < probability

    def values(self, columns):
        return {
            name: self.random.choice(VALUES[name]) for name in columns if name in VALUES
        }

    def pull_times(self, count):
        """Yield sparse pull IDs with mostly increasing timestamps, including late arrivals and ties."""
        start = parse_utc("2025-11-01 17:00:00")
        for index in range(count):
            minutes = 41 * (index - self.random.choice([0, 0, 0, 1, 9]))
            yield 10 + index**5 * 977, start + timedelta(minutes=minutes)

    def ports_of_pull(self):
        included_slots = [slot for slot in schemas.LANE_SLOTS if self.chance(0.75)]
        ports = []
        for _ in range(self.random.choice([1, 2, 3, 7])):
            port = self.values(schemas.CONTEXT_COLUMNS)
            for slot in included_slots:
                if self.chance(0.85):
                    section = port.setdefault(slot.section, {})
                    section["maximum_lanes"] = self.random.choice(VALUES["max_lanes"])
                    section[slot.block] = self.values(schemas.BLOCK_FIELDS)
                    tag = schemas.AUTOMATION_TAGS[slot.lane_type]
                    port[tag] = self.random.choice(VALUES["automation_type"])
            ports.append(port)
        return ports

    def element(self, tag, value):
        if value is None:
            return ""
        if isinstance(value, dict):
            children = [self.element(*child) for child in value.items()]
            if self.chance(0.2):
                children.append("<camera><state>on</state><Hours/></camera>stray text")
            self.random.shuffle(children)
            if value and self.chance(0.3):
                duplicate_tag, original_value = self.random.choice(list(value.items()))
                conflicting_value = (
                    {"lanes_open": "9"} if isinstance(original_value, dict) else "again"
                )
                children.insert(
                    self.random.choice([0, 99]),
                    self.element(duplicate_tag, conflicting_value),
                )
            inner_xml = self.random.choice(["", "\r\n  "]).join(children)
        elif self.chance(0.1):
            inner_xml = f"<![CDATA[{value}]]>"
        else:
            inner_xml = (
                escape(value[:1])
                + "<!-- <port> -->" * self.chance(0.02)
                + escape(value[1:])
            )
        start_tag = tag + ' kind="a>b"' * self.chance(0.1)
        return f"<{start_tag}>{inner_xml}</{tag}>" if inner_xml else f"<{start_tag}/>"

    def payload(self):
        ports = [self.element("port", port) for port in self.ports_of_pull()]
        if self.chance(0.2):
            ports[0] = f"<region><ports>{ports[0]}<port/></ports></region>"
        valid_xml = f'<?xml version="1.0" encoding="ISO-8859-1"?><feed>{"".join(ports)}</feed>\n'
        corrupt_payloads = [
            None,
            " \xa0",
            "<html><p>Try again.</p></html>",
            "<port><port_number>root</port_number></port>",
            "<port><port><hours><a>1</a></hours><port><date>&#233;</date></port></port></port>",
            valid_xml[: len(valid_xml) * 2 // 3],
            valid_xml + "trailing text",
            valid_xml.replace("</port>", " & </port>", 1),
            valid_xml.replace("</port>", "</prot>", 1),
        ]
        return self.random.choice(corrupt_payloads) if self.chance(0.3) else valid_xml

    def pulls(self, count):
        pulls = [
            {"pull_id": pull_id, "snapshot_ts": snapshot_ts, "payload": self.payload()}
            for pull_id, snapshot_ts in self.pull_times(count)
        ]
        return pulls + [pull | {"pull_id": pull["pull_id"] + 1} for pull in pulls[3::7]]

    def records(self, count):
        records = [
            port
            | {"pull_id": pull_id, "snapshot_ts": snapshot_ts, "port_pos": position}
            for pull_id, snapshot_ts in self.pull_times(count)
            for position, port in enumerate(self.ports_of_pull())
        ]
        return records + records[::9]

    def history(self, count):
        rows = []
        for _ in range(count):
            slot = self.random.choice(
                [*schemas.LANE_SLOTS, *[schemas.LANE_SLOTS[1]] * 6]
            )
            snapshot_ts = parse_utc("2024-10-27 00:00:00") + timedelta(
                minutes=30 * self.random.randrange(500)
            )
            row = self.values(schemas.OBSERVATION_COLUMNS)
            row |= {"lane_type": slot.lane_type, "lane_subtype": slot.lane_subtype}
            if snapshot_ts.day != 30:
                rows.append(
                    row
                    | {"snapshot_ts": snapshot_ts, "port_pos": self.random.randrange(3)}
                )
        return rows + rows[::20]

    def traffic(self, history):
        def make_traffic_row(row):
            hour_start = row["snapshot_ts"] + timedelta(
                days=self.random.choice([0, 0, 0, 20])
            )
            arrivals = self.random.choice([None, -1, 0, 1, 9, 10, 90])
            return row | {"hour_start": hour_start, "arrivals": arrivals}

        return [
            make_traffic_row(row)
            for row in history
            for _ in range(self.random.randrange(3))
        ]

    def groups(self, count):
        return [
            self.values(GROUPS.names) | {"id": group_id}
            for group_id in range(1, count + 1)
        ]

    def lanes(self, count):
        lanes = []
        for index in range(count):
            slot = self.random.choice(schemas.LANE_SLOTS)
            format_label = self.random.choice([str, str, str.upper, " {} ".format])
            lane = self.values(LANES.names) | {"id": 5 * index}
            lane |= {
                name: self.random.choice([4, -1, None])
                for name in schemas.COUNT_COLUMNS
            }
            lane |= {
                name: format_label(getattr(slot, name))
                for name in ("lane_type", "lane_subtype")
            }
            lanes.append(lane)
        return lanes

    def csv_file(self, file_id, header, rows, encoding):
        buffer = io.StringIO()
        line_terminator = self.random.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, lineterminator=line_terminator)
        writer.writerow(header)
        for row in rows:
            fields = [row.get(name) for name in header]
            writer.writerow(
                self.random.choice([fields] * 12 + [fields[:3], [*fields, ""], []])
            )
        csv_text = buffer.getvalue().removesuffix(line_terminator * self.chance(0.5))
        content = csv_text.encode(encoding, "replace")
        return {"file_id": file_id, "file_name": f"{file_id}.csv", "content": content}

    def state_files(self):
        columns = schemas.LEGACY_LANES.names
        reordered_columns = ["extra", *columns[::-1]]
        layouts = [
            (columns, "utf-8-sig"),
            (columns[:-2], "latin-1"),
            (reordered_columns, "utf-8"),
        ]
        files = [{"file_id": 9, "file_name": "empty.csv", "content": b""}]
        for file_id, (header, encoding) in enumerate(layouts):
            lanes = [
                lane | self.values(schemas.COUNT_COLUMNS) for lane in self.lanes(50)
            ]
            lanes[0]["id"], lanes[1]["id"] = "x", 10**12
            files.append(self.csv_file(file_id, header, lanes, encoding))
        return files

    def rss_item(self):
        status_texts = [
            "At 4:00 pm CDT 15 min delay 2 lane(s) open ",
            " Lanes Closed ",
            " ",
        ]
        status_texts += [
            "At Noon 007 min delay 1 lane(s) open",
            "At 4:00 pm -1 min delay 2 lane(s) open",
        ]
        lines = ["Open\tDay\tTraffic"]
        for _ in range(self.random.choice([3] * 8 + [2, 4])):
            line = f"{self.random.choice(['24 hrs/day', ' ', ''])}\t\t9/15/2024\t\t"
            if self.chance(0.7):
                labels = self.random.sample(
                    ["General", "Fast", "Sentri", "Ready"] * 5 + ["Bus"], 2
                )
                cells = (
                    f"{label} Lanes: {self.random.choice(status_texts)}\t"
                    for label in labels
                )
                line += f" Vehicles\t{self.random.choice(['6', ''])}\t{''.join(cells)}"
            lines.append(line)
        description = "\r".join(lines) + self.random.choice(
            ["", " Works\r\nahead 🚧\n\n"]
        )
        titles = ["Río Seco - Cargo - East ", "Valdorra - ", " - Gate"] * 3 + ["Io"]
        return (
            f"<item><title>{self.random.choice(titles)}</title>"
            f"<description><![CDATA[{description}]]></description></item>"
        )

    def rss_files(self):
        file_names = [
            "a/rss-2024-09-15_23-07-53.xml",
            "rss-latest.xml",
            "rss-2024-02-30_00-00-00.xml",
        ]
        for file_id in range(20):
            items = "".join(self.rss_item() for _ in range(file_id % 5))
            payload = f"<rss><channel><title>Board</title>{items}</channel></rss>"
            payload = payload[:-9] if file_id % 7 == 6 else payload
            yield {
                "file_id": file_id,
                "file_name": file_names[file_id % 3],
                "payload": payload,
            }


def port_rows():
    return [dict(zip(schemas.PORTS.names, port)) for port in PORTS]


def write_edge_case_tables(data_dir, seed=1) -> str:
    generator = RowGenerator(seed)
    port_csv_rows = [
        *port_rows(),
        {"id": "n/a", "port_name": "Valdorra", "border": "South"},
    ]
    port_files = [
        generator.csv_file(
            file_id,
            [*schemas.PORTS.names, "remark"],
            port_csv_rows[file_id::2] * 2,
            encoding,
        )
        for file_id, encoding in enumerate(["latin-1", "utf-8"])
    ]
    report_files = [
        generator.csv_file(
            file_id,
            schemas.OBSERVATION_COLUMNS,
            generator.history(400 * file_id),
            encoding,
        )
        for file_id, encoding in enumerate(["utf-8", "utf-8-sig", "utf-8"])
    ]
    write_parquet_rows(data_dir, "feed_pulls", generator.pulls(60), schemas.PULLS)
    write_parquet_rows(
        data_dir, "port_records", generator.records(60), schemas.PORT_RECORDS
    )
    history = generator.history(6000)
    write_parquet_rows(data_dir, "lane_history", history, schemas.HISTORY)
    write_parquet_rows(data_dir, "ports", port_rows(), schemas.PORTS)
    write_parquet_rows(data_dir, "crossing_groups", generator.groups(12), GROUPS)
    write_parquet_rows(data_dir, "lanes", generator.lanes(200), LANES)
    write_parquet_rows(
        data_dir, "legacy_lanes", generator.lanes(200), schemas.LEGACY_LANES
    )
    write_parquet_rows(data_dir, "port_files", port_files, schemas.BINARY_FILES)
    write_parquet_rows(
        data_dir, "state_files", generator.state_files(), schemas.BINARY_FILES
    )
    write_parquet_rows(data_dir, "report_files", report_files, schemas.BINARY_FILES)
    write_parquet_rows(
        data_dir, "rss_archive", list(generator.rss_files()), schemas.TEXT_FILES
    )
    write_parquet_rows(
        data_dir, "traffic_counts", generator.traffic(history), schemas.TRAFFIC_COUNTS
    )
    return str(data_dir)
