"""Generate a small test dataset with a high density of edge cases.

All data is synthetic, including the malformed log lines, exports and gzip files. Timestamps are
chosen to hit the jobs' boundary conditions, and the data is skewed: one sensor has a third of the rows.
"""

from __future__ import annotations

import gzip
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from faultline import schemas
from tests.comparison import make_arrow_table
from tests.helpers import utc

SCHEMAS = {
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "inbox_files": schemas.INBOX_FILES_SCHEMA,
    "upload_notices": schemas.NOTICES_SCHEMA,
    "equipment": schemas.EQUIPMENT_SCHEMA,
    "equipment_sensors": schemas.SENSOR_MAP_SCHEMA,
    "lookup_files": schemas.EXPORTS_SCHEMA,
    "equipment_log_history": schemas.EQUIPMENT_LOG_SCHEMA,
    "failure_labels": schemas.LABELS_SCHEMA,
}

MAX_INT64 = 2**63 - 1

EQUIPMENT = [
    *((equipment_id, f"{equipment_id:08X}", "NORTH") for equipment_id in (1, 2, 3, 4)),
    *((equipment_id, f"{equipment_id:08X}", "SOUTH") for equipment_id in (3, 4, 5, 6)),
    *[(7, "00000007", "north ")] * 2,
    (8, None, None),
    (9, "～", "WEST"),
    (9, "😀", "WEST"),
    (10, "0000000A", "IDLE"),
    (-1, "FFFFFFFF", "WEST"),
    (MAX_INT64, "", ""),
    (None, "DEADBEEF", "NORTH"),
    (None, None, None),
]
SENSOR_MAP = [
    *(
        (equipment_id, 10 * equipment_id + slot)
        for equipment_id in range(1, 10)
        for slot in range(3)
    ),
    *[
        (2, 30),
        (3, 40),
        (4, 50),
        (5, 60),
        (1, 10),
        (-1, 0),
        (-1, -5),
        (MAX_INT64, MAX_INT64),
        (77, 770),
        (77, 10),
        (1, 19),
    ],
    *[(None, 880), (None, 880), (None, 11), (6, None), (10, None), (None, None)],
]

_EDGE_CASE_LINES = [
    "",
    " \t ",
    "\x0b",
    "sensor[10]",
    "sensor[0010] temperature 12 vibration 1,5",
    "2024-02-30 00:00:00 2024-02-28 00:00:00 sensor[20] temperature 1e5 vibration 1.5e3",
    "24-1-2 3:4:5 sensor[20] temperature 123 vibration +1.5",
    "12024-1-2 3:4:567 sensor[21] max_temperature 9.0 temperature 1.0 vibration 1d5",
    "2024-01-02 24:00:00 sensor[21] temperature 1e999 vibration -1e999",
    "2024-01-02 23:59:60 sensor[22] temperature 12 34 vibration 1_5",
    "0000-01-01 00:00:00 sensor[22] temperature 1 5 temperature 2.5",
    "1969-12-31 23:59:59 sensor[30] temperature -0.0 vibration 0.0",
    "1969-12-31 23:59:59 sensor[30] temperature 0.0 vibration -0.0",
    "1500-03-01 00:00:00 sensor[31] temperature\x0b1.5 vibration  2.5",
    "2024-03-10 02:30:00.250+02:00 sensor[31] temperature 1e999 vibration 1😀5",
    "2024/01/02t03:04:05 éerror Sensor[40] Temperature +1,5 évibration 1E-2",
    f"2024-01-02 03:04:05 sensor[{MAX_INT64}] sensor[10] temperature 1.0",
    f"2024-01-02 03:04:05 sensor[{MAX_INT64 + 1}] sensor[10] temperature 1.0",
    "2024-01-02 03:04:05 sensor[４０] sensor[-5] WARNING_ info <number> a<word>b",
]
_FILE_NAMES = [
    "dump.log",
    "dump.log",
    "Dump.log",
    "a/b [1].log",
    "_retry",
    ".spool",
    "50%_ü+*.log",
    "～.log",
    "😀.log",
]

_EDGE_CASE_CSV = [
    "",
    "\r\n\n",
    "equipment_id;sensor_id",
    "\nsensor_id;slot;equipment_id\r\n\r\n+0990;x;002\r\n;;\r\n991;;\r\n990;y;2",
    "equipment_id;sensor_id\n77;880\n1;880\n",
    "equipment_id;sensor_id;sensor_id\n1;2;3",
    "Equipment_id;sensor_id\n1;2",
    "equipment_id,sensor_id\n1,2",
    "equipment_id;sensor_id\n1;2;",
    "equipment_id;sensor_id\n1",
    "equipment_id;sensor_id\n1; 2",
    "equipment_id;sensor_id\n1;2\r",
    'equipment_id;sensor_id\n"1";2',
    "equipment_id;sensor_id\n1;2.0",
    f"equipment_id;sensor_id\n1;{MAX_INT64 + 1}",
    f"equipment_id;sensor_id\n{-MAX_INT64 - 1};{MAX_INT64}",
]
_EDGE_CASE_JSON = [
    "",
    " [ ] \n",
    "null",
    "[{}]",
    "[null]",
    "[[]]",
    '[{"equipment_id": 1}, 2]',
    '{"equipment_id": 1}',
    '[{"equipment_id": 1}',
    '[{"equipment_id": 1}] []',
    '[{"equipment_id": 1}], [{"end": "x"}]]',
    "[{'equipment_id': 1}]",
    '[{"equipment_id": "1"}]',
    '[{"equipment_id": 1.0}]',
    '[{"equipment_id": true}]',
    f'[{{"equipment_id": {MAX_INT64 + 1}}}]',
    '[{"equipment_id": 1, "code": 7}]',
    '[{"equipment_id": 1, "group_name": ["a"]}]',
    '[{"equipment_id": null, "code": null, "site": "nowhere"}]',
    '[{"equipment_id": 77, "code": "\\u00fc\\"\\n", "Code": 1, "Model": "x", "temperature": 2, "a.b `c": {"d": []}}]',
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _generate_log_history(rng)
    lines = _generate_log_lines(rng, history)
    uploads = _generate_uploads(rng, [line for *_, line in lines])
    return {
        "equipment": EQUIPMENT,
        "equipment_sensors": SENSOR_MAP,
        "equipment_log_history": history,
        "log_lines": lines,
        "inbox_files": uploads,
        "upload_notices": _generate_upload_notices(rng, uploads),
        "lookup_files": _generate_exports(rng),
        "failure_labels": _generate_labels(rng, history),
    }


def _generate_failure_times(
    rng: random.Random, anchors: list[datetime], n_per_anchor: int
) -> list[datetime]:
    gap_seconds = [0, 0, 1, 30, 59, 60, 60, 61, 119, 120, 120, 121, 1799, 1800, 1801]
    timestamps = []
    for ts in anchors:
        ts -= timedelta(seconds=rng.choice([0, 0, 1, 60, 120]))
        for _ in range(n_per_anchor):
            timestamps.append(ts)
            ts += timedelta(seconds=rng.choice(gap_seconds))
    return timestamps


def _generate_log_history(rng: random.Random) -> list[tuple]:
    # Epoch-aligned weeks start on Thursdays at midnight, exactly 168 hours apart.
    anchors = [
        utc(2023, 8, 24) + timedelta(weeks=week)
        for week in (0, 1, 2, 3, 6, 7, 11, 12, 13, 14, 15, 16, 17, 18)
    ]
    anchors += [
        utc(1970, 1, 1),
        utc(2023, 11, 10, 6),
        utc(2023, 11, 17, 18),
        utc(2023, 12, 1),
        utc(2024, 1, 1),
    ]
    timestamps = [
        *_generate_failure_times(rng, anchors, 14),
        utc(2023, 10, 5, 0, 0, 0, 1),
        utc(2023, 12, 25),
        None,
        None,
    ]
    equipment_ids = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -1, MAX_INT64, 77]
    last_values: dict[tuple, float | None] = {}

    def sample_value(*channel) -> float | None:
        if rng.random() < 0.15:
            return rng.choice(
                [None, None, math.nan, math.inf, -math.inf, -999.0, -0.0, 0.0]
            )
        if channel not in last_values or rng.random() > {0: 0.0, 1: 0.85, 2: 0.3}.get(
            channel[0] % 10, 0.0
        ):
            last_values[channel] = rng.randrange(-400, 900) / 10
        return last_values[channel]

    rows = []
    for ts in timestamps:
        equipment_id = rng.choice(equipment_ids)
        entries = [
            entry[1:]
            for entry in EQUIPMENT
            if entry[0] == equipment_id and rng.random() < 0.9
        ] or [("OLD", None)]
        sensors = [
            sensor
            for mapped_id, sensor in SENSOR_MAP
            if mapped_id == equipment_id and sensor not in (None, 19)
        ]
        for sensor in [*sensors, *[10] * 4 * (equipment_id == 1)]:
            is_silent = sensor == 12 and ts is not None and ts > utc(2023, 11, 1)
            if rng.random() < 0.9 and not is_silent:
                values = (
                    (5.1, None)
                    if sensor == 52
                    else (
                        sample_value(sensor, "temperature"),
                        sample_value(sensor, "vibration"),
                    )
                )
                rows += [
                    (equipment_id, *entry, sensor, ts, *values) for entry in entries
                ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_upload_times() -> list[datetime]:
    return [
        utc(2024, 1, 1) + timedelta(days=day, microseconds=-(day % 2))
        for day in range(6)
    ]


def _generate_log_lines(rng: random.Random, history: list[tuple]) -> list[tuple]:
    def format_line(
        sensor: int, ts: datetime, temperature: float | None, vibration: float | None
    ) -> str:
        return f"{ts:%Y-%m-%d %H:%M:%S} ERROR sensor[{sensor}] temperature {temperature} vibration {vibration}"

    line_groups = [
        [format_line(*row[3:])]
        for row in history
        if row[4] and row[4] >= utc(2023, 12, 28)
    ][:60]
    line_groups += [
        [format_line(row[3], row[4], 1.5, None)]
        for row in history
        if row[4] and row[4] >= utc(2023, 12, 28)
    ][40:80]
    long_episode = [
        utc(2024, 1, 3, 23) + step * timedelta(minutes=30) for step in range(54)
    ]
    for ts in [
        *_generate_failure_times(rng, [utc(2024, 1, day) for day in (1, 2, 3)], 20),
        *long_episode,
    ]:
        first_sensor = 10 if ts in long_episode else rng.randrange(10, 100, 10)
        sensors = [
            first_sensor,
            first_sensor + 1,
            rng.choice([10, 10, 0, 770, 880, 990, 991]),
        ]
        line_groups.append(
            [
                format_line(
                    sensor, ts, rng.randrange(-99, 300) / 2, rng.choice([1.5, None])
                )
                for sensor in sensors
            ]
        )
    line_groups += [[line] for line in _EDGE_CASE_LINES * 2]

    uploads = sorted(
        {
            (rng.choice(_FILE_NAMES), rng.choice(_generate_upload_times()))
            for _ in range(20)
        }
    )
    lines_by_upload = {upload: [] for upload in uploads}
    for group in line_groups + rng.sample(line_groups, 40):
        lines_by_upload[rng.choice(uploads)] += group
    lines_by_upload["again.log", _generate_upload_times()[-1]] = lines_by_upload[
        uploads[0]
    ]
    lines_by_upload["junk.log", _generate_upload_times()[0]] = [
        "",
        "no reading here",
        format_line(995, utc(2024, 1, 1), 1.0, 2.0)[:19],
    ]
    lines_by_upload["lonely.log", _generate_upload_times()[0]] = [
        format_line(996, utc(2024, 1, 9), 1.0, 2.0)
    ]
    return [
        (*upload, line_number, line)
        for upload, lines in lines_by_upload.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_uploads(rng: random.Random, lines: list[str]) -> list[tuple]:
    def sample_text(line_ending: str = "\n") -> bytes:
        return "".join(line + line_ending for line in rng.sample(lines, 30)).encode()

    def sample_gzip() -> bytes:
        return gzip.compress(sample_text(), mtime=0)

    def corrupt_byte(content: bytes, offset: int) -> bytes:
        return (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )

    plain = [
        b"",
        b"\n",
        b"\r\n\r\r\n\n",
        b"\xef\xbb\xbf" + sample_text("\r\n"),
        sample_text("\r")[:-1],
    ]
    plain += [b"\xff\xed\xa0\x80\xe2\x82\n" + sample_text()]
    gzipped = [
        b"",
        b"\x1f",
        b"\x1f\x8b",
        gzip.compress(b""),
        sample_gzip(),
        sample_gzip() + sample_gzip(),
        sample_text()[:-1],
    ]
    gzipped += [
        sample_gzip()[:-1],
        sample_gzip()[:300],
        corrupt_byte(sample_gzip(), -6),
        sample_gzip() + b"junk",
        sample_gzip() + sample_gzip()[:300],
    ]
    files = [(rng.choice(_FILE_NAMES), content) for content in plain * 2]
    files += [(rng.choice(_FILE_NAMES) + ".gz", content) for content in gzipped]
    files += [
        ("loud.GZ", sample_gzip()),
        ("../up.log", sample_text()),
        ("ü" + "." * 450 + "_COPYING_", sample_text()),
    ]
    files += [("", sample_text()), ("1@2@x", sample_text())]
    uploads = [
        (
            rng.choice(["main", "annex"]),
            name,
            rng.choice(_generate_upload_times()),
            content,
        )
        for name, content in files
    ]
    uploads += [
        ("main", "dump.log", utc(2024, 1, 3) + timedelta(seconds=second), sample_text())
        for second in (5, 0, 5)
    ]
    return [(upload_id, *upload) for upload_id, upload in enumerate(uploads, -2)]


def _generate_upload_notices(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(microseconds=n) for n in (-1, 0, 1, 600_000_000, 600_000_001)
    ] + [timedelta(hours=30)]
    notices = [
        (notice_id, bucket, name, uploaded_at + delay)
        for notice_id, (_, bucket, name, uploaded_at, _) in enumerate(
            rng.choices(uploads, k=45)
        )
        for delay in rng.sample(delays, rng.choice([1, 1, 2]))
    ]
    unmatched_notices = [
        (100, None, "dump.log"),
        (101, "main", None),
        (102, "main", "unknown.log"),
    ]
    return [
        *notices,
        *notices[:5],
        *((*notice, utc(2024, 1, 3)) for notice in unmatched_notices),
    ]


def _generate_exports(rng: random.Random) -> list[tuple]:
    def make_sensor_map_csv() -> str:
        pairs = (
            f"{rng.choice([1, 2, 3, 77, 78, ''])};{rng.choice([10, 11, 20, 770, 990, ''])}"
            for _ in range(6)
        )
        return "\n".join(["equipment_id;sensor_id", *pairs])

    def make_equipment_json() -> str:
        records = (
            {
                "equipment_id": equipment_id,
                "code": f"{rng.randrange(999):08}",
                "group_name": "EAST",
                "model": "M",
            }
            for equipment_id in rng.choices([1, 2, 3, 7, 78], k=4)
        )
        return json.dumps(
            [dict(rng.sample(sorted(record.items()), 3)) for record in records],
            indent=1,
        )

    files = [
        ("map.csv", content)
        for content in [*_EDGE_CASE_CSV, *(make_sensor_map_csv() for _ in range(12))]
    ]
    files += [
        ("machines.json", content)
        for content in [*_EDGE_CASE_JSON, *(make_equipment_json() for _ in range(8))]
    ]
    files += [("map.CSV", make_sensor_map_csv()), ("notes.txt", "[]")]
    timestamps = [*_generate_upload_times()[1:], utc(2024, 2, 1)]
    return [
        (file_id, name, rng.choice(timestamps), content)
        for file_id, (name, content) in enumerate(files, -20)
    ]


def _generate_labels(rng: random.Random, history: list[tuple]) -> list[tuple]:
    causes = ["icing", "Icing", "imbalance", "", None]
    labels = [(row[0], row[4], rng.choice(causes)) for row in rng.sample(history, 200)]
    labels += [(None, utc(2023, 9, 1), "icing"), (1, utc(2020, 1, 1), "unmatched")]
    return [(label_id, *label) for label_id, label in enumerate(labels)]
