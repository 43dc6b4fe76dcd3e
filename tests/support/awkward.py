"""Generators for small input tables that cover edge cases.

All values are synthetic, including the deliberately malformed JSON and CSV.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import Rows

ABSENT = object()
KEYS = [
    "A",
    "A",
    "A",
    "A ",
    "a",
    "",
    "N/A",
    "é",
    "e\u0301",
    "B",
    "C",
    "D",
    "\U0001f30b",
    "\uffee",
]
TEXTS = [
    None,
    "",
    " padded ",
    "N/A",
    'say "hi", then\nleave',
    "back\\slash",
    "Ø\r\nx",
    "x" * 3000,
]

# 02:30 on this day falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
TIMESTAMPS = [
    None,
    DST_GAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 999001),
    datetime(1500, 1, 1),
]
MAGNITUDES = [
    None,
    0.0,
    -2.0,
    -2.5,
    10.0,
    10.5,
    math.nan,
    math.inf,
    4.0,
    4.0,
    5.0,
    6.1,
    1 / 3,
]

RAW_TIME_VALUES = [
    *[
        ABSENT,
        None,
        [],
        ["ab-cd-ef"],
        {},
        True,
        False,
        0,
        -1,
        1709287200000,
        1709287200123.5,
        1.7092872e12,
    ],
    *[
        253402300799999,
        253402300800000,
        -62135596800000,
        -62135596800001,
        10**30,
        1e300,
    ],
    *[
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30",
        "2024-03-01T10:00Z",
        "2024-03-01",
        "0001-01-01",
    ],
    *["2024-03-01T12:00:00+02:00", "2024-03-01T12:00-0530", "2024-03-01 12:00:00.5+02"],
    *[
        "2024-03-01T12:00+23:59",
        "2024-03-01T10:00:00.1234569999Z",
        "9999-12-31T23:59:59.999999",
    ],
    *[
        "0001-01-01T00:00+01",
        "9999-12-31T23:00-02",
        "0000-12-31T23:00-02",
        "2024-03-01T12:00+24",
    ],
    *[
        "",
        " 2024-03-01",
        "2024-03-01\n",
        "2024",
        "10:00:00",
        "2024-3-1",
        "2024-02-30",
        "soon",
    ],
    *[
        "2024-03-01T24:00",
        "2024-03-01T10:00:60",
        "2024-03-01T10",
        "2024-03-01Z",
        "2024-03-01t10:00",
    ],
    *[
        "20240301T100000",
        "2024-W09-5",
        "２０２４-03-01",
        "1709287200000",
        "170928720000",
        "0000000000001",
    ],
]
RAW_NUMBER_VALUES = [
    ABSENT,
    None,
    5,
    -0.0,
    1e-7,
    "4.5",
    "+5.",
    ".5e1",
    "1e999",
    " 4",
    "4,5",
    "NaN",
]
RAW_NUMBER_VALUES += ["4f", "", "big", True, [1], {"a": 1}, 10**25]
RAW_TEXT_VALUES = [
    ABSENT,
    None,
    "",
    " x ",
    7,
    -(10**22),
    True,
    [],
    {"a": 1},
    "true",
    "[x",
    'q"\\\n\u0000é',
]
GEOMETRIES = [ABSENT, None, {}, "point", [1, 2, 3], {"Coordinates": [1, 2, 3]}]
GEOMETRIES += [
    {"coordinates": point}
    for point in (
        *(
            None,
            "1,2",
            {},
            [],
            [31.25],
            [1, 2],
            [1, 2, 3, "x"],
            [None, None, 5],
            [1, 2, None],
        ),
        *([1, 2, "5"], [1, 2, True], ["east", 2, "5"], [[1], 2, 3], [181, -91, 1e3]),
    )
]
RAW_FRAMES = [
    *[
        "",
        " ",
        "null",
        "[1]",
        '"bye"',
        "7",
        "{",
        '{"data": {"properties": {"unid": "A"',
        "{'a': 1}",
    ],
    *[
        "{}",
        '{"data": null}',
        '{"data": []}',
        '{"data": "x"}',
        '{"data": {}}',
        '{"Data": {"a": 1}}',
    ],
    '[{"data": {"properties": {"unid": "A"}}}]',
    '{"data": {"properties": {"unid": "A"}}} trailing',
    '{"data": {"properties": {"unid": "A"}}}]',
    '{"data": {"properties": {"unid": "A"}}},{}',
    ' \n{"data": {"properties": {"only": null}}}\t',
    '{"action": "delete", "action": "update", "data": {"properties": {"mag": "x", "mag": 2}}}',
    '{"data": {"properties": {"unid": "A", "UNID": "B", "Mag": 3, "a.b": {"mag": 1}, "": 1}}}',
    '{"data": {"properties": {"unid": "B"}}, "data": {"properties": {"unid": "C"}}}',
    *(
        f'{{"data": {{"properties": {literal}, "geometry": null}}}}'
        for literal in (
            "null",
            "false",
            "0",
            "0.0",
            "-0e3",
            '""',
            "[]",
            "{ }",
            "true",
            "1",
            '"0"',
            "[0]",
        )
    ),
]


def _drop_absent(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_quake(rng: random.Random, unid: str | None) -> dict:
    timestamp = datetime(2024, 4, 20) + timedelta(
        days=rng.randrange(20), microseconds=rng.randrange(10**9)
    )
    return {
        "unid": unid,
        "source_id": rng.choice(TEXTS),
        "source_catalog": "CAT",
        "lastupdate": rng.choice([*TIMESTAMPS, timestamp]),
        "time": rng.choice([*TIMESTAMPS, *[timestamp] * 8]),
        "flynn_region": rng.choice([*TEXTS, "RIDGE", "RIDGE", "ridge"]),
        "lat": rng.choice([None, 0.0, math.nan, 90.5, 10.0, 10.1]),
        "lon": rng.choice([None, 0.0, -math.inf, 180.0, 20.0, 20.1]),
        "depth": rng.choice([None, 10.0, 1e-9]),
        "evtype": "ke",
        "auth": rng.choice([None, "N/A", "NET"]),
        "mag": rng.choice(MAGNITUDES),
        "magtype": "ml",
        "action": rng.choice(["create", "delete", None]),
        "received_at": rng.choice([*TIMESTAMPS, timestamp]),
    }


def make_swarm(
    rng: random.Random,
    name: str,
    count: int,
    lat: float,
    lon: float,
    spread: float,
    seconds: int,
) -> Rows:
    """Generate quakes clustered in space and time, wrapping at the poles and the antimeridian."""
    rows = []
    for i in range(count):
        quake_lat = lat + rng.uniform(-spread, spread)
        quake_lon = lon + rng.uniform(-spread, spread)
        if abs(quake_lat) > 90:
            quake_lat = math.copysign(180, quake_lat) - quake_lat
            quake_lon = quake_lon + 180
        rows.append(
            {
                **make_quake(rng, f"{name}-{i}"),
                "time": datetime(2024, 4, 30, 23, 59)
                + timedelta(seconds=rng.randrange(seconds + 1)),
                "lat": quake_lat,
                "lon": (quake_lon + 180) % 360 - 180,
                "mag": rng.randrange(30, 70) / 10,
                "flynn_region": name,
            }
        )
    return rows


def make_earthquakes(rng: random.Random) -> Rows:
    return [
        *(
            make_quake(rng, unid)
            for unid in ["A", "N/A", "", "é", "B", *(f"Q{n}" for n in range(80))]
        ),
        *make_swarm(rng, "seam", 120, -17.0, 180.0, 1.5, 900),
        *make_swarm(rng, "pole", 60, 89.8, 0.0, 1.0, 200),
        *make_swarm(rng, "copies", 40, 35.0, 139.0, 0.0, 0),
        *make_swarm(rng, "weeks", 300, 38.0, 20.0, 0.5, 30 * 86400),
        *make_swarm(rng, "scattered", 80, 0.0, 0.0, 89.0, 86400),
    ]


def make_frame_json(unid="A", action="update", geometry=None, **properties) -> str:
    """Return the JSON of a valid feed frame with the given fields overridden."""
    defaults = {
        **dict.fromkeys(
            ["source_id", "source_catalog", "flynn_region", "evtype", "magtype"], "x"
        ),
        **dict.fromkeys(["time", "lastupdate"], "2024-03-10T02:00:00Z"),
        **{"unid": unid, "mag": 5.5, "auth": "NET"},
    }
    data = {
        "geometry": (
            {"coordinates": [179.9, -17.0, -10.5]} if geometry is None else geometry[0]
        ),
        "properties": _drop_absent({**defaults, **properties}),
    }
    return json.dumps(_drop_absent({"action": action, "data": _drop_absent(data)}))


def feed_frames(rng: random.Random) -> Rows:
    cases = [
        {name: value} for name in ("time", "lastupdate") for value in RAW_TIME_VALUES
    ]
    cases += [{"mag": value} for value in RAW_NUMBER_VALUES]
    cases += [
        {name: value}
        for name in ("unid", "auth", "action")
        for value in RAW_TEXT_VALUES
    ]
    cases += [{"geometry": (value,)} for value in GEOMETRIES]
    cases += [
        {"geometry": ({"coordinates": [value, 1, 2]},)}
        for value in RAW_NUMBER_VALUES[1:]
    ]
    cases += [
        {"time": "1709287200000", **case} for case in cases[len(RAW_TIME_VALUES) :: 7]
    ]
    frames = [
        *RAW_FRAMES,
        f"[{make_frame_json()}]",
        make_frame_json().replace('"NET"', "'NET'"),
    ]
    frames += [
        make_frame_json() + suffix
        for suffix in (" ", " x", "]}", ",null", ',"a":1', make_frame_json())
    ]
    frames += [
        make_frame_json().replace('"mag": 5.5', f'"mag": {a}, "mag": {b}')
        for a, b in ((1, 2), (1, '"x"'))
    ]
    for action in ("create", "delete"):
        frames += [
            make_frame_json(**{"unid": rng.choice(KEYS), "action": action, **case})
            for case in cases
        ]
    for _ in range(250):
        action = rng.choice(["create", *["update"] * 6, "delete", "DELETE"])
        updated_ms = rng.choice([None, *(1709287200000 + step for step in range(5))])
        unid = rng.choice([*KEYS, *(f"F{n}" for n in range(30))])
        frames.append(
            make_frame_json(
                unid,
                action,
                lastupdate=updated_ms,
                mag=rng.choice([4, 5, 10, 11, None]),
            )
        )
    frames += rng.choices(frames, k=40) + [frames[-1]] * 60
    rng.shuffle(frames)
    seq = -500
    received_at = DST_GAP_TIME - timedelta(hours=9)
    rows = []
    for frame in frames:
        seq += rng.choice([1, 1, 7, 10**6])
        received_at += timedelta(
            seconds=rng.choice([0, -90, 1, 60, 600, 600.000001, -400])
        )
        rows.append({"seq": seq, "received_at": received_at, "frame": frame})
    return rows


def _make_record_value(rng: random.Random, unid: str, lsn: int) -> bytes:
    op = rng.choice("cuuuudr")
    captured_ms = 1706745600000 + lsn * 20_000_000
    after = {
        "unid": unid,
        "source_id": rng.choice(["1", "1", 2]),
        "time": rng.choice([1710037800000000, -1, 2**62, None]),
        "flynn_region": rng.choice(TEXTS),
        "lat": 1.5,
        "mag": rng.choice([4, 4.0, 5.5, None]),
    }
    source = {
        "lsn": rng.choice([lsn] * 6 + [None, str(lsn)]),
        "ts_ms": captured_ms - rng.randrange(-50, 900),
    }
    envelope = {
        "before": {"unid": unid} if op == "d" else None,
        "after": None if op == "d" and rng.random() < 0.8 else after,
        "source": source,
        "op": op,
        "ts_ms": captured_ms,
    }
    if rng.random() < 0.2:
        mistyped_values = ["7", "NaN", 1.5, True, [1], {"a": 1}, None, ABSENT]
        after[rng.choice(["time", "lat", "Mag", "extra", "received_at"])] = rng.choice(
            [*mistyped_values, 2**70]
        )
        after[rng.choice(["auth", "unid"])] = rng.choice(
            [7, True, [1], "false", None, ABSENT]
        )
        envelope["after"] = _drop_absent(after)
    if rng.random() < 0.15:
        envelope[rng.choice(list(envelope))] = rng.choice(
            [ABSENT, None, "C", 10**17, [], -1]
        )
    variants = [
        _drop_absent(envelope),
        {"schema": {"fields": []}, "payload": _drop_absent(envelope), "op": "d"},
        {"payload": rng.choice([None, "x", []]), **_drop_absent(envelope)},
    ]
    return json.dumps(rng.choice(variants), ensure_ascii=False).encode()


def topic_records(rng: random.Random) -> Rows:
    valid_value = b'{"op": "c", "after": {"unid": "A", "mag": 1, "mag": 2}}'
    edge_values = [
        None,
        None,
        b"",
        b"null",
        b"[]",
        b"{}",
        b'{"payload": {}}',
        b"\x00\xff\xfe",
        valid_value[:-1],
    ]
    edge_values += [valid_value + suffix for suffix in (b"]}", b",null", b',"a":1')] + [
        valid_value.replace(b"2", b'"x"')
    ]
    edge_values += [
        valid_value,
        valid_value + b" x",
        valid_value.replace(b'"A"', b'"\xff"'),
        b"[" + valid_value + b"]",
    ]
    rows, produced = [], []
    for i in range(700):
        unid = rng.choice([*KEYS, *(f"Q{n}" for n in range(20))])
        produced.append((unid, _make_record_value(rng, unid, i)))
        unid, value = rng.choice(produced) if rng.random() < 0.15 else produced[-1]
        rows.append(
            {
                "log_offset": i // 2 * 3,
                "partition_no": i % 2,
                "topic": rng.choice(
                    ["cdc.public.earthquakes"] * 6 + ["cdc.public.earthquakes ", "007"]
                ),
                "logged_at": datetime(2024, 2, 26) + timedelta(minutes=15 * i),
                "key": rng.choice(
                    [json.dumps({"unid": unid}).encode()] * 12 + [None, b"", b"\xff"]
                ),
                "value": rng.choice(edge_values) if rng.random() < 0.12 else value,
            }
        )
    return rows + rng.choices(rows, k=60)


def row_changes(rng: random.Random) -> Rows:
    tables = [("public", "earthquakes")] * 20 + [
        ("public", "Earthquakes"),
        ("public", "earthquakes\n"),
    ]
    tables += [
        ("archive", "earthquakes_2022"),
        ("archive", "earthquakes_"),
        ("xpublic", "earthquakes"),
    ]
    keys = [*KEYS, None, *(f"R{n}" for n in range(40))]
    changes = [
        (
            rng.choice(tables),
            rng.choice(
                [
                    "insert",
                    "insert",
                    "update",
                    "update",
                    "update",
                    "delete",
                    "truncate",
                    "DELETE",
                ]
            ),
            rng.choice([None, rng.choice(keys)]),
            rng.choice([None, *[make_quake(rng, rng.choice(keys))] * 15]),
        )
        for _ in range(600)
    ]
    key_updates = [
        (tables[0], "update", f"K{n % 50}", make_quake(rng, f"K{(n + 1) % 50}"))
        for n in range(70)
    ]
    for i, change in enumerate(key_updates):
        changes.insert(i * 9, change)
    committed_at, rows = datetime(2024, 8, 28), []
    for txid, ((schema, table), operation, old_unid, new_row) in enumerate(changes):
        committed_at += timedelta(
            seconds=rng.choice([0, 0, 300, 900, 1800, 1800.000001, 7200, -6000])
        )
        rows.append(
            {
                "lsn": 10 + txid * 11,
                "txid": txid,
                "committed_at": committed_at,
                "schema_name": schema,
                "table_name": table,
                "verb": operation,
                "old_unid": old_unid,
                "new_row": new_row,
            }
        )
    return rows


def quake_edits(rng: random.Random) -> Rows:
    operations = [
        "insert",
        "insert",
        "upsert",
        "update",
        "update",
        "update",
        "delete",
        "UPSERT",
    ]
    return [
        {
            **make_quake(
                rng, rng.choice([*KEYS, None, *(f"Q{n}" for n in range(70, 95))])
            ),
            "edit_id": i * 3 - 200,
            "issued_at": rng.choice(TIMESTAMPS[1:]) + timedelta(microseconds=i),
            "verb": rng.choice(operations),
        }
        for i in range(500)
    ]


def csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


CSV_TEXTS = [
    "",
    " ",
    "NA",
    "None",
    "007",
    "#1",
    "a,b",
    '"',
    '""x',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
CSV_TEXTS += ["\n", "\ufeffmark", "nul\x00", "São", "null", '"' + "y" * 9000]


def port_downloads(rng: random.Random) -> tuple[Rows, Rows]:
    integers = ["", "007", "-3", "+4", "n/a", "12f", "99999999999", "9" * 19]
    decimals = ["", "1.25", "-1.25", "999.95", "12", "1e2", "0x1p3", "3d", "n/a"]
    column_values = {
        "Port Number": integers,
        "Berths": integers,
        "Channel Depth (m)": decimals,
        "Latitude": decimals,
    }
    column_values |= {
        "Whole": ["1", "", "-007"],
        "Real": ["1", ".5", "2.e-3"],
        "Nothing": [""],
    }
    base_columns = [
        "Port Number",
        "Port Name",
        "Berths",
        "Channel Depth (m)",
        "Latitude",
        "Remarks",
    ]
    drifted_columns = [
        "Remarks",
        "port name",
        "Port Name",
        "Whole",
        "Real",
        "Nothing",
        " a, `b`.c\n",
        "",
        "Berths",
    ]

    def make_body(columns: list[str]) -> list[str]:
        lines = [
            csv_line([rng.choice(column_values.get(c, CSV_TEXTS)) for c in columns])
            for _ in range(60)
        ]
        return [*lines, "", lines[0], '5" pipe', '"quoted"tail', " "]

    runs = [
        (
            datetime(2024, 1, 31, 23, 59),
            200,
            csv_line(base_columns),
            make_body(base_columns),
        ),
        (datetime(2024, 2, 1), 304, csv_line(base_columns), make_body(base_columns)),
        (
            datetime(2024, 2, 9),
            200,
            csv_line(base_columns),
            [*make_body(base_columns), "1,2,3,4,5,6,"],
        ),
        (
            datetime(2024, 2, 10),
            200,
            csv_line(base_columns),
            [*make_body(base_columns), '1,"cut off""'],
        ),
        (datetime(2024, 2, 11), 500, csv_line(base_columns), make_body(base_columns)),
        (datetime(2024, 2, 12), None, None, []),
        (datetime(2024, 3, 1), 200, csv_line(base_columns), ["", ""]),
        (datetime(2024, 3, 2), 200, "", ["1"]),
        (datetime(2024, 5, 9), 200, '\ufeff"Port Name"', ['""', "x", " "]),
        (datetime(2024, 4, 5), 200, csv_line(base_columns), make_body(base_columns)),
        (
            datetime(2024, 4, 5),
            600,
            "\ufeff" + csv_line(drifted_columns),
            make_body(drifted_columns),
        ),
    ]
    downloads, lines = [], [
        {"line_id": -1, "download_id": 999, "line": "of no download"}
    ]
    for download_id, (run_at, status, header, body) in enumerate(runs):
        downloads.append(
            {
                "download_id": download_id,
                "run_at": run_at,
                "http_status": status,
                "header": header,
            }
        )
        lines += [
            {"line_id": download_id * 100 + n, "download_id": download_id, "line": line}
            for n, line in enumerate(body)
        ]
    return downloads, lines


def port_snapshots(rng: random.Random) -> Rows:
    months = [date(2023, month, 1) for month in (7, 8, 9, 12)] + [
        date(2024, 2, 1),
        date(2024, 3, 1),
    ]
    rows = [{"snapshot_month": date(2023, 10, 1)}]
    for port_no in [None, None, *range(40)]:
        port = {
            "port_no": port_no,
            "country_code": "NA",
            "harbor_size": "Large",
            "lon": 20.0,
        }
        for month in months:
            while rng.random() < 0.8:
                if rng.random() < 0.1 or "lat" not in port:
                    port = {
                        **port,
                        "port_name": rng.choice([None, *CSV_TEXTS]),
                        "berths": rng.choice([None, 0, 12]),
                        "channel_depth_m": rng.choice(
                            [None, Decimal("7.0"), Decimal("-999.9")]
                        ),
                        "lat": rng.choice(
                            [None, math.nan, 0.0, -0.0, 1e-7, 91.0, math.inf]
                        ),
                        "remarks": rng.choice(CSV_TEXTS),
                    }
                rows.append({**port, "snapshot_month": month})
    rng.shuffle(rows)
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]


def make_ports(rng: random.Random) -> Rows:
    coords = [
        (-17.0, 180.0),
        (-17.0, -180.0),
        (-17.2, -179.5),
        (90.0, 0.0),
        (90.0, 77.0),
        (89.5, -120.0),
    ]
    coords += [
        (38.0, 20.0),
        (38.0, 20.0),
        (35.0, 139.0),
        (0.0, 0.0),
        (None, 5.0),
        (10.0, 200.0),
    ]
    coords += [
        (math.nan, 1.0),
        *((rng.uniform(20, 45), rng.uniform(0, 40)) for _ in range(60)),
    ]
    rng.shuffle(coords)
    return [
        {
            "port_no": port_no,
            "port_name": rng.choice([None, "Quay"]),
            "lat": lat,
            "lon": lon,
        }
        for port_no, (lat, lon) in enumerate(coords)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate all input tables, each with its rows in random order."""
    rng = random.Random(seed)
    downloads, lines = port_downloads(rng)
    tables = {
        "earthquakes": make_earthquakes(rng),
        "feed_frames": feed_frames(rng),
        "topic_records": topic_records(rng),
        "row_changes": row_changes(rng),
        "quake_edits": quake_edits(rng),
        "port_downloads": downloads,
        "port_lines": lines,
        "port_snapshots": port_snapshots(rng),
        "ports": make_ports(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
