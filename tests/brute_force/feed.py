"""Reference implementations that parse and apply feed frames one at a time."""

import math
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

from tests.brute_force.common import (
    NULL_ROW,
    NULL_VALUES,
    NUMBER_PATTERN,
    distance_km,
    from_micros,
    group_by,
    is_located,
    is_number,
    micros,
    to_wire_format,
    parse_object,
    select_fields,
)
from tremorbook.schemas import ROW_COLUMNS, VALUE_COLUMNS

TEXT_FIELDS = (
    "unid",
    "source_id",
    "source_catalog",
    "flynn_region",
    "evtype",
    "auth",
    "magtype",
)
KNOWN_FIELDS = (*TEXT_FIELDS, "time", "lastupdate", "mag")
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?"


def parse_time(value: object, relaxed: bool = False) -> tuple[str, datetime | None]:
    if relaxed and isinstance(value, str) and re.fullmatch("[0-9]{13}", value):
        value = int(value)
    if isinstance(value, bool) or is_number(value):
        timestamp = from_micros(
            int((Decimal(value) * 1000).to_integral_value(ROUND_HALF_UP))
        )
        return ("epoch" if timestamp else "invalid"), timestamp
    if not isinstance(value, str):
        return "none", None
    try:
        parsed = (
            datetime.fromisoformat(value)
            if re.fullmatch(ISO_TIMESTAMP_PATTERN, value, re.ASCII)
            else None
        )
        if parsed and parsed.tzinfo:
            parsed = parsed.replace(tzinfo=None) - parsed.utcoffset()
    except (ValueError, OverflowError):
        parsed = None
    return ("iso" if parsed else "invalid"), parsed


def is_numeric_or_null(value: object) -> bool:
    numeric_match = isinstance(value, str) and re.fullmatch(NUMBER_PATTERN, value)
    return value is None or is_number(value) or bool(numeric_match)


def to_float(value: object) -> float | None:
    return None if value is None else float(value)


def parse_position(data: dict) -> dict:
    null_position = {"lat": None, "lon": None, "depth": None}
    geometry = data.get("geometry", {})
    coordinates = (
        geometry.get("coordinates", []) if isinstance(geometry, dict) else None
    )
    if not isinstance(coordinates, list):
        return {"status": "bad_shape", **null_position}
    lon, lat, z = [*coordinates, 0, 0, 0][:3]
    if not is_number(z):
        return {"status": "bad_shape", **null_position}
    if not (is_numeric_or_null(lon) and is_numeric_or_null(lat)):
        return {"status": "bad_value", **null_position}
    return {
        "status": "ok",
        "lat": to_float(lat),
        "lon": to_float(lon),
        "depth": abs(float(z)),
    }


def classify_frame(
    frame: dict, relaxed: bool = False
) -> tuple[str | None, dict | None]:
    """Return (None, event) for a valid frame, or (reason, None) for an ignored or failed one."""
    message = parse_object(frame["frame"])
    if message is None:
        return "json", None
    data = message.get("data", {})
    if not isinstance(data, dict):
        return "shape", None
    properties = data.get("properties")
    if not properties:
        return "no_properties", None
    if not isinstance(properties, dict):
        return "shape", None
    position = parse_position(data)
    parsed_times = {
        name: parse_time(properties.get(name), relaxed)
        for name in ("time", "lastupdate")
    }
    text_values = {name: properties.get(name, "N/A") for name in TEXT_FIELDS}
    text_values["action"] = message.get("action", "unknown")
    is_delete = text_values["action"] == "delete"
    invalid_fields = {
        name
        for name, value in text_values.items()
        if isinstance(value, bool | list | dict)
    }
    if position.pop("status") == "bad_shape":
        return "position", None
    if any(time_format == "invalid" for time_format, _ in parsed_times.values()):
        return "time", None
    if "unid" in invalid_fields or (text_values["unid"] is None and not is_delete):
        return "key", None
    if not is_delete and (
        invalid_fields
        or position["depth"] is None
        or not is_numeric_or_null(properties.get("mag"))
    ):
        return "value", None
    text_values = {
        name: None if value is None else str(value)
        for name, value in text_values.items()
    }
    event = {
        **NULL_ROW,
        **select_fields(frame, ["seq", "received_at"]),
        "is_delete": is_delete,
    }
    if is_delete:
        return None, {**event, **select_fields(text_values, ["unid", "action"])}
    timestamps = {name: timestamp for name, (_, timestamp) in parsed_times.items()}
    return None, {
        **event,
        **text_values,
        **timestamps,
        **position,
        "mag": to_float(properties.get("mag", 0)),
    }


def get_sorted_frames(tables: dict) -> list[dict]:
    return sorted(tables["feed_frames"], key=lambda frame: frame["seq"])


def events(tables: dict, relaxed: bool = False) -> list[dict]:
    return [
        event
        for frame in get_sorted_frames(tables)
        if (event := classify_frame(frame, relaxed)[1])
    ]


def group_events_by_key(tables: dict) -> dict:
    return group_by(
        (e for e in events(tables) if e["unid"] is not None), lambda e: e["unid"]
    )


def get_frames_with_properties(tables: dict) -> list[tuple[int, dict]]:
    """Return (seq, data) for each frame with a non-empty ``properties`` object."""
    frames = []
    for frame in get_sorted_frames(tables):
        data = (parse_object(frame["frame"]) or {}).get("data")
        properties = data.get("properties") if isinstance(data, dict) else None
        if properties and isinstance(properties, dict):
            frames.append((frame["seq"], data))
    return frames


def outcomes(tables: dict) -> list[dict]:
    rows = []
    for frame in get_sorted_frames(tables):
        reason, event = classify_frame(frame)
        outcome = {None: "processed", "no_properties": "ignored"}.get(reason, "failed")
        event_fields = select_fields(event or NULL_ROW, ["unid", "action"])
        rows.append(
            {"seq": frame["seq"], "outcome": outcome, "reason": reason, **event_fields}
        )
    return rows


def event_times(tables: dict) -> list[dict]:
    rows = []
    for seq, data in get_frames_with_properties(tables):
        row = {"seq": seq}
        for name in ("time", "lastupdate"):
            row[f"{name}_form"], row[name] = parse_time(data["properties"].get(name))
        rows.append(row)
    return rows


def positions(tables: dict) -> list[dict]:
    return [
        {"seq": seq, **parse_position(data)}
        for seq, data in get_frames_with_properties(tables)
    ]


def apply(
    initial_rows: list[dict], feed_events: list[dict]
) -> tuple[dict, list[tuple]]:
    """Apply the events and return the table by key and each change as (event, op, before image)."""
    table = {row["unid"]: row for row in initial_rows}
    changes = []
    for event in feed_events:
        before = table.pop(event["unid"], None)
        if not event["is_delete"]:
            table[event["unid"]] = select_fields(event, ROW_COLUMNS)
            changes.append((event, "u" if before else "c", before))
        elif before:
            changes.append((event, "d", before))
    return table, changes


def table_after_feed(tables: dict) -> list[dict]:
    return list(apply(tables["earthquakes"], events(tables))[0].values())


def table_from_feed_alone(tables: dict) -> list[dict]:
    return list(apply([], events(tables))[0].values())


def build_key_report(tables: dict) -> list[dict]:
    table = apply(tables["earthquakes"], events(tables))[0]
    by_key = group_events_by_key(tables)
    return [
        {
            **table.get(unid, NULL_ROW),
            "unid": unid,
            "is_live": unid in table,
            "frames_applied": len(by_key[unid]),
            "last_seq": max((event["seq"] for event in by_key[unid]), default=None),
        }
        for unid in {row["unid"] for row in tables["earthquakes"]} | set(by_key)
    ]


def changes_with_before_images(tables: dict) -> list[dict]:
    return [
        {
            **select_fields(event, ["seq", "unid"]),
            "op": op,
            "ts_ms": micros(event["received_at"]) // 1000,
            **(NULL_VALUES if op == "d" else select_fields(event, VALUE_COLUMNS)),
            **{f"old_{name}": (before or NULL_ROW)[name] for name in VALUE_COLUMNS},
        }
        for event, op, before in apply(tables["earthquakes"], events(tables))[1]
    ]


def flat_changes(tables: dict) -> list[dict]:
    rows = []
    for event, op, _ in apply(tables["earthquakes"], events(tables))[1]:
        metadata = {
            "operation": op,
            "cdc_timestamp": micros(event["received_at"]) // 1000,
        }
        after = (
            NULL_ROW if op == "d" else to_wire_format(select_fields(event, ROW_COLUMNS))
        )
        rows.append({"seq": event["seq"], "step": 1, **metadata, **after})
        if op == "d":
            rows.append(
                {"seq": event["seq"], "step": 2, **dict.fromkeys(metadata), **NULL_ROW}
            )
    return rows


def dead_letter_replay(tables: dict) -> list[dict]:
    last_seq = {event["unid"]: event["seq"] for event in events(tables, relaxed=True)}
    rows = []
    for frame in get_sorted_frames(tables):
        if classify_frame(frame)[0] == "time":
            event = classify_frame(frame, relaxed=True)[1]
            superseded = (
                event
                and event["unid"] is not None
                and last_seq[event["unid"]] > event["seq"]
            )
            event_fields = select_fields(
                event or NULL_ROW, ["unid", "action", "time", "lastupdate"]
            )
            rows.append(
                {
                    "seq": frame["seq"],
                    "recovered": bool(event),
                    "superseded": superseded,
                    **event_fields,
                }
            )
    return rows


def field_profile(tables: dict) -> list[dict]:
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    occurrences = []
    for seq, data in get_frames_with_properties(tables):
        types = {
            field: type_names.get(type(v), "number")
            for field, v in data["properties"].items()
        }
        occurrences += [
            {"seq": seq, "of": pair}
            for pair in (dict.fromkeys(KNOWN_FIELDS, "absent") | types).items()
        ]
    return [
        {
            "field": field,
            "json_type": json_type,
            "is_known": field in KNOWN_FIELDS,
            "frames": len(rows),
            "first_seq": rows[0]["seq"],
            "last_seq": rows[-1]["seq"],
        }
        for (field, json_type), rows in group_by(
            occurrences, lambda row: row["of"]
        ).items()
    ]


def stale_rows(tables: dict) -> list[dict]:
    rows = []
    for unid, history in group_events_by_key(tables).items():
        start_index = max(
            (n for n, event in zip(count(1), history) if event["is_delete"]), default=0
        )
        timestamped_events = [
            event for event in history[start_index:] if event["lastupdate"]
        ]
        stored, newest = history[-1], max(
            timestamped_events, key=lambda e: (e["lastupdate"], e["seq"]), default=None
        )
        if stored["lastupdate"] and stored["lastupdate"] < newest["lastupdate"]:
            fields = ("seq", "lastupdate", "mag")
            rows.append(
                {"unid": unid}
                | {f"stored_{name}": stored[name] for name in fields}
                | {f"newest_{name}": newest[name] for name in fields}
            )
    return rows


def revision_summary(tables: dict) -> list[dict]:
    rows = []
    for unid, history in group_events_by_key(tables).items():
        upserts = [event for event in history if not event["is_delete"]]
        rows.append(
            {
                "unid": unid,
                "upserts": len(upserts),
                "deletes": len(history) - len(upserts),
                "first_seen": history[0]["received_at"],
                "last_seen": history[-1]["received_at"],
                "first_mag": upserts[0]["mag"] if upserts else None,
                "last_mag": upserts[-1]["mag"] if upserts else None,
                "agencies": len({event["auth"] for event in upserts} - {None}),
                "is_live": not history[-1]["is_delete"],
            }
        )
    return rows


def reporting_delay(tables: dict) -> list[dict]:
    creates = group_by(
        (e for e in events(tables) if e["action"] == "create"), lambda e: e["unid"]
    )
    first_reports = [reports[0] for reports in creates.values() if reports[0]["time"]]
    rows = []
    by_agency = group_by(
        first_reports, lambda event: "N/A" if event["auth"] is None else event["auth"]
    )
    for auth, reports in by_agency.items():
        delays = sorted(micros(e["received_at"]) - micros(e["time"]) for e in reports)
        percentiles = {
            f"p{p}_us": delays[math.ceil(len(delays) * p / 100) - 1]
            for p in (50, 90, 99)
        }
        negative_count = sum(delay < 0 for delay in delays)
        rows.append(
            {
                "auth": auth,
                "reports": len(delays),
                "negative_delays": negative_count,
                **percentiles,
            }
        )
    return rows


def hourly_outcomes(tables: dict) -> list[dict]:
    def get_outcome(frame: dict) -> str:
        reason, event = classify_frame(frame)
        if event:
            return "deletes" if event["is_delete"] else "upserts"
        return "ignored" if reason == "no_properties" else "failed"

    rows = []
    by_hour = group_by(
        get_sorted_frames(tables),
        lambda f: f["received_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, frames in by_hour.items():
        counts = select_fields(
            Counter(map(get_outcome, frames)),
            ["upserts", "deletes", "ignored", "failed"],
        )
        failure_rate = counts["failed"] / len(frames)
        rows.append(
            {
                "hour_start": hour,
                "frames": len(frames),
                **counts,
                "failed_share": failure_rate,
            }
        )
    return rows


def port_alerts(tables: dict) -> list[dict]:
    alerts = {}
    for event in filter(is_located, events(tables)):
        for port in filter(
            is_located, tables["ports"] if 5 <= (event["mag"] or 0) <= 10 else []
        ):
            if (distance := distance_km(event, port)) <= 100:
                alert = {
                    **select_fields(event, ["unid", "seq", "mag"]),
                    "port_no": port["port_no"],
                }
                alert |= {"alerted_at": event["received_at"], "distance_km": distance}
                alerts.setdefault((event["unid"], port["port_no"]), alert)
    return list(alerts.values())
