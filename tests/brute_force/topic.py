"""Brute-force reference implementations that process the CDC topic record by record."""

from collections import Counter
from datetime import datetime

from tests.brute_force.common import (
    NULL_ROW,
    NULL_VALUES,
    NUMERIC_COLUMNS,
    TIMESTAMP_COLUMNS,
    diff_columns,
    from_micros,
    group_by,
    is_number,
    parse_object,
    select_fields,
)
from tremorbook.schemas import ROW_COLUMNS, VALUE_COLUMNS

TOPIC = "cdc.public.earthquakes"
POSITION_COLUMNS = ("partition_no", "log_offset")


def get_nested_object(parent: dict | None, name: str) -> dict:
    value = (parent or {}).get(name)
    return value if isinstance(value, dict) else {}


def parse_envelope(record: dict) -> tuple[dict | None, bool]:
    root = None if record["value"] is None else parse_object(record["value"])
    is_wrapped = isinstance((root or {}).get("payload"), dict)
    return (root["payload"] if is_wrapped else root), is_wrapped


def as_long(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_text(value: object) -> str | None:
    return str(value) if isinstance(value, str) or is_number(value) else None


def parse_row_image(image: dict) -> dict:
    def parse_field(name: str) -> object:
        value = image.get(name)
        if name in NUMERIC_COLUMNS:
            return float(value) if is_number(value) else None
        return as_long(value) if name in TIMESTAMP_COLUMNS else as_text(value)

    return {name: parse_field(name) for name in ROW_COLUMNS}


def flatten_record(record: dict) -> dict:
    envelope = parse_envelope(record)[0] or {}
    metadata = {
        "operation": as_text(envelope.get("op")),
        "cdc_timestamp": as_long(envelope.get("ts_ms")),
    }
    return {**metadata, **parse_row_image(get_nested_object(envelope, "after"))}


def flat_rows(tables: dict) -> list[dict]:
    return [
        flatten_record(record)
        for record in tables["topic_records"]
        if record["topic"] == TOPIC
    ]


def flat_rows_with_keys(tables: dict) -> list[dict]:
    rows = []
    for record in tables["topic_records"]:
        if record["topic"] == TOPIC:
            row = {**select_fields(record, POSITION_COLUMNS), **flatten_record(record)}
            if row["unid"] is None:
                row["unid"] = as_text(
                    get_nested_object(parse_envelope(record)[0], "before").get("unid")
                )
            rows.append(row)
    return rows


def decode(record: dict) -> dict:
    envelope = parse_envelope(record)[0]
    row = {
        **select_fields(record, POSITION_COLUMNS),
        "op": None,
        "changed_at": None,
        "source_lsn": None,
        **NULL_ROW,
    }
    if envelope is None:
        return {**row, "kind": "tombstone" if record["value"] is None else "unreadable"}
    op = envelope.get("op")
    image = parse_row_image(
        get_nested_object(envelope, "before" if op == "d" else "after")
    )
    if op not in ("c", "u", "r", "d") or image["unid"] is None:
        return {**row, "kind": "incomplete"}
    image |= {name: from_micros(image[name]) for name in TIMESTAMP_COLUMNS}
    captured_ms = as_long(envelope.get("ts_ms"))
    captured_at = None if captured_ms is None else from_micros(captured_ms * 1000)
    return {
        **row,
        **image,
        **(NULL_VALUES if op == "d" else {}),
        "kind": "change",
        "op": op,
        "changed_at": captured_at or record["logged_at"],
        "source_lsn": as_long(get_nested_object(envelope, "source").get("lsn")),
    }


def deduplicate_records(tables: dict, topic: str = TOPIC) -> list[dict]:
    records_by_position = {
        (r["log_offset"], r["partition_no"]): r
        for r in tables["topic_records"]
        if r["topic"] == topic
    }
    return [records_by_position[position] for position in sorted(records_by_position)]


def decoded(tables: dict) -> list[dict]:
    return [decode(record) for record in deduplicate_records(tables)]


def changes(tables: dict) -> list[dict]:
    return [row for row in decoded(tables) if row["kind"] == "change"]


def get_first_deliveries(tables: dict) -> list[dict]:
    seen, first_deliveries = set(), []
    for change in changes(tables):
        dedup_key = (change["unid"], change["op"], change["source_lsn"])
        if change["source_lsn"] is None or dedup_key not in seen:
            first_deliveries.append(change)
        seen.add(dedup_key)
    return first_deliveries


def emitted_changes(tables: dict) -> list[dict]:
    return [
        select_fields(
            c, [*POSITION_COLUMNS, "unid", "op", "source_lsn", "changed_at", "mag"]
        )
        for c in get_first_deliveries(tables)
    ]


def group_changes_by_key(change_rows: list[dict]) -> list[list[dict]]:
    return list(group_by(change_rows, lambda change: change["unid"]).values())


def deciding_changes(tables: dict, until: datetime = datetime.max) -> list[dict]:
    visible_changes = [
        change for change in changes(tables) if change["changed_at"] <= until
    ]
    return [
        select_fields(key_changes[-1], [*ROW_COLUMNS, *POSITION_COLUMNS, "op"])
        for key_changes in group_changes_by_key(visible_changes)
        if key_changes[-1]["op"] != "d"
    ]


def replica(tables: dict) -> list[dict]:
    return [select_fields(change, ROW_COLUMNS) for change in deciding_changes(tables)]


def table_as_of(tables: dict) -> list[dict]:
    return [
        {"as_of": as_of, **select_fields(change, ROW_COLUMNS)}
        for as_of in (datetime(2024, 2, 15), datetime(2024, 4, 1))
        for change in deciding_changes(tables, as_of)
    ]


def history(tables: dict) -> list[dict]:
    rows = []
    for key_changes in group_changes_by_key(get_first_deliveries(tables)):
        pairs = [
            pair
            for pair in zip(key_changes, [*key_changes[1:], None], strict=True)
            if pair[0]["op"] != "d"
        ]
        for version, (change, next_change) in enumerate(pairs, 1):
            validity = {
                "valid_from": change["changed_at"],
                "valid_to": next_change and next_change["changed_at"],
            }
            status = {
                "ended_by": next_change and next_change["op"],
                "is_current": next_change is None,
            }
            rows.append(
                {
                    "version": version,
                    **validity,
                    **status,
                    **select_fields(change, ROW_COLUMNS),
                }
            )
    return rows


def changed_columns(tables: dict) -> list[dict]:
    return [
        {
            **select_fields(new, [*POSITION_COLUMNS, "unid", "changed_at"]),
            "changed_columns": diff_columns(old, new, VALUE_COLUMNS),
            "old_mag": old["mag"],
            "new_mag": new["mag"],
        }
        for key_changes in group_changes_by_key(get_first_deliveries(tables))
        for old, new in zip(key_changes, key_changes[1:], strict=False)
        if new["op"] == "u" and old["op"] != "d"
    ]


def deleted_rows(tables: dict) -> list[dict]:
    rows = []
    for key_changes in group_changes_by_key(get_first_deliveries(tables)):
        for index, change in enumerate(key_changes):
            if change["op"] == "d":
                has_image = index > 0 and key_changes[index - 1]["op"] != "d"
                rows.append(
                    {
                        **select_fields(change, [*POSITION_COLUMNS, "unid"]),
                        **(
                            select_fields(key_changes[index - 1], VALUE_COLUMNS)
                            if has_image
                            else NULL_VALUES
                        ),
                        "deleted_at": change["changed_at"],
                        "has_image": has_image,
                        "came_back": any(
                            later_change["op"] != "d"
                            for later_change in key_changes[index:]
                        ),
                    }
                )
    return rows


def sequence_anomalies(tables: dict) -> list[dict]:
    problems = {
        ("c", True): "create_on_live",
        ("u", False): "update_on_missing",
        ("d", False): "delete_on_missing",
    }
    first_delivery_positions = {
        (c["partition_no"], c["log_offset"]) for c in get_first_deliveries(tables)
    }
    rows, last_op_by_key = [], {}
    for change in changes(tables):
        previous_op = last_op_by_key.get(change["unid"])
        last_op_by_key[change["unid"]] = change["op"]
        problem = problems.get((change["op"], previous_op in ("c", "u", "r")))
        if (
            change["partition_no"],
            change["log_offset"],
        ) not in first_delivery_positions:
            problem = "resent"
        if problem:
            rows.append(
                {
                    **select_fields(change, [*POSITION_COLUMNS, "unid", "op"]),
                    "previous_op": previous_op,
                    "problem": problem,
                }
            )
    return rows


def daily_live_count(tables: dict) -> list[dict]:
    live_keys, counts_by_day = set(), {}
    for change in changes(tables):
        day_counts = counts_by_day.setdefault(
            change["changed_at"].date(), {"added": 0, "revised": 0, "removed": 0}
        )
        if change["op"] == "d":
            day_counts["removed"] += change["unid"] in live_keys
            live_keys.discard(change["unid"])
        else:
            day_counts["revised" if change["unid"] in live_keys else "added"] += 1
            live_keys.add(change["unid"])
    return [
        {
            "change_date": day,
            **counts,
            "live_rows": sum(
                c["added"] - c["removed"]
                for other_day, c in counts_by_day.items()
                if other_day <= day
            ),
        }
        for day, counts in counts_by_day.items()
    ]


def reconcile(tables: dict) -> list[dict]:
    replica_rows = {row["unid"]: row for row in replica(tables)}
    source_rows = {row["unid"]: row for row in tables["earthquakes"]}
    mismatches = [
        (unid, "missing_in_replica", [], "c")
        for unid in source_rows.keys() - replica_rows.keys()
    ]
    mismatches += [
        (unid, "extra_in_replica", [], "d")
        for unid in replica_rows.keys() - source_rows.keys()
    ]
    for unid in replica_rows.keys() & source_rows.keys():
        if columns := diff_columns(
            replica_rows[unid], source_rows[unid], VALUE_COLUMNS
        ):
            mismatches.append((unid, "different", columns, "u"))
    return [
        dict(
            zip(
                ("unid", "status", "differing_columns", "repair_op"),
                mismatch,
                strict=True,
            )
        )
        for mismatch in mismatches
    ]


def health(tables: dict) -> list[dict]:
    rows = []
    partitions = group_by(
        tables["topic_records"], lambda r: (r["topic"], r["partition_no"])
    )
    for (topic, partition_no), landed_rows in partitions.items():
        records = {record["log_offset"]: record for record in landed_rows}
        kind_counts = Counter(
            (decode(r)["kind"], parse_envelope(r)[1]) for r in records.values()
        )
        totals = Counter(kind for kind, _ in kind_counts.elements())
        rows.append(
            {
                "topic": topic,
                "partition_no": partition_no,
                "landed_rows": len(landed_rows),
                "records": len(records),
                "first_offset": min(records),
                "last_offset": max(records),
                "null_keys": sum(record["key"] is None for record in records.values()),
                "changes": totals["change"],
                "tombstones": totals["tombstone"],
                **select_fields(totals, ["unreadable", "incomplete"]),
                "wrapped": kind_counts["change", True],
            }
        )
    return rows


def schema_drift(tables: dict) -> list[dict]:
    findings = []
    for record in deduplicate_records(tables):
        if decode(record)["op"] not in ("c", "u", "r"):
            continue
        after = parse_envelope(record)[0]["after"]
        parsed = parse_row_image(after)
        for name in {*after, *ROW_COLUMNS}:
            if name not in ROW_COLUMNS:
                problem = "unknown"
            elif name not in after:
                problem = "absent"
            else:
                was_coerced = isinstance(parsed[name], str) != isinstance(
                    after[name], str
                )
                was_nulled = after[name] is not None and parsed[name] is None
                problem = "mistyped" if was_coerced or was_nulled else None
            findings.append({"of": (name, problem), "at": record["logged_at"]})
    return [
        {
            "field": name,
            "problem": problem,
            "records": len(rows),
            "first_logged_at": min(row["at"] for row in rows),
            "last_logged_at": max(row["at"] for row in rows),
        }
        for (name, problem), rows in group_by(findings, lambda row: row["of"]).items()
        if problem
    ]


def get_daily_capture_lags(tables: dict) -> dict:
    """Return each day's commit-to-capture lags in milliseconds, sorted ascending."""
    lags = []
    for record in deduplicate_records(tables):
        if decode(record)["op"] in ("c", "u", "d"):
            envelope = parse_envelope(record)[0]
            captured_ms = as_long(envelope.get("ts_ms"))
            committed_ms = as_long(get_nested_object(envelope, "source").get("ts_ms"))
            if None not in (captured_ms, committed_ms):
                lags.append(
                    {
                        "day": record["logged_at"].date(),
                        "lag": captured_ms - committed_ms,
                    }
                )
    return {
        day: sorted(r["lag"] for r in rows)
        for day, rows in group_by(lags, lambda r: r["day"]).items()
    }
