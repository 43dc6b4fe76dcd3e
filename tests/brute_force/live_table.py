"""Reference implementations that apply feed frames and DML statements to one table in order."""

import math
from collections import Counter
from datetime import datetime
from itertools import accumulate

from tests.brute_force import feed
from tests.brute_force.common import (
    NULL_VALUES,
    NUMERIC_COLUMNS,
    group_by,
    micros,
    select_fields,
)
from tremorbook.schemas import ROW_COLUMNS, VALUE_COLUMNS

SAVED_AT = datetime(2024, 7, 1)
CAPTURE_STARTS_AT = datetime(2024, 8, 15)
CAPTURE_RESUMES_AT = datetime(2024, 9, 1)


def to_decoded_values(row: dict) -> dict:
    """Return a row's values after a round trip through a topic, which nulls NaN and infinities."""
    non_finite_columns = (
        c for c in NUMERIC_COLUMNS if row[c] is not None and not math.isfinite(row[c])
    )
    return select_fields(row, VALUE_COLUMNS) | dict.fromkeys(non_finite_columns)


def turns(rows: list[dict], order_column: str, time_column: str) -> dict:
    sorted_rows = sorted(rows, key=lambda row: row[order_column])
    running_max = accumulate((row[time_column] for row in sorted_rows), max)
    return {
        row[order_column]: timestamp
        for row, timestamp in zip(sorted_rows, running_max, strict=True)
    }


def replay_feed_and_edits(tables: dict) -> tuple[dict, list[dict]]:
    """Return the final table by key and every applied write with its after image."""
    effective_frame_times = turns(tables["feed_frames"], "seq", "received_at")
    effective_edit_times = turns(tables["quake_edits"], "edit_id", "issued_at")
    writes = [
        (
            effective_frame_times[e["seq"]],
            0,
            e["seq"],
            "delete" if e["is_delete"] else "upsert",
            e,
        )
        for e in feed.events(tables)
    ] + [
        (
            effective_edit_times[e["edit_id"]],
            1,
            e["edit_id"],
            e["verb"],
            {**e, "received_at": e["issued_at"]},
        )
        for e in tables["quake_edits"]
    ]
    table = {row["unid"]: row for row in tables["earthquakes"]}
    changes = []
    for _, is_edit, write_id, verb, write in sorted(
        writes, key=lambda write: write[:3]
    ):
        unid = write["unid"]
        was_live = unid in table
        if unid is not None and (
            verb == "upsert" or (verb == "insert" and not was_live)
        ):
            table[unid] = select_fields(write, ROW_COLUMNS)
        elif verb == "update" and was_live:
            table[unid] = {**table[unid], "mag": write["mag"]}
        elif verb == "delete" and was_live:
            del table[unid]
        else:
            continue
        op = "d" if verb == "delete" else "u" if was_live else "c"
        writer = {"last_writer": "edit" if is_edit else "feed", "last_id": write_id}
        row = table.get(unid, NULL_VALUES)
        changes.append(
            {"unid": unid, "op": op, "at": write["received_at"], "row": row, **writer}
        )
    return table, changes


def table_with_writers(tables: dict) -> list[dict]:
    table, changes = replay_feed_and_edits(tables)
    null_writer = {"last_writer": None, "last_id": None}
    last_writers = {
        change["unid"]: select_fields(change, null_writer) for change in changes
    }
    return [
        {**row, **last_writers.get(unid, null_writer)} for unid, row in table.items()
    ]


def numbered_changes(tables: dict) -> list[dict]:
    initial_rows = tables["earthquakes"]
    snapshot = [
        {"unid": row["unid"], "op": "r", "at": SAVED_AT, "row": row}
        for row in initial_rows
    ]
    return [
        {"unid": unid, "change_no": change_no, "op": change["op"]}
        | {
            "commit_ms": micros(change["at"]) // 1000,
            **to_decoded_values(change["row"]),
        }
        for unid, history in group_by(
            snapshot + replay_feed_and_edits(tables)[1], lambda c: c["unid"]
        ).items()
        for change_no, change in enumerate(history, 1)
    ]


def late_capture(tables: dict, starts_at: datetime = CAPTURE_STARTS_AT) -> list[dict]:
    later_seqs = (
        f["seq"] for f in tables["feed_frames"] if f["received_at"] >= starts_at
    )
    start_seq = min(later_seqs, default=float("inf"))
    events = feed.events(tables)
    snapshot, _ = feed.apply(
        tables["earthquakes"], [e for e in events if e["seq"] < start_seq]
    )
    table, changes = feed.apply(
        list(snapshot.values()), [e for e in events if e["seq"] >= start_seq]
    )
    by_key = group_by([event for event, _, _ in changes], lambda event: event["unid"])
    return [
        {
            "unid": unid,
            "in_snapshot": unid in snapshot,
            "snapshot_mag": to_decoded_values(snapshot.get(unid, NULL_VALUES))["mag"],
            "snapshot_received_at": snapshot.get(unid, NULL_VALUES)["received_at"],
            "later_changes": len(by_key.get(unid, [])),
            "is_live": unid in table,
            **to_decoded_values(table.get(unid, NULL_VALUES)),
        }
        for unid in {*snapshot, *by_key}
    ]


def frame_deliveries(tables: dict) -> list[dict]:
    table, changes = feed.apply(tables["earthquakes"], feed.events(tables))
    op_by_seq = {event["seq"]: op for event, op, _ in changes}
    return [
        {
            **select_fields(frame, ["seq", "outcome", "unid"]),
            "op": op_by_seq.get(frame["seq"]),
            "records": {None: 0, "d": 2}.get(op_by_seq.get(frame["seq"]), 1),
            "is_live": frame["unid"] in table,
            "final_mag": table.get(frame["unid"], NULL_VALUES)["mag"],
            "final_received_at": table.get(frame["unid"], NULL_VALUES)["received_at"],
        }
        for frame in feed.outcomes(tables)
    ]


def connector_deliveries(
    tables: dict, second_starts_at: datetime = CAPTURE_RESUMES_AT
) -> list[dict]:
    later_seqs = (
        f["seq"] for f in tables["feed_frames"] if f["received_at"] >= second_starts_at
    )
    events, rows = feed.events(tables), []
    for connector, start_seq in {
        "first": -math.inf,
        "second": min(later_seqs, default=math.inf),
    }.items():
        snapshot, _ = feed.apply(
            tables["earthquakes"], [e for e in events if e["seq"] < start_seq]
        )
        table, changes = feed.apply(
            list(snapshot.values()), [e for e in events if e["seq"] >= start_seq]
        )
        op_counts = Counter((event["unid"], op) for event, op, _ in changes)
        rows += [
            {
                "connector": connector,
                "unid": unid,
                "snapshots": int(unid in snapshot),
                **{
                    name: op_counts[unid, name[0]]
                    for name in ("creates", "updates", "deletes")
                },
                "tombstones": op_counts[unid, "d"],
                "is_live": unid in table,
                **to_decoded_values(table.get(unid, NULL_VALUES)),
            }
            for unid in {*snapshot, *(unid for unid, _ in op_counts)}
        ]
    return rows
