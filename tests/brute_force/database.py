"""Reference implementations that replay DML statements and the database change log in order."""

from statistics import fmean

from tests.brute_force.common import (
    NULL_VALUES,
    group_by,
    is_valid,
    micros,
    to_wire_format,
    select_fields,
)
from tremorbook.schemas import ROW_COLUMNS, VALUE_COLUMNS

SNAPSHOT_TS_MS = 1719792000000


def run_statements(
    initial_rows: list[dict], statements: list[dict]
) -> tuple[list, list, list]:
    """Apply the statements and return the final rows, the changes and the rejected statements."""
    table = {row["unid"]: row for row in initial_rows}
    changes = []
    rejected = []
    for edit in sorted(statements, key=lambda edit: edit["edit_id"]):
        unid, verb = edit["unid"], edit["verb"]
        is_live = unid in table
        if verb in ("insert", "upsert") and (
            unid is None or (is_live and verb == "insert")
        ):
            rejected.append(
                {
                    "edit_id": edit["edit_id"],
                    "reason": "duplicate_key" if is_live else "null_key",
                }
            )
            continue
        if verb in ("insert", "upsert"):
            table[unid] = select_fields(
                {**edit, "received_at": edit["issued_at"]}, ROW_COLUMNS
            )
        elif verb == "update" and is_live:
            table[unid] = {**table[unid], "mag": edit["mag"]}
        elif verb == "delete" and is_live:
            del table[unid]
        else:
            continue
        op = "d" if verb == "delete" else "u" if is_live else "c"
        metadata = {
            "edit_id": edit["edit_id"],
            "op": op,
            "ts_ms": micros(edit["issued_at"]) // 1000,
        }
        changes.append({**metadata, "unid": unid, **table.get(unid, NULL_VALUES)})
    return list(table.values()), changes, rejected


def table_after_statements(tables: dict) -> list[dict]:
    return run_statements(tables["earthquakes"], tables["quake_edits"])[0]


def statement_changes(tables: dict) -> list[dict]:
    return run_statements(tables["earthquakes"], tables["quake_edits"])[1]


def get_log_entries(tables: dict) -> list[dict]:
    quake_entries = (
        e
        for e in tables["row_changes"]
        if (e["schema_name"], e["table_name"]) == ("public", "earthquakes")
    )
    return sorted(quake_entries, key=lambda entry: entry["lsn"])


def get_entry_changes(entry: dict) -> list[tuple[str, str]]:
    """Return the (op, key) pair for each change that a log entry produces."""
    verb = entry["verb"]
    old_key = entry["old_unid"]
    new_key = (entry["new_row"] or {}).get("unid")
    if verb == "delete" and old_key is not None:
        return [("d", old_key)]
    if verb not in ("insert", "update") or new_key is None:
        return []
    if verb == "insert":
        return [("c", new_key)]
    return (
        [("u", new_key)]
        if old_key in (None, new_key)
        else [("d", old_key), ("c", new_key)]
    )


def captured_records(tables: dict) -> list[dict]:
    defaults = {
        "topic": "cdc.public.earthquakes",
        "op": None,
        "ts_ms": None,
        "before_unid": None,
        **NULL_VALUES,
    }
    rows = [
        {
            **defaults,
            **to_wire_format(row),
            "lsn": 0,
            "step": 0,
            "op": "r",
            "ts_ms": SNAPSHOT_TS_MS,
        }
        for row in tables["earthquakes"]
    ]
    for entry in get_log_entries(tables):
        records = []
        for op, unid in get_entry_changes(entry):
            metadata = {
                "op": op,
                "unid": unid,
                "ts_ms": micros(entry["committed_at"]) // 1000,
            }
            if op == "d":
                records += [{**metadata, "before_unid": unid}, {"unid": unid}]
            else:
                records.append({**metadata, **to_wire_format(entry["new_row"])})
        rows += [
            {**defaults, **r, "lsn": entry["lsn"], "step": step}
            for step, r in enumerate(records, 1)
        ]
    return rows


def net_changes(tables: dict) -> list[dict]:
    changes = [
        {**e, "op": op, "unid": unid}
        for e in get_log_entries(tables)
        for op, unid in get_entry_changes(e)
    ]
    net_ops = {(True, True): "u", (False, True): "c", (True, False): "d"}
    rows = []
    by_day_and_key = group_by(
        changes, lambda change: (change["committed_at"].date(), change["unid"])
    )
    for (day, unid), group in by_day_and_key.items():
        if op := net_ops.get((group[0]["op"] != "c", group[-1]["op"] != "d")):
            values = (
                NULL_VALUES
                if op == "d"
                else select_fields(group[-1]["new_row"], VALUE_COLUMNS)
            )
            metadata = {"commit_date": day, "unid": unid, "op": op}
            rows.append(
                {
                    **metadata,
                    "changes": len(group),
                    "last_lsn": group[-1]["lsn"],
                    **values,
                }
            )
    return rows


def region_totals(tables: dict) -> list[dict]:
    table = {row["unid"]: row for row in tables["earthquakes"]}
    for entry in get_log_entries(tables):
        for op, unid in get_entry_changes(entry):
            table.pop(unid, None)
            if op != "d":
                table[unid] = entry["new_row"]
    rows = []
    by_region = group_by(
        table.values(),
        lambda r: "N/A" if r["flynn_region"] is None else r["flynn_region"],
    )
    for region, quakes in by_region.items():
        mags = [quake["mag"] for quake in quakes if is_valid(quake["mag"])]
        stats = {
            "mean_mag": fmean(mags) if mags else None,
            "max_mag": max(mags, default=None),
        }
        rows.append({"region": region, "quakes": len(quakes), **stats})
    return rows


def get_first_reports(tables: dict) -> list[dict]:
    reports = {}
    for entry in get_log_entries(tables):
        after = entry["new_row"] or {"unid": None}
        if entry["verb"] == "insert" and after["unid"] is not None:
            report = {
                "unid": after["unid"],
                "at": entry["committed_at"],
                "first_mag": after["mag"],
            }
            reports.setdefault(
                after["unid"], {**report, "final_mag": None, "retracted": False}
            )
        elif entry["verb"] == "update" and after["unid"] in reports:
            reports[after["unid"]]["final_mag"] = after["mag"]
        elif entry["verb"] == "delete" and entry["old_unid"] in reports:
            reports[entry["old_unid"]]["retracted"] = True
    return list(reports.values())
