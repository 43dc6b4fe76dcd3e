"""Reference implementations for port index downloads and snapshots, using Python's csv module."""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force.common import (
    NUMBER_PATTERN,
    diff_columns,
    group_by,
    select_fields,
)
from tremorbook.schemas import PORT_HEADERS

FEATURES = [name for name in PORT_HEADERS if name != "port_no"]


def split(line: str) -> list[str] | None:
    """Parse a CSV line into fields. Return None if an unclosed quote consumes the next record."""
    records = list(csv.reader(io.StringIO(f"{line}\nend", newline="")))
    return records[0] if records[1:] == [["end"]] else None


def validate_downloads(tables: dict) -> list[dict]:
    """Return the downloads in run order, each with its status, column names and parsed rows."""
    lines_by_download = group_by(tables["port_lines"], lambda line: line["download_id"])
    validated = []
    for run in sorted(
        tables["port_downloads"], key=lambda run: (run["run_at"], run["download_id"])
    ):
        rows = [
            split(line["line"])
            for line in lines_by_download[run["download_id"]]
            if line["line"]
        ]
        columns = split((run["header"] or "").removeprefix("\ufeff"))
        if run["http_status"] is None or 400 <= run["http_status"] <= 599:
            status = "http_error"
        elif not run["header"] or not rows:
            status = "empty"
        elif any(row is None or len(row) > len(columns) for row in rows):
            status = "malformed"
        else:
            status = "saved"
        month = run["run_at"].date().replace(day=1)
        validated.append(
            {
                **run,
                "status": status,
                "names": columns,
                "rows": rows,
                "snapshot_month": month,
            }
        )
    return validated


def get_saved_downloads(tables: dict) -> list[dict]:
    return [run for run in validate_downloads(tables) if run["status"] == "saved"]


def download_report(tables: dict) -> list[dict]:
    latest_by_month = {
        run["snapshot_month"]: run["download_id"] for run in get_saved_downloads(tables)
    }
    return [
        {
            **select_fields(run, ["download_id", "status", "snapshot_month"]),
            "file_name": f"ports_{run['snapshot_month']}.csv",
            "row_count": len(run["rows"]) if run["status"] == "saved" else None,
            "is_current": run["download_id"] in latest_by_month.values(),
        }
        for run in validate_downloads(tables)
    ]


def column_profile(tables: dict) -> list[dict]:
    rows, previous_columns = [], None
    for run in get_saved_downloads(tables):
        for index, name in enumerate(run["names"]):
            values = [
                row[index] for row in run["rows"] if index < len(row) and row[index]
            ]
            patterns = {
                "empty": "",
                "bigint": "[+-]?[0-9]{1,18}",
                "double": NUMBER_PATTERN,
            }
            matching_types = (
                dtype
                for dtype, p in patterns.items()
                if all(re.fullmatch(p, v) for v in values)
            )
            rows.append(
                {
                    "download_id": run["download_id"],
                    "column_no": index + 1,
                    "column_name": name,
                    "inferred_type": next(matching_types, "string"),
                    "null_count": len(run["rows"]) - len(values),
                    "distinct_count": len(set(values)),
                    "is_new": previous_columns is not None
                    and name not in previous_columns,
                }
            )
        previous_columns = run["names"]
    return rows


def cast_field(name: str, text: str) -> object:
    bits = {"port_no": 63, "berths": 31}
    if name in bits:
        is_valid_int = (
            re.fullmatch("[+-]?[0-9]+", text)
            and -(2 ** bits[name]) <= int(text) < 2 ** bits[name]
        )
        return int(text) if is_valid_int else None
    if name in ("lat", "lon"):
        return float(text) if re.fullmatch(NUMBER_PATTERN, text) else None
    if name == "channel_depth_m":
        if not re.fullmatch(NUMBER_PATTERN, text):
            return None
        depth = Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return depth if abs(depth) < 1000 else None
    return text or None


def store_after_downloads(tables: dict) -> list[dict]:
    existing_rows = [
        {
            name: None if row[name] == "" else row[name]
            for name in ["snapshot_month", *PORT_HEADERS]
        }
        for row in tables["port_snapshots"]
    ]
    partitions = group_by(existing_rows, lambda row: row["snapshot_month"])
    for run in get_saved_downloads(tables):
        raw_rows = [dict(zip(run["names"], row, strict=False)) for row in run["rows"]]
        partitions[run["snapshot_month"]] = [
            {"snapshot_month": run["snapshot_month"]}
            | {
                name: cast_field(name, row.get(header, ""))
                for name, header in PORT_HEADERS.items()
            }
            for row in raw_rows
        ]
    return [row for rows in partitions.values() for row in rows]


def build_monthly_indexes(tables: dict) -> list[tuple]:
    """Return (month, ports keyed by port number) for each snapshot, in chronological order."""
    by_month = {}
    for row in sorted(tables["port_snapshots"], key=lambda row: row["row_id"]):
        by_month.setdefault(row["snapshot_month"], {})[row["port_no"]] = row
    return [
        (
            m,
            {
                port_no: row
                for port_no, row in by_month[m].items()
                if port_no is not None
            },
        )
        for m in sorted(by_month)
    ]


def snapshot_diff(tables: dict) -> list[dict]:
    rows, indexes = [], build_monthly_indexes(tables)
    for (previous_month, old), (month, new) in zip(indexes, indexes[1:], strict=False):
        for port_no in {*old, *new}:
            op = "c" if port_no not in old else "d" if port_no not in new else "u"
            changed_columns = (
                diff_columns(old[port_no], new[port_no], FEATURES) if op == "u" else []
            )
            if changed_columns or op != "u":
                name = (new.get(port_no) or old[port_no])["port_name"]
                metadata = {
                    "snapshot_month": month,
                    "port_no": port_no,
                    "previous_month": previous_month,
                }
                rows.append(
                    {
                        **metadata,
                        "op": op,
                        "changed_columns": changed_columns,
                        "port_name": name,
                    }
                )
    return rows


def port_versions(tables: dict) -> list[dict]:
    versions, open_versions = [], {}
    for month, index in build_monthly_indexes(tables):
        for port_no, version in list(open_versions.items()):
            if port_no not in index or diff_columns(version, index[port_no], FEATURES):
                open_versions.pop(port_no)["valid_to"] = month
        for port_no, row in index.items():
            if port_no not in open_versions:
                open_versions[port_no] = {
                    "valid_from": month,
                    "valid_to": None,
                    "months": 0,
                    **select_fields(row, PORT_HEADERS),
                }
                versions.append(open_versions[port_no])
            open_versions[port_no]["months"] += 1
    return versions
