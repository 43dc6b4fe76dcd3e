"""Shared helpers for the brute-force reference implementations."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal

from tremorbook.schemas import ROW_COLUMNS, VALUE_COLUMNS

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
TIMESTAMP_COLUMNS = ("lastupdate", "time", "received_at")
NUMERIC_COLUMNS = ("lat", "lon", "depth", "mag")
NULL_ROW = dict.fromkeys(ROW_COLUMNS)
NULL_VALUES = dict.fromkeys(VALUE_COLUMNS)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def select_fields(row: dict, names: Iterable[str]) -> dict:
    return {name: row[name] for name in names}


def group_by(rows: Iterable[dict], key: Callable[[dict], object]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def micros(timestamp: datetime | None) -> int | None:
    return None if timestamp is None else (timestamp - EPOCH) // MICROSECOND


def from_micros(epoch_micros: int | None) -> datetime | None:
    try:
        return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND
    except OverflowError:
        return None


def to_wire_format(row: dict) -> dict:
    return {
        name: micros(value) if name in TIMESTAMP_COLUMNS else value
        for name, value in row.items()
    }


def parse_object(text: str | bytes) -> dict | None:
    try:
        parsed = json.loads(
            text if isinstance(text, str) else text.decode(), parse_float=Decimal
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def is_number(value: object) -> bool:
    return type(value) in (int, Decimal)


def diff_columns(old: dict, new: dict, columns: Iterable[str]) -> list[str]:
    def is_nan(value: object) -> bool:
        return isinstance(value, float) and math.isnan(value)

    return [
        c
        for c in columns
        if old[c] != new[c] and not (is_nan(old[c]) and is_nan(new[c]))
    ]


def is_located(row: dict) -> bool:
    lat, lon = row["lat"], row["lon"]
    return (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def is_valid(mag: float | None) -> bool:
    return mag is not None and -2 <= mag <= 10 and mag != 0


def distance_km(a: dict, b: dict) -> float:
    """Return the great-circle distance using Vincenty's formula, which the library does not use."""
    lat_a, lat_b, dlon = map(math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"]))
    east = math.cos(lat_b) * math.sin(dlon)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(dlon)
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(dlon)
    return 6371 * math.atan2(math.hypot(east, north), cosine)
