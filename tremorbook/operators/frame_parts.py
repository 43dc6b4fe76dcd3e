"""Parse feed frames into typed columns.

A frame is JSON of the form ``{"action", "data": {"geometry": {"coordinates"}, "properties"}}``.
A *plain* frame has every field with its expected type and takes the fast path, a fixed-schema
parse. Any other frame falls back to field-by-field variant parsing, which produces the same
columns and also reports validation errors.
"""

from pyspark.sql import DataFrame

from tremorbook.functions import json_values as js
from tremorbook.functions import times
from tremorbook.functions.rows import (
    with_pushdown_barrier,
    let,
    literal,
    named_struct,
    struct_type,
)
from tremorbook.functions.seismic import UNKNOWN_TEXT
from tremorbook.operators.staging import add_columns_in_stages
from tremorbook.session import allow_duplicate_json_keys

TEXT_PROPERTIES = (
    "unid",
    "source_id",
    "source_catalog",
    "flynn_region",
    "evtype",
    "auth",
    "magtype",
)
TIME_PROPERTIES = ("time", "lastupdate")
PROPERTIES = (*TEXT_PROPERTIES, *TIME_PROPERTIES, "mag")
COORDINATES = ("lon", "lat", "z")
UNKNOWN_ACTION = "unknown"

_PLAIN_FRAME_SCHEMA = struct_type(
    {
        "action": "string",
        "data": struct_type(
            {
                "geometry": "struct<coordinates: array<double>>",
                "properties": struct_type(
                    {**dict.fromkeys(PROPERTIES, "string"), "mag": "double"}
                ),
            }
        ),
    }
)

_VARIANT_COLUMNS = {
    "document": js.parse_document("frame"),
    "verb": js.get_member("document", "action"),
    "sent": js.get_member(
        "document", "data.properties", struct_type(dict.fromkeys(PROPERTIES, "variant"))
    ),
    "point": js.get_member("document", "data.geometry.coordinates", "array<variant>"),
}


def _plain_field_exprs() -> tuple[dict[str, str], str]:
    """Return SQL for the fields of the ``plain`` struct, and the condition for using them."""
    properties = "plain.data.properties"
    coordinates = "plain.data.geometry.coordinates"
    text_fields = {
        "action": "plain.action",
        **{name: f"{properties}.{name}" for name in TEXT_PROPERTIES},
    }
    time_fields = {f"{name}_text": f"{properties}.{name}" for name in TIME_PROPERTIES}
    numeric_fields = {
        name: f"get({coordinates}, {index})" for index, name in enumerate(COORDINATES)
    }
    numeric_fields["mag"] = f"{properties}.mag"
    conditions = [
        *(js.is_plain_text(expr) for expr in (text_fields | time_fields).values()),
        *(f"{expr} IS NOT NULL" for expr in numeric_fields.values()),
        # JSON numbers are also coerced to strings, so check for the two dashes of an ISO date.
        *(
            f"substr({expr}, {pos}, 1) = '-'"
            for expr in time_fields.values()
            for pos in (5, 8)
        ),
    ]
    return {
        **text_fields,
        **time_fields,
        **numeric_fields,
        "position_status": "'ok'",
    }, " AND ".join(conditions)


def _has_invalid_shape(path: str, expected_type: str = "struct<>") -> str:
    is_present = f"{js.get_member('document', path)} IS NOT NULL"
    return (
        f"({js.get_member('document', path, expected_type)} IS NULL AND {is_present})"
    )


def _is_invalid_text(value: str) -> str:
    return js.is_kind(value, js.BOOLEAN, js.ARRAY, js.OBJECT)


def _is_invalid_number(value: str) -> str:
    return f"NOT ({js.is_kind(value, js.NULL, *js.NUMERIC_KINDS)} OR {js.is_numeric_string(value)})"


def _text_or_default(value: str, path: str, default: str) -> str:
    """Cast a field to string, using ``default`` only if it is missing. Explicit nulls stay null.

    Variants round long numbers, so numeric values are read from the fixed-schema parse at ``path``.
    """
    number_text = f"IF({js.is_kind(value, *js.NUMERIC_KINDS)}, {js.get_partial_value('parsed')}.{path}, NULL)"
    text = f"coalesce({number_text}, {js.try_cast_value(value, 'string')})"
    return f"IF({value} IS NULL, {literal(default)}, {text})"


def _number_or_zero(value: str) -> str:
    return f"IF({value} IS NULL, 0D, {js.try_cast_value(value, 'double')})"


def _variant_field_exprs() -> dict[str, str]:
    """Return SQL over ``_VARIANT_COLUMNS`` that extracts and validates the fields of any frame."""
    lon, lat, z = (f"get(point, {index})" for index in range(3))
    text_fields = {name: f"sent.{name}" for name in TEXT_PROPERTIES}
    numeric_fields = {"lon": lon, "lat": lat, "z": z, "mag": "sent.mag"}
    invalid_conditions = [
        _is_invalid_number("sent.mag"),
        *map(_is_invalid_text, ["verb", *text_fields.values()]),
    ]
    field_exprs = {
        "flaw": f"""CASE
            WHEN NOT {js.is_object_document("document")} THEN 'json'
            WHEN sent.unid IS NOT NULL THEN NULL
            WHEN {_has_invalid_shape("data")} THEN 'shape'
            WHEN {js.is_blank(js.get_member("document", "data.properties"))} THEN 'no_properties'
            WHEN sent IS NULL THEN 'shape'
        END""",
        "position_status": f"""CASE
            WHEN {_has_invalid_shape("data.geometry")} THEN 'bad_shape'
            WHEN {_has_invalid_shape("data.geometry.coordinates", "array<variant>")} THEN 'bad_shape'
            WHEN NOT {js.is_kind(z, *js.NUMERIC_KINDS)} THEN 'bad_shape'
            WHEN {_is_invalid_number(lon)} OR {_is_invalid_number(lat)} THEN 'bad_value'
            ELSE 'ok'
        END""",
        "has_unfit_key": _is_invalid_text("sent.unid"),
        "has_unfit_value": " OR ".join(invalid_conditions),
        "action": _text_or_default("verb", "action", UNKNOWN_ACTION),
        **{
            name: _text_or_default(value, f"data.properties.{name}", UNKNOWN_TEXT)
            for name, value in text_fields.items()
        },
        **{name: _number_or_zero(value) for name, value in numeric_fields.items()},
    }
    for name in TIME_PROPERTIES:
        value = f"sent.{name}"
        text = js.try_cast_value(value, "string")
        millis = js.try_cast_value(value, "decimal(18,3)")
        is_number = js.is_kind(value, js.BOOLEAN, *js.NUMERIC_KINDS)
        field_exprs[f"{name}_text"] = (
            f"IF({js.is_kind(value, js.STRING)}, {text}, NULL)"
        )
        field_exprs[f"{name}_is_number"] = is_number
        field_exprs[f"{name}_millis"] = f"IF({is_number}, {millis}, NULL)"
    return field_exprs


def is_epoch_text(time: str) -> str:
    """Return a SQL predicate for whether the timestamp field ``time`` was a 13-digit string."""
    return rf"{time}_text RLIKE r'\A[0-9]{{13}}\z'"


def _parse_timestamps(df: DataFrame, epoch_text: bool) -> DataFrame:
    format_exprs = {}
    micros_exprs = {}
    timestamp_exprs = {}
    for name in TIME_PROPERTIES:
        text_col, format_col, local_col, micros_col = (
            f"{name}_{suffix}" for suffix in ("text", "claim", "local", "us")
        )
        is_epoch = f"{name}_is_number" + (
            f" OR {is_epoch_text(name)}" if epoch_text else ""
        )
        format_exprs[format_col] = (
            f"IF({is_epoch}, 'epoch', IF({text_col} IS NULL, 'none', 'iso'))"
        )
        format_exprs[local_col] = times.iso_local_part(text_col)
        epoch_micros = f"coalesce(bigint({name}_millis * 1000), try_cast({text_col} AS BIGINT) * 1000)"
        micros_exprs[micros_col] = (
            f"IF({format_col} = 'epoch', {epoch_micros}, {times.iso_to_epoch_micros(text_col, local_col)})"
        )
        timestamp = timestamp_exprs[name] = times.from_epoch_micros(micros_col)
        timestamp_exprs[f"{name}_form"] = (
            f"IF({format_col} != 'none' AND {timestamp} IS NULL, 'invalid', {format_col})"
        )
    return add_columns_in_stages(df, format_exprs, micros_exprs, timestamp_exprs)


def parse_frames(frames: DataFrame, epoch_text: bool = False) -> DataFrame:
    """Add each frame's parsed fields, with defaults for missing ones, and validation columns.

    - ``action``, the properties and the coordinates, with both timestamps in UTC;
    - ``flaw``: why the frame contains no event (json, shape or no_properties), otherwise null;
    - ``position_status``: ok, bad_shape or bad_value;
    - ``time_form`` and ``lastupdate_form``: epoch, iso, none or invalid;
    - ``has_unfit_key`` and ``has_unfit_value``: true if a field is invalid for its column type.

    With ``epoch_text``, timestamps sent as 13-digit strings are parsed as epoch milliseconds.
    """
    allow_duplicate_json_keys(frames.sparkSession)
    variant_exprs = _variant_field_exprs()
    plain_exprs, is_plain = _plain_field_exprs()
    parsed = add_columns_in_stages(
        frames,
        {"parsed": js.parse_struct("frame", _PLAIN_FRAME_SCHEMA)},
        {"plain": js.get_strict_value("parsed")},
        {"is_plain": is_plain},
    )
    fast_path = named_struct({**dict.fromkeys(variant_exprs, "NULL"), **plain_exprs})
    fallback = let(_VARIANT_COLUMNS, named_struct(variant_exprs))
    extracted = parsed.selectExpr(
        *frames.columns, with_pushdown_barrier(f"IF(is_plain, {fast_path}, {fallback})")
    )
    return _parse_timestamps(extracted, epoch_text)
