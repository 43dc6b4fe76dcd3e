"""Change data capture (CDC) consumer: deserialise record bytes into rows.

A record's value is a JSON envelope with ``before``, ``after``, ``op`` and ``ts_ms``, either at the
top level or nested under ``payload``, depending on the producer's configuration. Both formats are
supported. A field that does not match its column type becomes null without affecting the other
fields, and malformed values never fail the job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tremorbook.functions import json_values as js
from tremorbook.functions import times
from tremorbook.functions.rows import (
    with_pushdown_barrier,
    let,
    literal,
    named_struct,
    quoted,
    struct_type,
)
from tremorbook.operators.staging import add_columns_in_stages
from tremorbook.schemas import EARTHQUAKE_SCHEMA, EARTHQUAKE_TOPIC, PRIMARY_KEY
from tremorbook.session import allow_duplicate_json_keys

RECORD_ID = ("partition_no", "log_offset")
LOG_ORDER = ("log_offset", "partition_no")
IS_MALFORMED = "kind IN ('unreadable', 'incomplete')"

# Maps each envelope field name to its SQL type or to a nested layout.
type Layout = Mapping[str, Layout | str]


def filter_by_topic(records: DataFrame, topic: str = EARTHQUAKE_TOPIC) -> DataFrame:
    """Return the records for one topic."""
    return records.filter(f"topic = {literal(topic)}")


def wire_type(data_type: DataType) -> str:
    """Return the wire type used to serialise a column of this type on a topic."""
    match data_type:
        case StringType() | BooleanType():
            return data_type.simpleString()
        case FractionalType():
            return "double"
        case IntegralType() | DateType() | TimestampType() | TimestampNTZType():
            return "bigint"
    raise TypeError(
        f"Columns of type {data_type.simpleString()} cannot be read from a topic"
    )


def _from_wire_value(value: str, data_type: DataType) -> str:
    match data_type:
        case TimestampNTZType():
            return times.from_epoch_micros(value)
        case TimestampType():
            return f"timestamp_micros({value})"
        case DateType():
            return f"date_from_unix_date(try_cast({value} AS INT))"
    return f"try_cast({value} AS {data_type.simpleString()})"


def _envelope_layout(schema: StructType, key: str) -> Layout:
    row_layout = {field.name: wire_type(field.dataType) for field in schema}
    return {
        "op": "string",
        "ts_ms": "bigint",
        "before": {key: row_layout[key]},
        "after": row_layout,
        "source": {"lsn": "bigint", "ts_ms": "bigint"},
    }


def _layout_to_ddl(layout: Layout | str, leaves: str | None = None) -> str:
    if isinstance(layout, str):
        return leaves or layout
    return struct_type(
        {name: _layout_to_ddl(child, leaves) for name, child in layout.items()}
    )


def _text_fields(layout: Layout | str, path: str) -> list[str]:
    if isinstance(layout, str):
        return [path] if layout == "string" else []
    return [
        f
        for name, child in layout.items()
        for f in _text_fields(child, f"{path}.{quoted(name)}")
    ]


def _cast_to_layout(layout: Layout | str, path: str, non_finite_text: bool) -> str:
    """Build SQL that casts a struct of variants to the layout's types, with null on mismatch."""
    if isinstance(layout, str):
        return js.as_type(path, layout, non_finite_text)
    return named_struct(
        {
            n: _cast_to_layout(child, f"{path}.{quoted(n)}", non_finite_text)
            for n, child in layout.items()
        }
    )


def _parse_as_variants(layout: Layout, non_finite_text: bool, as_sent: bool) -> str:
    """Build SQL for the columns that ``parse_envelopes`` adds, tolerating malformed ``text``."""

    def get_envelope_field(path: str, data_type: str) -> str:
        payload_field = js.get_member(
            "document", f"payload.{path}".rstrip("."), data_type
        )
        return f"IF(is_wrapped, {payload_field}, {js.get_member('document', path, data_type)})"

    bindings = {
        "document": js.parse_document("text"),
        "is_wrapped": f"{js.get_member('document', 'payload', 'struct<>')} IS NOT NULL",
        "members": get_envelope_field("", _layout_to_ddl(layout, leaves="variant")),
    }
    typed_envelope = _cast_to_layout(layout, "members", non_finite_text)
    output_fields = {
        "envelope": f"IF({js.is_object_document('document')}, {typed_envelope}, NULL)",
        "wrapped": "is_wrapped",
    }
    if as_sent:
        output_fields["after_as_sent"] = get_envelope_field(
            "after", "map<string,variant>"
        )
    return let(bindings, named_struct(output_fields))


def parse_envelopes(
    records: DataFrame,
    schema: StructType = EARTHQUAKE_SCHEMA,
    key: str = PRIMARY_KEY,
    *,
    non_finite_text: bool = False,
    as_sent: bool = False,
) -> DataFrame:
    """Add ``envelope``, a struct in wire types, and ``wrapped``, true if it was under ``payload``.

    ``envelope`` is null unless the value is a single JSON object in valid UTF-8. Strings in numeric
    columns become null, except that ``non_finite_text`` parses NaN and the infinities as written by
    ``capture.encode``. ``as_sent`` also adds ``after_as_sent``, all ``after`` fields as variants.
    """
    allow_duplicate_json_keys(records.sparkSession)
    layout = _envelope_layout(schema, key)
    decoded = add_columns_in_stages(
        records, {"text": "try_validate_utf8(string(value))"}
    )
    variant_result = _parse_as_variants(layout, non_finite_text, as_sent)
    if as_sent:
        return decoded.selectExpr(
            *records.columns, with_pushdown_barrier(variant_result)
        )
    unwrapped = named_struct({name: f"root.{name}" for name in layout})
    text_checks = (
        f"{js.is_plain_text(field)} IS NOT FALSE"
        for field in _text_fields(layout, "plain")
    )
    parsed = add_columns_in_stages(
        decoded,
        {
            "parsed": js.parse_struct(
                "text", _layout_to_ddl({"payload": layout, **layout})
            )
        },
        {"root": js.get_strict_value("parsed")},
        {"plain": f"coalesce(root.payload, {unwrapped})"},
        {"is_plain": " AND ".join(["root IS NOT NULL", *text_checks])},
    )
    strict_result = named_struct(
        {"envelope": "plain", "wrapped": "root.payload IS NOT NULL"}
    )
    return parsed.selectExpr(
        *records.columns,
        with_pushdown_barrier(f"IF(is_plain, {strict_result}, {variant_result})"),
    )


def flatten(
    records: DataFrame,
    schema: StructType = EARTHQUAKE_SCHEMA,
    key: str = PRIMARY_KEY,
    *,
    keep: Sequence[str] = (),
    recover_key: bool = False,
    non_finite_text: bool = False,
) -> DataFrame:
    """Flatten each record to ``operation``, ``cdc_timestamp`` and the after image in wire types.

    Tombstones and unreadable values produce all-null rows. A delete has no after image, so even its
    key is null unless ``recover_key`` is set. ``keep`` lists record columns to pass through.
    """
    column_exprs = {name: f"envelope.after.{quoted(name)}" for name in schema.names}
    if recover_key:
        column_exprs[key] = (
            f"coalesce({column_exprs[key]}, envelope.before.{quoted(key)})"
        )
    return parse_envelopes(
        records, schema, key, non_finite_text=non_finite_text
    ).selectExpr(
        *keep,
        "envelope.op AS operation",
        "envelope.ts_ms AS cdc_timestamp",
        *(f"{sql} AS {quoted(name)}" for name, sql in column_exprs.items()),
    )


def classify_envelopes(parsed: DataFrame, key: str = PRIMARY_KEY) -> DataFrame:
    """Add ``kind`` to parsed envelopes: change, tombstone, unreadable or incomplete.

    Changes also get ``op`` and ``changed_key``. A delete's key is read from its before image.
    """
    changed_key = f"""CASE
        WHEN envelope.op IN ('c', 'u', 'r') THEN envelope.after.{quoted(key)}
        WHEN envelope.op = 'd' THEN envelope.before.{quoted(key)}
    END"""
    kind = """CASE
        WHEN value IS NULL THEN 'tombstone'
        WHEN envelope IS NULL THEN 'unreadable'
        WHEN changed_key IS NULL THEN 'incomplete'
        ELSE 'change'
    END"""
    op = "IF(changed_key IS NULL, NULL, envelope.op)"
    return add_columns_in_stages(
        parsed, {"changed_key": changed_key}, {"kind": kind, "op": op}
    )


def decode(
    records: DataFrame, schema: StructType = EARTHQUAKE_SCHEMA, key: str = PRIMARY_KEY
) -> DataFrame:
    """Decode one topic's landed records into typed changes, one output row per input row.

    ``op``, ``changed_at``, ``source_lsn`` and the table's columns are populated only when ``kind``
    is 'change'. Malformed records keep their bytes in ``raw_key`` and ``raw_value``.
    """
    after = {
        f.name: _from_wire_value(f"envelope.after.{quoted(f.name)}", f.dataType)
        for f in schema
    }
    column_exprs = {name: f"IF(op != 'd', {sql}, NULL)" for name, sql in after.items()}
    column_exprs[key] = _from_wire_value("changed_key", schema[key].dataType)
    changed_at = f"coalesce({times.from_epoch_millis('envelope.ts_ms')}, logged_at)"
    raw_records = records.select(*RECORD_ID, "logged_at", "key", "value")
    return classify_envelopes(
        parse_envelopes(raw_records, schema, key), key
    ).selectExpr(
        *RECORD_ID,
        "kind",
        "op",
        f"IF(op IS NULL, NULL, {changed_at}) AS changed_at",
        "IF(op IS NULL, NULL, envelope.source.lsn) AS source_lsn",
        *(f"{sql} AS {quoted(name)}" for name, sql in column_exprs.items()),
        f"IF({IS_MALFORMED}, key, NULL) AS raw_key",
        f"IF({IS_MALFORMED}, value, NULL) AS raw_value",
    )


def select_changes(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that are valid changes."""
    return decoded.filter("kind = 'change'").drop("kind", "raw_key", "raw_value")


def select_malformed(decoded: DataFrame) -> DataFrame:
    """Return the unreadable and incomplete records with their raw bytes."""
    return decoded.filter(IS_MALFORMED).selectExpr(
        *RECORD_ID, "kind", "raw_key AS key", "raw_value AS value"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate a topic's records by partition and offset."""
    return records.dropDuplicates(list(RECORD_ID))
