"""Change data capture (CDC) producer: convert a table and its log to keyed JSON records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from tremorbook.functions import times
from tremorbook.functions.rows import (
    literal,
    named_struct,
    quoted,
    pack_struct,
    unpack_struct,
)
from tremorbook.operators.graphs import resolve_roots
from tremorbook.operators.mutations import CHANGE_FIELDS, to_changes
from tremorbook.operators.ordering import LogOrder, last_seen
from tremorbook.schemas import PRIMARY_KEY, DB_SCHEMA_NAME, TABLE_NAME

_KEEP_NULLS_OPTIONS = "map('ignoreNullFields', 'false')"


def filter_log_by_table(
    log: DataFrame, schema: str = DB_SCHEMA_NAME, table: str = TABLE_NAME
) -> DataFrame:
    """Return the database log entries for one table."""
    return log.filter(
        f"schema_name = {literal(schema)} AND table_name = {literal(table)}"
    )


def route_to_topics(log: DataFrame, include: Sequence[str], prefix: str) -> DataFrame:
    """Filter the log to the included tables and add ``topic`` as ``prefix.schema.table``.

    Each entry of ``include`` is a regular expression that must fully match ``schema.table``.
    """
    qualified_name = "concat(schema_name, '.', table_name)"
    predicates = (
        f"{qualified_name} RLIKE {literal(rf'\A(?:{pattern})\z')}"
        for pattern in include
    )
    return log.filter(" OR ".join(predicates) or "false").selectExpr(
        "*", f"concat({literal(prefix)}, '.', {qualified_name}) AS topic"
    )


def entry_key_sql(key: str = PRIMARY_KEY) -> str:
    """Return a SQL expression for the key of the row affected by a log entry."""
    return f"IF(verb = 'delete', {quoted(f'old_{key}')}, new_row.{quoted(key)})"


def log_to_changes(
    log: DataFrame, key: str = PRIMARY_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert log entries to changes, splitting a key update into a delete and a create.

    Entries with a missing key or an unknown ``verb`` are dropped.
    """
    old_key = quoted(f"old_{key}")
    new_key = f"new_row.{quoted(key)}"
    columns = log.schema["new_row"].dataType.names

    def change_sql(step: int, op: str, changed_key: str) -> str:
        return (
            f"named_struct('step', {step}, 'op', '{op}', 'changed_key', {changed_key})"
        )

    # Step 2 is reserved for the tombstone that follows the delete.
    delete_step = change_sql(1, "d", old_key)
    recreate_step = change_sql(3, "c", new_key)
    steps = f"""CASE
        WHEN verb = 'delete' THEN array({delete_step})
        WHEN verb = 'insert' THEN array({change_sql(1, "c", new_key)})
        WHEN verb = 'update' AND {old_key} != {new_key} THEN array({delete_step}, {recreate_step})
        WHEN verb = 'update' THEN array({change_sql(1, "u", new_key)})
    END"""
    exploded = log.selectExpr("*", f"inline({steps})").filter("changed_key IS NOT NULL")
    rows = exploded.selectExpr(
        "lsn AS position",
        "step",
        "op",
        f"{times.epoch_millis('committed_at')} AS ts_ms",
        f"changed_key AS {quoted(key)}",
        *unpack_struct("new_row", [name for name in columns if name != key]),
        *keep,
    )
    return to_changes(rows, columns, key, op="op", step="step", keep=keep)


def snapshot_to_changes(
    table: DataFrame, taken_at: datetime, key: str = PRIMARY_KEY
) -> DataFrame:
    """Convert each table row to a snapshot read ('r'), ordered before all logged changes."""
    ts_ms = times.epoch_millis(times.timestamp_literal(taken_at))
    return to_changes(
        table, table.columns, key, op="'r'", position="0", step="0", ts_ms=ts_ms
    )


def _to_wire_value(value: str, data_type: DataType) -> str:
    match data_type:
        case DecimalType():
            return f"double({value})"
        case DateType():
            return f"unix_date({value})"
        case TimestampNTZType():
            return times.epoch_micros(value)
        case TimestampType():
            return f"unix_micros({value})"
    return value


def to_wire_types(table: DataFrame) -> DataFrame:
    """Convert a table's columns to the wire types used on a topic.

    Decimals become doubles, dates become epoch days, and timestamps become epoch microseconds.
    """
    return table.selectExpr(
        *(
            f"{_to_wire_value(quoted(f.name), f.dataType)} AS {quoted(f.name)}"
            for f in table.schema
        )
    )


def encode(
    changes: DataFrame,
    topic: str | None = None,
    key: str = PRIMARY_KEY,
    *,
    wrapped: bool = False,
    with_source: bool = False,
) -> DataFrame:
    """Serialise changes to records: ``topic``, binary ``key``/``value``, ``position``, ``step``.

    The value is the envelope ``{"before", "after", "op", "ts_ms"}`` with explicit nulls. Unless
    ``changes`` has a ``before`` column, only deletes have a before image, containing just the key.
    ``wrapped`` nests the envelope under ``payload``. ``with_source`` adds the commit time as
    ``source.ts_ms`` and the ``lsn`` column (falling back to ``position``) as ``source.lsn``, which
    consumers use to deduplicate resent changes. If ``topic`` is not given, ``changes`` must have a
    ``topic`` column.
    """
    metadata_columns = {*CHANGE_FIELDS, "topic", "before", "lsn"}
    fields = [field for field in changes.schema if field.name not in metadata_columns]

    def row_image_sql(prefix: str) -> str:
        return named_struct(
            {
                f.name: _to_wire_value(prefix + quoted(f.name), f.dataType)
                for f in fields
            }
        )

    if "before" in changes.columns:
        before = f"IF(before IS NULL, NULL, {row_image_sql('before.')})"
    else:
        before = f"IF(op = 'd', {row_image_sql('')}, NULL)"
    envelope_fields = {
        "before": before,
        "after": f"IF(op = 'd', NULL, {row_image_sql('')})",
    }
    if with_source:
        lsn = "lsn" if "lsn" in changes.columns else "position"
        envelope_fields["source"] = named_struct({"ts_ms": "ts_ms", "lsn": lsn})
    envelope = named_struct({**envelope_fields, "op": "op", "ts_ms": "ts_ms"})
    if wrapped:
        envelope = named_struct({"payload": envelope})
    return changes.selectExpr(
        "topic" if topic is None else f"{literal(topic)} AS topic",
        f"binary(to_json({pack_struct([key])}, {_KEEP_NULLS_OPTIONS})) AS key",
        f"binary(to_json({envelope}, {_KEEP_NULLS_OPTIONS})) AS value",
        "position",
        "step",
        "op",
    )


def with_tombstones(records: DataFrame) -> DataFrame:
    """Add a tombstone (same key, null value) after each delete record.

    Log compaction only removes a key permanently if its last record is a tombstone.
    """
    # Keep the value out of the generator so that queries reading only positions skip encoding.
    exploded = records.selectExpr(
        "*", "explode(IF(op = 'd', array(0, 1), array(0))) AS later"
    )
    return exploded.selectExpr(
        "topic",
        "key",
        "IF(later = 0, value, NULL) AS value",
        "position",
        "step + later AS step",
    )


def topic_records(
    changes: DataFrame, topic: str | None = None, key: str = PRIMARY_KEY
) -> DataFrame:
    """Build the records to publish: unwrapped envelopes with source metadata, plus tombstones."""
    return with_tombstones(encode(changes, topic, key, with_source=True))


def compute_net_changes(log: DataFrame, key: str = PRIMARY_KEY) -> DataFrame:
    """Return one net change per key and day, omitting keys created and then deleted that day."""
    value_columns = [
        name for name in log.schema["new_row"].dataType.names if name != key
    ]
    daily_changes = (
        log_to_changes(log, key, keep=["committed_at"])
        .groupBy(expr("date(committed_at) AS commit_date"), key)
        .agg(
            expr("min_by(op != 'c', position) AS existed"),
            expr("max_by(op != 'd', position) AS remains"),
            expr("count(*) AS changes"),
            expr("max(position) AS last_lsn"),
            expr(f"max_by({pack_struct(value_columns)}, position) AS last_row"),
        )
    )
    return daily_changes.filter("existed OR remains").selectExpr(
        "commit_date",
        quoted(key),
        "CASE WHEN NOT remains THEN 'd' WHEN existed THEN 'u' ELSE 'c' END AS op",
        "changes",
        "last_lsn",
        *unpack_struct("last_row", value_columns),
    )


def key_lineage(log: DataFrame) -> DataFrame:
    """Resolve each key update to the row's final key, following rename chains of any length."""
    renames = log.filter("verb = 'update' AND old_unid != new_row.unid").selectExpr(
        "lsn", "old_unid", "new_row.unid AS new_unid"
    )
    # Unpivot to one row per old and new key. A rename's successor is the next rename whose old key
    # matches its new key.
    key_events = renames.selectExpr(
        "*", "stack(2, old_unid, true, new_unid, false) AS (unid, is_leaving)"
    )
    successors = LogOrder.of(renames, "lsn").scan(
        key_events,
        ["unid"],
        running={"successor": last_seen("IF(is_leaving, lsn, NULL)")},
        backwards=True,
    )
    edges = successors.filter("NOT is_leaving").selectExpr(
        "lsn", "old_unid", "new_unid", "successor", "new_unid AS final_unid"
    )
    return resolve_roots(edges, "lsn", "successor", inherit=["final_unid"]).selectExpr(
        "lsn",
        "old_unid",
        "new_unid",
        "final_unid",
        "root AS final_lsn",
        "hops + 1 AS hops",
    )
