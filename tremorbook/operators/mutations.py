"""Compute the changes that inserts, upserts, updates and deletes make to a keyed table.

Every operator returns the *changes* that take effect, one row per change:

- ``position`` and ``step``: the order of the change in the log;
- ``op``: 'c' if the key did not exist, 'u' if it did, 'd' for a delete ('r' in a snapshot);
- ``ts_ms``: the time of the change, in epoch milliseconds;
- the table's columns after the change, all null except the key for a delete.

``apply_changes`` builds the new table and ``capture.encode`` builds topic records from the same
changes, which keeps the two consistent. *Statements* are rows with ``edit_id`` (their order),
``issued_at``, ``verb`` and the table's columns, except for the timestamp column (``stamp``), which
is populated from ``issued_at``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tremorbook.functions import times
from tremorbook.functions.rows import quoted, pack_struct, unpack_struct
from tremorbook.operators.ordering import (
    LogOrder,
    earliest_per_key,
    last_seen,
    latest_per_key,
)
from tremorbook.schemas import (
    INT,
    PRIMARY_KEY,
    LONG,
    TEXT,
    get_field_types,
    build_schema,
)

CHANGE_FIELDS = {"position": LONG, "step": INT, "op": TEXT, "ts_ms": LONG}
TIMESTAMP_COLUMN = "received_at"

_MIN_POSITION = -(2**63)


class PrimaryKeyViolation(ValueError):
    """Raised when a statement would produce a null or duplicate primary key."""


def change_schema(table: StructType) -> StructType:
    """Return the schema of a table's change records."""
    return build_schema(**CHANGE_FIELDS, **get_field_types(table))


def to_changes(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    *,
    op: str,
    position: str = "position",
    step: str = "1",
    ts_ms: str = "ts_ms",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows to change records. The keyword arguments are SQL expressions over ``rows``."""
    column_exprs = (
        (
            quoted(name)
            if name == key
            else f"IF({op} = 'd', NULL, {quoted(name)}) AS {quoted(name)}"
        )
        for name in columns
    )
    return rows.selectExpr(
        f"bigint({position}) AS position",
        f"int({step}) AS step",
        f"{op} AS op",
        f"bigint({ts_ms}) AS ts_ms",
        *column_exprs,
        *keep,
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: str = PRIMARY_KEY
) -> DataFrame:
    """Merge changes into the table. The latest change for each key upserts or deletes its row."""
    latest_changes = latest_per_key(changes, [key], ["position", "step"])
    unchanged = table.join(latest_changes, key, "left_anti").select(*table.columns)
    return unchanged.unionByName(
        latest_changes.filter("op != 'd'").select(*table.columns)
    )


def _prepare_keyed_statements(
    statements: DataFrame, table: DataFrame, key: str, stamp: str | None
) -> DataFrame:
    """Drop statements with a null key and cast the rest to the table's schema."""
    column_exprs = []
    for field in table.schema:
        source_col = "issued_at" if field.name == stamp else field.name
        value = quoted(source_col) if source_col in statements.columns else "NULL"
        column_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return statements.filter(f"{quoted(key)} IS NOT NULL").selectExpr(
        "edit_id AS position",
        f"{times.epoch_millis('issued_at')} AS ts_ms",
        "verb",
        *column_exprs,
    )


def insert(
    table: DataFrame,
    statements: DataFrame,
    key: str = PRIMARY_KEY,
    stamp: str | None = TIMESTAMP_COLUMN,
) -> DataFrame:
    """Return the changes made by inserts, using the earliest statement for each new key."""
    earliest = earliest_per_key(
        _prepare_keyed_statements(statements, table, key, stamp), [key], ["position"]
    )
    return to_changes(
        earliest.join(table, key, "left_anti"), table.columns, key, op="'c'"
    )


def upsert(
    table: DataFrame,
    statements: DataFrame,
    key: str = PRIMARY_KEY,
    stamp: str = TIMESTAMP_COLUMN,
) -> DataFrame:
    """Return the net changes made by upserts. Each key's latest statement supplies the full row."""
    latest = latest_per_key(
        _prepare_keyed_statements(statements, table, key, stamp), [key], ["position"]
    )
    joined = latest.join(table.selectExpr(quoted(key), "true AS was_live"), key, "left")
    return to_changes(joined, table.columns, key, op="IF(was_live, 'u', 'c')")


def delete_keys(
    table: DataFrame, statements: DataFrame, key: str = PRIMARY_KEY
) -> DataFrame:
    """Return the changes made by deleting by key. Unknown and null keys are ignored."""
    deletes = statements.select("edit_id", "issued_at", "verb", key)
    earliest = earliest_per_key(
        _prepare_keyed_statements(deletes, table, key, TIMESTAMP_COLUMN),
        [key],
        ["position"],
    )
    return to_changes(
        earliest.join(table, key, "left_semi"), table.columns, key, op="'d'"
    )


def _statement_header(position: int, at: datetime) -> dict[str, str]:
    return {
        "position": str(position),
        "ts_ms": times.epoch_millis(times.timestamp_literal(at)),
    }


def delete_where(
    table: DataFrame,
    condition: Column,
    position: int,
    at: datetime,
    key: str = PRIMARY_KEY,
) -> DataFrame:
    """Return the changes made by deleting rows that match ``condition``. Null is not a match."""
    header = _statement_header(position, at)
    return to_changes(table.filter(condition), table.columns, key, op="'d'", **header)


def update_where(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    position: int,
    at: datetime,
    key: str = PRIMARY_KEY,
) -> DataFrame:
    """Return the changes made by updating rows that match ``condition``.

    All assignments are evaluated against the original row. A key change is emitted as a delete
    followed by a create. Raises ``PrimaryKeyViolation`` if the new keys are null or not unique.
    """
    field_types = get_field_types(table.schema)
    if unknown_cols := set(assignments) - set(field_types):
        raise ValueError(f"The table has no column {', '.join(sorted(unknown_cols))}")
    header = _statement_header(position, at)
    typed_assignments = {
        name: value.cast(field_types[name]) for name, value in assignments.items()
    }
    updated = table.filter(condition).withColumns(
        {"_old_key": col(key), **typed_assignments}
    )
    if key not in assignments:
        return to_changes(updated, table.columns, key, op="'u'", **header)

    unmatched = table.filter(~coalesce(condition, lit(False)))
    key_counts = unmatched.select(key).union(updated.select(key)).groupBy(key).count()
    if not key_counts.filter(f"count > 1 OR {quoted(key)} IS NULL").isEmpty():
        raise PrimaryKeyViolation(
            f"The update would make {key} null or repeat one of its values"
        )
    key_changed = f"_old_key != {quoted(key)}"
    old_key_rows = updated.filter(key_changed).withColumn(key, col("_old_key"))
    # Step 2 is reserved for the tombstone that follows the delete.
    return to_changes(old_key_rows, table.columns, key, op="'d'", **header).unionByName(
        to_changes(
            updated,
            table.columns,
            key,
            op=f"IF({key_changed}, 'c', 'u')",
            step="3",
            **header,
        )
    )


def _get_seed_rows(table: DataFrame, writes: DataFrame, key: str) -> DataFrame:
    """Return the existing rows for the keys in ``writes``, positioned before every write."""
    existing = table.join(writes.select(key).distinct(), key, "left_semi")
    return existing.selectExpr(
        "*", f"bigint({_MIN_POSITION}) AS position", "'stored' AS verb"
    )


def derive_changes(
    table: DataFrame,
    events: DataFrame,
    key: str = PRIMARY_KEY,
    *,
    before_images: bool = False,
) -> DataFrame:
    """Return the changes made by applying feed events in ``seq`` order.

    An event is an upsert unless ``is_delete`` is true. An upsert is a 'u' if its key existed
    immediately before, otherwise a 'c'. Deleting a missing key is a no-op. With ``before_images``,
    the ``before`` column holds the row that each change replaced; without it, ``table`` only needs
    its key column. ``events`` is read more than once.
    """
    columns = [name for name in events.columns if name not in ("seq", "is_delete")]
    writes = events.filter(f"{quoted(key)} IS NOT NULL").selectExpr(
        "seq AS position",
        f"{times.epoch_millis(TIMESTAMP_COLUMN)} AS ts_ms",
        "IF(is_delete, 'delete', 'upsert') AS verb",
        *map(quoted, columns),
    )
    lag_exprs = {"was_live": "verb != 'delete'"}
    if before_images:
        lag_exprs["before"] = f"IF(verb = 'delete', NULL, {pack_struct(columns)})"
    seed_rows = _get_seed_rows(
        table if before_images else table.select(key), writes, key
    )
    return to_changes(
        LogOrder.of(writes, "position")
        .look_back(writes, key, lag_exprs, seed_rows)
        .filter("verb = 'upsert' OR (verb = 'delete' AND was_live)"),
        columns,
        key,
        op="CASE WHEN verb = 'delete' THEN 'd' WHEN was_live THEN 'u' ELSE 'c' END",
        keep=["before"] if before_images else [],
    )


def run_statements(
    table: DataFrame,
    statements: DataFrame,
    key: str = PRIMARY_KEY,
    stamp: str = TIMESTAMP_COLUMN,
    updatable: Sequence[str] = ("mag",),
) -> DataFrame:
    """Return the changes made by mixed statements, as if they were executed in order.

    Inserting an existing key, or updating or deleting a missing key, is a no-op. An update sets the
    ``updatable`` columns and preserves the rest of the row, including its timestamp.

    No sequential execution is needed. A key exists after any insert or upsert and not after a
    delete, whether or not the statement took effect, so a single lag resolves all three. Each
    update then forward-fills its other columns from the latest of those that did take effect.
    """
    keyed_statements = _prepare_keyed_statements(statements, table, key, stamp)
    order = LogOrder.of(keyed_statements, "position").for_busy_keys(
        keyed_statements, [key]
    )
    full_row_writes = keyed_statements.filter(
        "verb IN ('insert', 'upsert', 'delete')"
    ).unionByName(
        _get_seed_rows(table, keyed_statements, key), allowMissingColumns=True
    )
    effective_writes = order.scan(
        full_row_writes, [key], previous={"was_live": "verb != 'delete'"}
    ).filter(
        "CASE verb WHEN 'insert' THEN was_live IS NOT TRUE WHEN 'delete' THEN was_live "
        "ELSE true END"
    )
    preserved_cols = [
        name for name in table.columns if name != key and name not in updatable
    ]
    write_struct = (
        f"IF(verb = 'update', NULL, {pack_struct(['verb', *preserved_cols])})"
    )
    forward_filled = order.scan(
        effective_writes.unionByName(
            keyed_statements.filter("verb = 'update'"), allowMissingColumns=True
        ),
        [key],
        running={"written": last_seen(write_struct)},
    ).filter("IF(verb = 'update', written.verb != 'delete', verb != 'stored')")
    op = "CASE WHEN verb = 'delete' THEN 'd' WHEN verb = 'update' OR was_live THEN 'u' ELSE 'c' END"
    after_images = forward_filled.selectExpr(
        "position",
        "ts_ms",
        f"{op} AS op",
        *map(quoted, [key, *updatable]),
        *unpack_struct("written", preserved_cols),
    )
    return to_changes(after_images, table.columns, key, op="op")


def find_rejected_writes(
    statements: DataFrame, changes: DataFrame, key: str = PRIMARY_KEY
) -> DataFrame:
    """Return inserts and upserts that violate the primary key, as null_key or duplicate_key."""
    applied_ids = changes.selectExpr("position AS edit_id")
    has_null_key = f"{quoted(key)} IS NULL"
    return (
        statements.filter(f"verb = 'insert' OR (verb = 'upsert' AND {has_null_key})")
        .join(applied_ids, "edit_id", "left_anti")
        .selectExpr("*", f"IF({has_null_key}, 'null_key', 'duplicate_key') AS reason")
    )
