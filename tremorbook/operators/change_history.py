"""Derive a table's current state and history from its CDC topic.

The operators take the typed changes from ``envelopes.select_changes``, which may still contain
duplicate records. Changes are always ordered by log position, never by timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from tremorbook.functions.rows import (
    differing_columns,
    quoted,
    pack_struct,
    unpack_struct,
)
from tremorbook.functions.times import timestamp_literal
from tremorbook.operators.envelopes import LOG_ORDER, RECORD_ID, deduplicate_records
from tremorbook.operators.ordering import (
    LogOrder,
    earliest_per_key,
    last_seen,
    latest_per_key,
    running_sum,
)
from tremorbook.schemas import PRIMARY_KEY, ROW_COLUMNS, VALUE_COLUMNS

# Identify a change by its source LSN, falling back to its topic partition and offset.
CHANGE_DEDUP_KEY = (
    f"named_struct('key', {PRIMARY_KEY}, 'op', op, 'lsn', source_lsn, "
    f"'record', IF(source_lsn IS NULL, {pack_struct(RECORD_ID)}, NULL))"
)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate database changes, keeping the first occurrence in log order."""
    keyed = changes.selectExpr("*", f"{CHANGE_DEDUP_KEY} AS _send")
    return earliest_per_key(keyed, ["_send"], LOG_ORDER).drop("_send")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return latest_per_key(
        changes.select(*ROW_COLUMNS, *RECORD_ID, "op"), [PRIMARY_KEY], LOG_ORDER
    )


def build_replica(changes: DataFrame) -> DataFrame:
    """Reconstruct the current state of the table from its changes."""
    return get_latest_changes(changes).filter("op != 'd'").select(*ROW_COLUMNS)


def table_as_of(changes: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Build a point-in-time snapshot for each timestamp in a single pass over the changes."""
    literals = ", ".join(sorted(set(map(timestamp_literal, timestamps))))
    visible_changes = (
        changes.selectExpr(
            f"explode(CAST(array({literals}) AS ARRAY<TIMESTAMP_NTZ>)) AS as_of", "*"
        )
        .filter("changed_at <= as_of")
        .select("as_of", *ROW_COLUMNS, *RECORD_ID, "op")
    )
    latest = latest_per_key(visible_changes, ["as_of", PRIMARY_KEY], LOG_ORDER)
    return latest.filter("op != 'd'").select("as_of", *ROW_COLUMNS)


def build_version_history(changes: DataFrame, order: LogOrder) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, valid until the key's next change."""
    versions = order.scan(
        deduplicate_changes(changes),
        [PRIMARY_KEY],
        following={"valid_to": "changed_at", "ended_by": "op"},
        running={"version": running_sum("int(op != 'd')")},
    )
    return versions.filter("op != 'd'").selectExpr(
        PRIMARY_KEY,
        "version",
        "changed_at AS valid_from",
        "valid_to",
        "ended_by",
        "ended_by IS NULL AS is_current",
        *VALUE_COLUMNS,
    )


def _after_images(changes: DataFrame) -> DataFrame:
    """Return deduplicated changes with each after image packed into the ``new`` struct."""
    after_image = f"IF(op = 'd', NULL, {pack_struct(VALUE_COLUMNS)}) AS new"
    return deduplicate_changes(changes).selectExpr(
        *RECORD_ID, PRIMARY_KEY, "op", "changed_at", after_image
    )


def changed_columns(changes: DataFrame, order: LogOrder) -> DataFrame:
    """List the columns each update changed, compared with the key's previous after image."""
    with_previous = order.scan(
        _after_images(changes), [PRIMARY_KEY], previous={"old": "new"}
    )
    return with_previous.filter("op = 'u' AND old IS NOT NULL").selectExpr(
        *RECORD_ID,
        PRIMARY_KEY,
        "changed_at",
        f"{differing_columns('old', 'new', VALUE_COLUMNS)} AS changed_columns",
        "old.mag AS old_mag",
        "new.mag AS new_mag",
    )


def find_deleted_rows(changes: DataFrame, order: LogOrder) -> DataFrame:
    """Return each deleted row's last values and whether its key was later recreated."""
    # In a reverse scan, `following` reads the earlier row and `running` covers the later rows.
    scanned = order.scan(
        _after_images(changes),
        [PRIMARY_KEY],
        following={"old": "new"},
        running={"later_write": last_seen("nullif(op, 'd')")},
        backwards=True,
    )
    return scanned.filter("op = 'd'").selectExpr(
        *RECORD_ID,
        "changed_at AS deleted_at",
        "old IS NOT NULL AS has_image",
        "later_write IS NOT NULL AS came_back",
        PRIMARY_KEY,
        *unpack_struct("old", VALUE_COLUMNS),
    )


def find_sequence_anomalies(changes: DataFrame, order: LogOrder) -> DataFrame:
    """Find changes that were resent or are invalid given the key's previous change."""
    deduplicated = deduplicate_records(
        changes.select(*RECORD_ID, PRIMARY_KEY, "op", "source_lsn")
    )
    with_previous = order.scan(
        deduplicated, [PRIMARY_KEY], previous={"previous_op": "op"}
    )
    with_earlier_lsn = order.scan(
        with_previous,
        [PRIMARY_KEY, "op", "source_lsn"],
        previous={"earlier_lsn": "source_lsn"},
    )
    problem = """CASE
        WHEN earlier_lsn IS NOT NULL THEN 'resent'
        WHEN previous_op != 'd' THEN IF(op = 'c', 'create_on_live', NULL)
        WHEN op = 'u' THEN 'update_on_missing'
        WHEN op = 'd' THEN 'delete_on_missing'
    END"""
    return with_earlier_lsn.selectExpr(
        *RECORD_ID, PRIMARY_KEY, "op", "previous_op", f"{problem} AS problem"
    ).filter("problem IS NOT NULL")


def count_daily_live_rows(changes: DataFrame, order: LogOrder) -> DataFrame:
    """Count the rows inserted, updated and deleted each day, and the live rows at end of day."""
    deduplicated = deduplicate_records(
        changes.selectExpr(
            *RECORD_ID, PRIMARY_KEY, "op", "date(changed_at) AS change_date"
        )
    )
    daily_counts = (
        order.scan(deduplicated, [PRIMARY_KEY], previous={"was_live": "op != 'd'"})
        .groupBy("change_date")
        .agg(
            expr("count_if(op != 'd' AND was_live IS NOT TRUE) AS added"),
            expr("count_if(op != 'd' AND was_live) AS revised"),
            expr("count_if(op = 'd' AND was_live) AS removed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "live_rows", expr("sum(added - removed)").over(Window.orderBy("change_date"))
    )


def reconcile(
    replica: DataFrame, source: DataFrame, key: str = PRIMARY_KEY
) -> DataFrame:
    """Return the keys where a replica differs from its source, each with its repair operation."""
    value_columns = [name for name in source.columns if name != key]
    joined = replica.selectExpr(
        quoted(key), f"{pack_struct(value_columns)} AS copied"
    ).join(
        source.selectExpr(quoted(key), f"{pack_struct(value_columns)} AS actual"),
        key,
        "full",
    )
    status = """CASE
        WHEN copied IS NULL THEN 'missing_in_replica'
        WHEN actual IS NULL THEN 'extra_in_replica'
        ELSE 'different'
    END"""
    column_diff = differing_columns("copied", "actual", value_columns)
    return joined.filter("NOT copied <=> actual").selectExpr(
        quoted(key),
        f"{status} AS status",
        f"IF(copied IS NULL OR actual IS NULL, array(), {column_diff}) AS differing_columns",
        "CASE WHEN copied IS NULL THEN 'c' WHEN actual IS NULL THEN 'd' ELSE 'u' END AS repair_op",
    )
