"""Incremental sessionisation of each key's changes by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tremorbook.functions import times
from tremorbook.schemas import PRIMARY_KEY, LONG, TEXT, TIMESTAMP, build_schema

SESSION_SCHEMA = build_schema(
    unid=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    changes=LONG,
    last_verb=TEXT,
    last_lsn=LONG,
)


def merge_sessions(
    stored_sessions: DataFrame, changes: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions that new changes start or extend. A gap over ``gap_seconds`` ends one.

    A late-arriving change can merge two stored sessions or move a session's start earlier. Stored
    sessions whose start has changed are also returned, with ``is_absorbed`` set. ``changes`` must
    have the primary key, ``lsn``, ``committed_at`` and ``verb``.

    Changes in the same gap-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. Even for a hot key, the window then holds only one row per time bucket.
    """
    gap = f"INTERVAL {int(gap_seconds)} SECONDS"
    time_bucket = times.floor_div(
        times.epoch_micros("committed_at"),
        max(int(gap_seconds) * times.MICROS_PER_SECOND, 1),
    )
    partial_sessions = changes.groupBy(
        PRIMARY_KEY, expr(time_bucket).alias("slot")
    ).agg(
        expr("min(committed_at) AS session_start"),
        expr("max(committed_at) AS session_end"),
        expr("count(*) AS changes"),
        expr("max_by(verb, lsn) AS last_verb"),
        expr("max(lsn) AS last_lsn"),
    )
    time_bounds = changes.groupBy(PRIMARY_KEY).agg(
        expr(f"min(committed_at) - {gap} AS earliest"),
        expr(f"max(committed_at) + {gap} AS latest"),
    )
    affected_sessions = stored_sessions.join(time_bounds, PRIMARY_KEY).filter(
        "session_end >= earliest AND session_start <= latest"
    )
    combined = partial_sessions.selectExpr(
        *SESSION_SCHEMA.names, "false AS was_stored"
    ).union(affected_sessions.selectExpr(*SESSION_SCHEMA.names, "true AS was_stored"))

    key_window = Window.partitionBy(PRIMARY_KEY).orderBy("session_start", "was_stored")
    max_prior_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = expr(
        f"IF(session_start <= earlier_end + {gap}, NULL, session_start)"
    )
    sessionised = combined.withColumn("earlier_end", max_prior_end).withColumn(
        "joint_start",
        F.max(new_session_start).over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    absorbed_start = (
        "IF(was_stored AND session_start != joint_start, session_start, NULL)"
    )
    return (
        sessionised.selectExpr(
            "*",
            f"stack(2, joint_start, false, {absorbed_start}, true) AS (start, is_absorbed)",
        )
        .filter("start IS NOT NULL")
        .groupBy(PRIMARY_KEY, col("start").alias("session_start"), "is_absorbed")
        .agg(
            expr("max(session_end) AS session_end"),
            expr("sum(changes) AS changes"),
            expr("max_by(last_verb, last_lsn) AS last_verb"),
            expr("max(last_lsn) AS last_lsn"),
        )
    )
