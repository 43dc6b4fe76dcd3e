"""Data quality and reliability reports for the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tremorbook.functions import json_values as js
from tremorbook.functions import times
from tremorbook.functions.rows import with_pushdown_barrier, null_unless, literal
from tremorbook.functions.seismic import coalesce_unknown
from tremorbook.operators import feed
from tremorbook.operators.frame_parts import PROPERTIES
from tremorbook.operators.ordering import (
    SPAN_COLUMN,
    LogOrder,
    earliest_per_key,
    exact_percentiles,
    first_seen,
    running_sum,
)
from tremorbook.session import allow_duplicate_json_keys
from tremorbook.sources.workspace import materialise

OUTCOME_COUNTS = {
    "frames": "true",
    "upserts": f"{feed.IS_PROCESSED} AND NOT is_delete",
    "deletes": f"{feed.IS_PROCESSED} AND is_delete",
    "ignored": "outcome = 'ignored'",
    "failed": "outcome = 'failed'",
}


def profile_fields(frames: DataFrame) -> DataFrame:
    """Count frames by property and JSON type, including those where a known property is missing."""
    allow_duplicate_json_keys(frames.sparkSession)
    properties = js.get_member("document", "data.properties", "map<string,variant>")
    properties_struct = (
        f"struct(IF({js.is_object_document('document')}, {properties}, NULL) AS sent)"
    )
    parsed = frames.selectExpr("seq", f"{js.parse_document('frame')} AS document")
    known_fields = f"array({', '.join(map(literal, PROPERTIES))})"
    return (
        parsed.selectExpr("seq", with_pushdown_barrier(properties_struct))
        .filter("cardinality(sent) > 0")
        .selectExpr(
            "seq",
            "sent",
            f"explode(array_union(map_keys(sent), {known_fields})) AS field",
        )
        .selectExpr("seq", "field", "try_element_at(sent, field) AS value")
        .groupBy("field", expr(js.json_type_name("value")).alias("json_type"))
        .agg(
            expr("count(*) AS frames"),
            expr("min(seq) AS first"),
            expr("max(seq) AS last"),
        )
        .selectExpr(
            "field",
            "json_type",
            f"array_contains({known_fields}, field) AS is_known",
            "frames",
            "first AS first_seq",
            "last AS last_seq",
        )
    )


def replay_time_failures(frames: DataFrame) -> DataFrame:
    """Retry frames that failed timestamp parsing, reading 13-digit strings as epoch milliseconds.

    A recovered frame is ``superseded`` if its key has a later valid frame. Applying only the
    remaining frames produces the same table as using lenient parsing from the start.
    """
    # A single lenient pass also determines the strict result: the modes differ only for frames with
    # epoch strings, which fail strict timestamp parsing unless an earlier check rejected them.
    validated = feed.validate_frames(frames, epoch_text=True).selectExpr(
        "seq",
        f"{feed.IS_PROCESSED} AS recovered",
        "reason <=> 'time' OR (sent_epoch_text AND has_properties "
        "AND position_status != 'bad_shape') AS retried",
        *null_unless(feed.IS_PROCESSED, ["unid", "action"]),
        *null_unless(f"{feed.IS_PROCESSED} AND NOT is_delete", ["time", "lastupdate"]),
    )
    with_next_seq = LogOrder.of(frames, "seq").scan(
        validated.filter("recovered OR retried"),
        ["unid"],
        following={"next_seq": "seq"},
    )
    return with_next_seq.filter("retried").selectExpr(
        "seq",
        "recovered",
        "IF(recovered, unid IS NOT NULL AND next_seq IS NOT NULL, NULL) AS superseded",
        "unid",
        "action",
        "time",
        "lastupdate",
    )


def resent_frames(frames: DataFrame) -> DataFrame:
    """Return exact duplicate frames, with the first occurrence's ``seq`` and the delay since it.

    Frames are compared by SHA-256 digest, so 32 bytes are shuffled instead of the full payload.
    """
    digests = frames.selectExpr(
        "seq", "received_at", "unhex(sha2(frame, 256)) AS digest"
    )
    occurrences = LogOrder.of(frames, "seq").scan(
        digests,
        ["digest"],
        running={
            "copy_no": running_sum("1"),
            "original": first_seen("struct(seq, received_at)"),
        },
    )
    delay = times.micros_between("original.received_at", "received_at")
    return occurrences.filter("copy_no > 1").selectExpr(
        "seq", "original.seq AS first_seq", "copy_no", f"{delay} AS delay_us"
    )


def outage_gaps(frames: DataFrame, longer_than_seconds: int = 600) -> DataFrame:
    """Return long gaps between consecutive frames, which may indicate a feed outage."""
    arrivals = frames.select("seq", "received_at")
    with_previous = LogOrder.of(arrivals, "seq").scan(
        arrivals, [], previous={"before_seq": "seq", "gap_start": "received_at"}
    )
    return with_previous.selectExpr(
        "before_seq",
        "seq AS after_seq",
        "gap_start",
        "received_at AS gap_end",
        f"{times.micros_between('gap_start', 'received_at')} AS gap_us",
    ).filter(f"gap_us > {longer_than_seconds * times.MICROS_PER_SECOND}")


def find_stale_rows(events: DataFrame, order: LogOrder) -> DataFrame:
    """Return earthquakes whose stored revision is older than another seen since the last delete."""
    revision = "named_struct('lastupdate', lastupdate, 'seq', seq, 'mag', mag)"
    revisions = order.with_span(events.filter("unid IS NOT NULL")).selectExpr(
        "unid",
        SPAN_COLUMN,
        "seq",
        "IF(is_delete, seq, NULL) AS deleted_at",
        f"{revision} AS stored",
        f"{revision} AS newest",
    )
    # Pre-aggregate by key and span so that no single task processes all rows of a hot key.
    for group_cols in (["unid", SPAN_COLUMN], ["unid"]):
        revisions = (
            revisions.withColumn(
                "deleted_at", F.max("deleted_at").over(Window.partitionBy(*group_cols))
            )
            .filter("deleted_at IS NULL OR seq >= deleted_at")
            .groupBy(*group_cols)
            .agg(
                expr("max(seq) AS seq"),
                expr("max(deleted_at) AS deleted_at"),
                expr("max_by(stored, seq) AS stored"),
                expr("max(newest) AS newest"),
            )
        )
    return revisions.filter("stored.lastupdate < newest.lastupdate").selectExpr(
        "unid",
        *(
            f"{struct_col}.{field} AS {struct_col}_{field}"
            for struct_col in ("stored", "newest")
            for field in ("seq", "lastupdate", "mag")
        ),
    )


def summarise_revisions(events: DataFrame) -> DataFrame:
    """Summarise each earthquake's history: upserts, deletes, and first and last magnitude."""
    upsert_seq = "IF(is_delete, NULL, seq)"
    agg_exprs = (
        "count_if(NOT is_delete) AS upserts",
        "count_if(is_delete) AS deletes",
        "min_by(received_at, seq) AS first_seen",
        "max_by(received_at, seq) AS last_seen",
        f"min_by(mag, {upsert_seq}) AS first_mag",
        f"max_by(mag, {upsert_seq}) AS last_mag",
        "count(DISTINCT auth) AS agencies",
        "max_by(NOT is_delete, seq) AS is_live",
    )
    return events.filter("unid IS NOT NULL").groupBy("unid").agg(*map(expr, agg_exprs))


def compute_reporting_delay(events: DataFrame) -> DataFrame:
    """Compute exact per-agency percentiles of the delay from an earthquake to its first report."""
    reports = events.filter("action = 'create'").selectExpr(
        "unid",
        "seq",
        f"{coalesce_unknown('auth')} AS auth",
        f"{times.micros_between('time', 'received_at')} AS delay",
    )
    first_reports = earliest_per_key(reports, ["unid"], ["seq"]).filter(
        "delay IS NOT NULL"
    )
    delays = materialise(first_reports.select("auth", "delay"), "reporting-delays")
    counts = delays.groupBy("auth").agg(
        expr("count(*) AS reports"), expr("count_if(delay < 0) AS negative_delays")
    )
    percentiles = {"p50_us": 50, "p90_us": 90, "p99_us": 99}
    return counts.join(
        exact_percentiles(delays, ["auth"], "delay", percentiles), "auth"
    )


def to_outcome_counts(frames: DataFrame) -> DataFrame:
    """Return each frame's arrival hour and a 0/1 indicator for each of ``OUTCOME_COUNTS``."""
    return feed.validate_frames(frames).selectExpr(
        f"{times.hour_start('received_at')} AS hour_start",
        *(
            f"bigint({condition}) AS {name}"
            for name, condition in OUTCOME_COUNTS.items()
        ),
    )


def aggregate_hourly_totals(counts: DataFrame) -> DataFrame:
    """Sum outcome counts by hour. The input may be per-frame or already aggregated by hour."""
    totals = counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in OUTCOME_COUNTS)
    )
    return totals.selectExpr("*", "failed / frames AS failed_share")
