"""Change data capture (CDC) jobs over the source table and the database changelog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorbook.functions.rows import unpack_struct
from tremorbook.operators import capture, envelopes
from tremorbook.schemas import (
    EARTHQUAKE_TOPIC,
    PRIMARY_KEY,
    ROW_COLUMNS,
    TOPIC_PREFIX,
    VALUE_COLUMNS,
)
from tremorbook.sources.commits import generate_idempotency_key
from tremorbook.sources.datasets import read_table
from tremorbook.sources.landing import backfill
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.sources.workspace import save, new_scratch_path
from tremorbook.streaming.capture import ChangeCapture

TABLE_SNAPSHOT_AT = datetime(2024, 7, 1)
INCLUDED_TABLES = (r"public\.earthquakes", r"archive\.earthquakes_[0-9]+")


def _read_earthquake_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.filter_log_by_table(read_table(spark, data_dir, "row_changes"))


def capture_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_at: datetime = TABLE_SNAPSHOT_AT,
) -> DataFrame:
    """Publish the table's snapshot, stream its changelog and return the decoded records."""
    base_dir = output_dir or new_scratch_path(spark, "capture")
    publisher = ParquetPublisher(spark, f"{base_dir}/topics")
    snapshots = {"public.earthquakes": read_table(spark, data_dir, "earthquakes")}
    job = ChangeCapture(spark, base_dir, publisher, snapshots, snapshot_at)
    for changelog in backfill(_read_earthquake_changelog(spark, data_dir), "lsn"):
        job.catch_up(changelog)
    return envelopes.parse_envelopes(publisher.read(), non_finite_text=True).selectExpr(
        "position AS lsn",
        "step",
        "topic",
        f"from_json(string(key), '{PRIMARY_KEY} STRING').{PRIMARY_KEY} AS {PRIMARY_KEY}",
        *unpack_struct("envelope", ["op", "ts_ms"]),
        f"envelope.before.{PRIMARY_KEY} AS before_{PRIMARY_KEY}",
        *unpack_struct("envelope.after", VALUE_COLUMNS),
    )


def wrapped_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_at: datetime = TABLE_SNAPSHOT_AT,
) -> DataFrame:
    """Publish a full table snapshot as payload-wrapped records to bootstrap a new consumer."""
    publisher = ParquetPublisher(
        spark, f"{output_dir or new_scratch_path(spark, 'snapshot')}/topics"
    )
    changes = capture.snapshot_to_changes(
        read_table(spark, data_dir, "earthquakes"), snapshot_at
    )
    publisher.publish(
        capture.encode(changes, EARTHQUAKE_TOPIC, wrapped=True),
        generate_idempotency_key(),
    )
    after_fields = "from_json(string(value), 'payload STRUCT<after: MAP<STRING, STRING>>').payload.after"
    null_values = f"filter(map_values({after_fields}), member -> member IS NULL)"
    return envelopes.parse_envelopes(publisher.read(), non_finite_text=True).selectExpr(
        "string(key) AS record_key",
        "string(value) AS record_value",
        *unpack_struct("envelope", ["op", "ts_ms"]),
        f"size({null_values}) AS null_members",
        *unpack_struct("envelope.after", ROW_COLUMNS),
    )


def route_included_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include: Sequence[str] = INCLUDED_TABLES,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write the included tables' changelog entries, partitioned by topic, and list them."""
    routed = capture.route_to_topics(
        read_table(spark, data_dir, "row_changes"), include, prefix
    )
    saved = save(
        routed, f"{output_dir or new_scratch_path(spark, 'routed')}/entries", ["topic"]
    )
    return saved.selectExpr(
        "lsn", "topic", "verb", f"{capture.entry_key_sql()} AS {PRIMARY_KEY}"
    )


def ports_in_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored port snapshots to the wire types used on CDC topics."""
    return capture.to_wire_types(read_table(spark, data_dir, "port_snapshots"))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one net change per earthquake and day, for daily batch loads."""
    return capture.compute_net_changes(_read_earthquake_changelog(spark, data_dir))


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former earthquake ID to its final ID."""
    return capture.key_lineage(_read_earthquake_changelog(spark, data_dir))
