"""Backfills that run each streaming job over a stored log and return its final output.

Jobs that require ordered input receive the log in ordered batches. The others stream the stored
files in place. Jobs are stopped and restarted from their checkpoint between batches, as scheduled
runs would be. A backfill starts from empty state, so use a new output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tremorbook.jobs.table_capture import TableCapture
from tremorbook.operators import topic_reports
from tremorbook.operators.capture import filter_log_by_table
from tremorbook.operators.envelopes import filter_by_topic
from tremorbook.sources.datasets import (
    TABLE_SCHEMAS,
    read_for_parsing,
    read_table,
    repartition_for_parsing,
    get_table_path,
)
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.landing import backfill, replay_as_stream
from tremorbook.sources.topics import ParquetPublisher
from tremorbook.sources.workspace import new_scratch_path
from tremorbook.streaming.consumers import (
    ChangeDeduplicator,
    ChangeFlattener,
    TableReplicator,
    TopicArchiver,
)
from tremorbook.streaming.ingest import FeedIngest
from tremorbook.streaming.job import StreamJob
from tremorbook.streaming.monitors import (
    FeedMonitor,
    PortAlerter,
    RegionAggregator,
    RevisionSessionizer,
)


def _read_earthquake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(read_for_parsing(spark, data_dir, "topic_records"))


def _run_ordered_backfill(job: StreamJob, log_df: DataFrame, order_column: str) -> None:
    for stream_df in backfill(log_df, order_column):
        job.catch_up(stream_df)


def _run_on_frames(job: StreamJob, data_dir: str) -> None:
    _run_ordered_backfill(
        job, read_for_parsing(job.spark, data_dir, "feed_frames"), "seq"
    )


def _replay_table(job: StreamJob, data_dir: str, table_name: str) -> None:
    for stream_df in replay_as_stream(
        job.spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    ):
        job.catch_up(repartition_for_parsing(stream_df))


def _run_in_multiple_batches(job: StreamJob, data_dir: str) -> None:
    """Replay the topic records, splitting single-file input first as batches read whole files."""
    records_df = read_for_parsing(job.spark, data_dir, "topic_records")
    if len(records_df.inputFiles()) > 1:
        _replay_table(job, data_dir, "topic_records")
    else:
        _run_ordered_backfill(job, records_df, "log_offset")


def ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the earthquake table from scratch using only the feed."""
    job = FeedIngest(spark, output_dir or new_scratch_path(spark, "ingest"))
    _run_on_frames(job, data_dir)
    return job.table.read()


def feed_to_flat_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run end to end: ingest frames into the stored table, publish its changes and flatten them."""
    base_dir = output_dir or new_scratch_path(spark, "chain")
    publisher = ParquetPublisher(spark, f"{base_dir}/topics")
    table = KeyedTable(spark, f"{base_dir}/earthquakes")
    table.create(read_table(spark, data_dir, "earthquakes"))
    capture = TableCapture(table, publisher, snapshot=False)
    _run_on_frames(FeedIngest(spark, f"{base_dir}/ingest", table, capture), data_dir)
    consumer = ChangeFlattener(
        spark,
        f"{base_dir}/consumer",
        show_rows=0,
        keep=["position", "step"],
        non_finite_text=True,
    )
    consumer.catch_up(publisher.follow())
    return consumer.read().withColumnRenamed("position", "seq")


def print_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every record of the earthquake topic, printing the first rows of each batch."""
    job = ChangeFlattener(spark, output_dir or new_scratch_path(spark, "console"))
    _replay_table(job, data_dir, "topic_records")
    return job.read()


def follow_replica(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a replica of the earthquake table from its topic."""
    job = TableReplicator(spark, output_dir or new_scratch_path(spark, "replica"))
    _run_in_multiple_batches(job, data_dir)
    return job.read()


def drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once topic into a table with one row per database change."""
    job = ChangeDeduplicator(spark, output_dir or new_scratch_path(spark, "changes"))
    _run_ordered_backfill(job, _read_earthquake_records(spark, data_dir), "log_offset")
    return job.changes.read().select(
        "partition_no", "log_offset", "unid", "op", "source_lsn", "changed_at", "mag"
    )


def archive_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all topics, deduplicated and partitioned by day, and return the daily volumes."""
    job = TopicArchiver(spark, output_dir or new_scratch_path(spark, "archive"))
    _run_in_multiple_batches(job, data_dir)
    return topic_reports.compute_daily_volume(job.read())


def monitor_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's upserts, deletes, ignored and failed frames per hour."""
    job = FeedMonitor(spark, output_dir or new_scratch_path(spark, "monitor"))
    _replay_table(job, data_dir, "feed_frames")
    return job.read()


def port_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert once per watched port when the feed first reports a strong earthquake near it."""
    ports_df = read_table(spark, data_dir, "ports")
    job = PortAlerter(spark, output_dir or new_scratch_path(spark, "alerts"), ports_df)
    _run_on_frames(job, data_dir)
    return job.alerts.read()


def region_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-region totals from the database changelog, retracting superseded rows."""
    snapshot_df = read_table(spark, data_dir, "earthquakes")
    job = RegionAggregator(
        spark, output_dir or new_scratch_path(spark, "totals"), snapshot_df
    )
    _run_ordered_backfill(
        job, filter_log_by_table(read_table(spark, data_dir, "row_changes")), "lsn"
    )
    return job.read()


def revision_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each earthquake's changes to show when its record stops being revised."""
    job = RevisionSessionizer(spark, output_dir or new_scratch_path(spark, "sessions"))
    _replay_table(job, data_dir, "row_changes")
    return job.read()
