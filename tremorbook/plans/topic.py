"""Batch jobs over the records landed from the CDC topics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorbook.operators import change_history, envelopes, topic_reports
from tremorbook.operators.ordering import LogOrder
from tremorbook.sources.datasets import read_for_parsing, read_table
from tremorbook.sources.workspace import save, new_scratch_path

AS_OF_TIMESTAMPS = (datetime(2024, 2, 15), datetime(2024, 4, 1))


def _read_earthquake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.filter_by_topic(read_for_parsing(spark, data_dir, "topic_records"))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.select_changes(
        envelopes.decode(_read_earthquake_records(spark, data_dir))
    )


def _build_log_order(spark: SparkSession, data_dir: str) -> LogOrder:
    records_df = envelopes.filter_by_topic(read_table(spark, data_dir, "topic_records"))
    return LogOrder.of(records_df, *envelopes.LOG_ORDER)


def decode_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the earthquake topic and quarantine malformed records with their raw bytes."""
    output_dir = output_dir or new_scratch_path(spark, "decoded")
    decoded_df = envelopes.deduplicate_records(
        envelopes.decode(_read_earthquake_records(spark, data_dir))
    )
    saved_df = save(decoded_df, f"{output_dir}/records")
    save(envelopes.select_malformed(saved_df), f"{output_dir}/broken")
    return saved_df.drop("raw_key", "raw_value")


def flat_records_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed record of the earthquake topic, preserving the key on deletes."""
    records_df = _read_earthquake_records(spark, data_dir)
    return envelopes.flatten(records_df, keep=envelopes.RECORD_ID, recover_key=True)


def rebuild_replica(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the earthquake table using only its topic."""
    path = f"{output_dir or new_scratch_path(spark, 'replica')}/replica"
    return save(change_history.build_replica(_read_changes(spark, data_dir)), path)


def version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with one validity period per earthquake version."""
    versions_df = change_history.build_version_history(
        _read_changes(spark, data_dir), _build_log_order(spark, data_dir)
    )
    return save(
        versions_df, f"{output_dir or new_scratch_path(spark, 'history')}/history"
    )


def table_as_of(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Reconstruct point-in-time snapshots of the earthquake table from its topic."""
    return change_history.table_as_of(_read_changes(spark, data_dir), instants)


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that differ between the topic's replica and the stored table."""
    replica_df = change_history.build_replica(_read_changes(spark, data_dir))
    return change_history.reconcile(
        replica_df, read_table(spark, data_dir, "earthquakes")
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns each update changed, even though updates carry no before image."""
    return change_history.changed_columns(
        _read_changes(spark, data_dir), _build_log_order(spark, data_dir)
    )


def deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of each deleted earthquake."""
    return change_history.find_deleted_rows(
        _read_changes(spark, data_dir), _build_log_order(spark, data_dir)
    )


def sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were redelivered or that indicate a missing earlier change."""
    return change_history.find_sequence_anomalies(
        _read_changes(spark, data_dir), _build_log_order(spark, data_dir)
    )


def daily_live_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, deleted and live earthquakes per day."""
    return change_history.count_daily_live_rows(
        _read_changes(spark, data_dir), _build_log_order(spark, data_dir)
    )


def compact_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each topic compacted to the latest record per key, dropping tombstoned keys."""
    compacted_df = topic_reports.compact(read_table(spark, data_dir, "topic_records"))
    return save(
        compacted_df,
        f"{output_dir or new_scratch_path(spark, 'compacted')}/records",
        ["topic"],
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, malformed and duplicate records in each topic partition."""
    return topic_reports.summarize_partition_health(
        read_for_parsing(spark, data_dir, "topic_records")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change record fields that the declared schema silently drops or parses as null."""
    return topic_reports.detect_schema_drift(_read_earthquake_records(spark, data_dir))


def capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the lag between a commit and its capture."""
    return topic_reports.compute_capture_lag(_read_earthquake_records(spark, data_dir))


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys in each topic by day, by month and overall."""
    return topic_reports.estimate_distinct_keys(
        read_table(spark, data_dir, "topic_records")
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that cause partition skew in each topic."""
    return topic_reports.find_hot_keys(read_table(spark, data_dir, "topic_records"))
