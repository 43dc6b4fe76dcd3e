"""Change data capture (CDC): publish database changes to topics."""

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorbook.operators import capture
from tremorbook.schemas import DB_SCHEMA_NAME, TABLE_NAME, TOPIC_PREFIX
from tremorbook.sources.topics import Cuts, Publisher
from tremorbook.streaming.job import StreamJob

DEFAULT_INCLUDE_PATTERNS = (re.escape(f"{DB_SCHEMA_NAME}.{TABLE_NAME}"),)


class ChangeCapture(StreamJob):
    """Streams the database log to a ``prefix.schema.table`` topic for each included table.

    ``snapshots`` maps ``schema.table`` names to their rows as of the start of the log. Each snapshot
    is published once, on first startup, so that consumers can rebuild the table from its topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        publisher: Publisher,
        snapshots: Mapping[str, DataFrame] | None = None,
        snapshot_at: datetime | None = None,
        include_patterns: Sequence[str] = DEFAULT_INCLUDE_PATTERNS,
        prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(spark, job_dir)
        self._publisher = publisher
        self._snapshots = snapshots or {}
        self._snapshot_at = snapshot_at or datetime.now(UTC)
        self._include = include_patterns
        self._prefix = prefix

    def prepare(self) -> None:
        for table_name, snapshot_df in self._snapshots.items():
            label = f"snapshot-{table_name}"
            if not self._publisher.has_published(label):
                changes_df = capture.snapshot_to_changes(snapshot_df, self._snapshot_at)
                records = capture.topic_records(
                    changes_df, f"{self._prefix}.{table_name}"
                )
                self._publisher.publish(
                    records, label, Cuts.at(0, snapshot_df.count(), self.spark)
                )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return capture.route_to_topics(stream_df, self._include, self._prefix)

    def store(self, batch_df: DataFrame, label: str) -> None:
        records = capture.topic_records(
            capture.log_to_changes(batch_df, keep=["topic"])
        )
        self._publisher.publish(records, label, Cuts.of(batch_df, "lsn"))
