"""Publish and read change topics, backed by Kafka or by a Parquet directory that emulates it.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

import hashlib
import time
from bisect import bisect_right
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from tremorbook.functions.times import from_epoch_micros, timestamp_literal
from tremorbook.operators.ordering import SPAN_COLUMN, LogOrder
from tremorbook.schemas import (
    INT,
    LONG,
    TOPIC_RECORD_SCHEMA,
    get_field_types,
    build_schema,
)
from tremorbook.sources.commits import Commit, CommitLog, Note, WriteConflictError
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.followed import CommitLogSource
from tremorbook.sources.landing import MAX_BYTES_PER_BATCH

# Within a batch, each key's records are ordered by position, then step.
PUBLISHED_RECORD_SCHEMA = build_schema(
    **get_field_types(TOPIC_RECORD_SCHEMA), position=LONG, step=INT
)

KAFKA_SCHEME = "kafka://"
MAX_RECORDS_PER_BATCH = 1_000_000
_MIN_ROWS_PER_TASK = 4000


@dataclass(frozen=True)
class Cuts:
    """Partition boundaries on ``position`` that split a batch across write tasks.

    Spark's range partitioning would sample the records to find them, computing every change twice,
    so they are derived from the persisted writes instead. Boundaries only affect load balancing:
    per-key ordering holds for any boundaries.
    """

    positions: tuple[float, ...]

    @classmethod
    def of(
        cls, stored_df: DataFrame, column: str = "position", rows: int | None = None
    ) -> "Cuts":
        """Compute boundaries from the approximate quantiles of ``column``, the only column read."""
        num_tasks = cls._tasks(
            stored_df.count() if rows is None else rows, stored_df.sparkSession
        )
        quantiles = [i / num_tasks for i in range(1, num_tasks)]
        return cls(
            tuple(stored_df.approxQuantile(column, quantiles, 0.1 / num_tasks))
            if quantiles
            else ()
        )

    @classmethod
    def at(cls, position: int, rows: int, spark: SparkSession) -> "Cuts":
        """Return boundaries for rows that all share one position, such as a snapshot."""
        return cls((float(position),) * (cls._tasks(rows, spark) - 1))

    @staticmethod
    def _tasks(rows: int, spark: SparkSession) -> int:
        max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return min(max(rows // _MIN_ROWS_PER_TASK, 1), max_tasks)

    def deal(self, records: DataFrame) -> DataFrame:
        """Range-partition records by position, so that even a hot key is split across tasks.

        Records exactly on a boundary are hashed by key across the partitions that share it.
        """
        boundaries = sorted(set(self.positions))
        last_ids = lit(
            [0, *(bisect_right(self.positions, boundary) for boundary in boundaries)]
        )
        last_id = get(last_ids, SPAN_COLUMN)
        prev_span = col(SPAN_COLUMN) - 1
        is_on_boundary = col("position") == get(
            lit(boundaries).cast("array<double>"), prev_span
        )
        first_id = when(is_on_boundary, get(last_ids, prev_span)).otherwise(last_id)
        partition_id = (first_id + pmod(xxhash64("key"), last_id - first_id + 1)).cast(
            "int"
        )
        with_span_df = LogOrder(("position",), tuple(boundaries)).with_span(records)
        return with_span_df.repartitionById(len(self.positions) + 1, partition_id).drop(
            SPAN_COLUMN
        )


class Publisher(Protocol):
    """Publishes batches of records, using the label as an idempotency key.

    ``positions`` is the directory where capture jobs record their progress for this destination.
    """

    destination: str
    positions: str

    def has_published(self, label: str) -> bool: ...

    def publish(
        self, records: DataFrame, label: str, boundaries: Cuts | None = None
    ) -> None: ...


class ParquetPublisher:
    """Publishes topics as Parquet files, with one directory per batch and files sorted by topic.

    Each batch is committed atomically and exactly once. Records match those landed from a broker,
    so any consumer can read them: a key stays in one partition, and offsets increase, with gaps,
    in publish order. Sorting the files by name or modification time gives the same order.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8):
        self._log = CommitLog(spark, path, PUBLISHED_RECORD_SCHEMA)
        self._files = HadoopFileSystem(spark, path)
        self._partitions = partitions
        self.destination = self._files.qualified(path)
        self.positions = f"{self._log.path}/_captures"

    def has_published(self, label: str) -> bool:
        return self._log.find(label) is not None

    def publish(
        self, records: DataFrame, label: str, boundaries: Cuts | None = None
    ) -> None:
        """Publish a batch, retrying on write conflicts.

        Omitting ``boundaries`` adds a scan of the records' positions, which suits persisted rows.
        """
        while not self.has_published(label):
            boundaries = boundaries or Cuts.of(records)
            with suppress(WriteConflictError):
                self._publish_after(self._log.latest(), boundaries.deal(records), label)

    def _publish_after(
        self, prev_commit: Commit | None, partitioned_df: DataFrame, label: str
    ) -> None:
        prev_metadata = (
            prev_commit.note if prev_commit else {"next_offset": 0, "next_file_time": 0}
        )
        output_df = partitioned_df.sortWithinPartitions(
            "topic", "position", "step", "key"
        ).withColumns(
            {
                "log_offset": monotonically_increasing_id()
                + prev_metadata["next_offset"],
                "partition_no": pmod(F.hash("key"), lit(self._partitions)),
                "logged_at": expr(timestamp_literal(datetime.now(UTC))),
            }
        )
        staging_path = self._log.stage(output_df)
        (max_offset,) = (
            self._log.read_staged(staging_path).agg(F.max("log_offset")).first()
        )
        # Set increasing mtimes: file streams read the oldest files first, but tasks finish in any order.
        mtime_ms = max(time.time_ns() // 1_000_000, prev_metadata["next_file_time"])
        for file_name in self._files.names(staging_path):
            self._files.set_time(f"{staging_path}/{file_name}", mtime_ms)
            mtime_ms += 1

        def build_metadata(latest_commit: Commit | None) -> Note:
            if latest_commit != prev_commit:
                raise WriteConflictError(
                    f"Another writer has taken these offsets in {self._log.path}"
                )
            return {
                "next_offset": (max_offset or prev_metadata["next_offset"]) + 1,
                "next_file_time": mtime_ms,
            }

        self._log.publish(staging_path, label, build_metadata)

    def read(self) -> DataFrame:
        return self._log.read()

    def follow(
        self, max_files: int | None = None, max_bytes: int = MAX_BYTES_PER_BATCH
    ) -> CommitLogSource:
        """Return a streaming source that reads all records in order, in bounded batches."""
        return CommitLogSource(self._log, max_files, max_bytes)


class KafkaPublisher:
    """Publishes records to Kafka, writing per-cluster batch completion markers under ``marker_dir``.

    A cluster is identified by its set of ``servers``. Delivery is at least once: a batch that
    fails partway is resent in full, and consumers deduplicate on ``source.lsn``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        marker_dir: str,
        options: Mapping[str, str] | None = None,
    ):
        self.destination = KAFKA_SCHEME + ",".join(
            sorted(map(str.strip, servers.split(",")))
        )
        cluster_hash = hashlib.sha256(self.destination.encode()).hexdigest()[:32]
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self._receipts = f"{marker_dir.rstrip('/')}/{cluster_hash}"
        self._files = HadoopFileSystem(spark, marker_dir)
        self.positions = f"{self._receipts}/_captures"

    def has_published(self, label: str) -> bool:
        return self._files.exists(f"{self._receipts}/{label}")

    def publish(
        self, records: DataFrame, label: str, boundaries: Cuts | None = None
    ) -> None:
        """Publish a batch. ``boundaries`` is ignored because Kafka ordering is per key."""
        if not self.has_published(label):
            partition_and_sort_by_key(records).write.format("kafka").options(
                **self._options
            ).save()
            self._files.make_folder(f"{self._receipts}/{label}")


def create_publisher(
    spark: SparkSession,
    destination: str,
    marker_dir: str,
    options: Mapping[str, str] | None = None,
) -> Publisher:
    """Create a publisher for ``kafka://<servers>`` or for a directory.

    ``marker_dir`` and ``options`` apply only to Kafka.
    """
    if destination.startswith(KAFKA_SCHEME):
        return KafkaPublisher(
            spark, destination.removeprefix(KAFKA_SCHEME), marker_dir, options
        )
    return ParquetPublisher(spark, destination)


def partition_and_sort_by_key(records: DataFrame) -> DataFrame:
    """Repartition and sort so one producer sends each key's records in order, as Kafka requires."""
    sorted_df = records.repartition("topic", "key").sortWithinPartitions(
        "position", "step"
    )
    return sorted_df.select("topic", "key", "value")


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the schema of landed topic records."""
    return kafka_df.selectExpr(
        "offset AS log_offset",
        "topic",
        "partition AS partition_no",
        f"{from_epoch_micros('unix_micros(timestamp)')} AS logged_at",
        "key",
        "value",
    )


def validate_offsets(records: DataFrame) -> DataFrame:
    """Fail on records with a null offset, which would otherwise be treated as duplicates."""
    missing_offset_error = raise_error(
        lit("This job needs records with a broker's log_offset")
    )
    return records.withColumn(
        "log_offset", coalesce("log_offset", missing_offset_error)
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to comma-separated topics from their earliest offsets, in bounded batches."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
        **(options or {}),
    }
    return to_topic_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )
