"""Jobs that consume change topics."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tremorbook.operators import change_history, envelopes
from tremorbook.operators.envelopes import LOG_ORDER, RECORD_ID
from tremorbook.schemas import (
    BYTES,
    DATE,
    EARTHQUAKE_SCHEMA,
    EARTHQUAKE_TOPIC,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    TOPIC_RECORD_SCHEMA,
    get_field_types,
    build_schema,
)
from tremorbook.sources.commits import (
    Commit,
    CommitLog,
    Note,
    create_empty_df,
    advance_high_water_mark,
)
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import PUBLISHED_RECORD_SCHEMA
from tremorbook.sources.workspace import cached
from tremorbook.streaming.job import StreamJob

_RECORD_ID_FIELDS = {"partition_no": INT, "log_offset": LONG}
MALFORMED_RECORD_SCHEMA = build_schema(
    **_RECORD_ID_FIELDS, kind=TEXT, key=BYTES, value=BYTES
)
REPLICA_ROW_SCHEMA = build_schema(
    **get_field_types(EARTHQUAKE_SCHEMA), **_RECORD_ID_FIELDS, op=TEXT
)
TYPED_CHANGE_SCHEMA = build_schema(
    **_RECORD_ID_FIELDS,
    op=TEXT,
    changed_at=TIMESTAMP,
    source_lsn=LONG,
    **get_field_types(EARTHQUAKE_SCHEMA),
)
ARCHIVED_RECORD_SCHEMA = build_schema(
    **get_field_types(TOPIC_RECORD_SCHEMA), log_date=DATE
)


class ChangeFlattener(StreamJob):
    """Appends one flattened row per topic record and prints each batch's first rows untruncated.

    Spark's console sink collects a whole batch to the driver just to print a few rows. This job
    writes the batch and fetches only the rows it displays. ``keep`` lists record columns to pass
    through, and ``options`` are forwarded to ``envelopes.flatten``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        topic: str = EARTHQUAKE_TOPIC,
        show_rows: int = 20,
        keep: Sequence[str] = (),
        **options: bool,
    ):
        super().__init__(spark, job_dir)
        self._topic = topic
        self._show_rows = show_rows
        self._options = {"keep": keep, **options}
        flat_schema = envelopes.flatten(
            create_empty_df(spark, PUBLISHED_RECORD_SCHEMA), **self._options
        ).schema
        self._output = CommitLog(spark, f"{self.home}/flat_changes", flat_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return envelopes.flatten(
            envelopes.filter_by_topic(stream_df, self._topic), **self._options
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        commit = self._output.append(batch_df, label)
        if self._show_rows:
            print(f"Batch {commit.number} of {self._topic}")
            self._output.read([commit.number]).show(self._show_rows, truncate=False)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._output.read()


class TableReplicator(StreamJob):
    """Maintains a replica of the earthquake table from its topic, tolerating out-of-order records.

    Each row stores its source record's partition and offset, and deletes are kept as tombstones,
    so a late-arriving older change can neither overwrite a row nor restore a deleted one.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, topic: str = EARTHQUAKE_TOPIC
    ):
        super().__init__(spark, job_dir)
        self._topic = topic
        self._table = KeyedTable(
            spark, f"{self.home}/replica", REPLICA_ROW_SCHEMA, rank_by=LOG_ORDER
        )
        self.broken = CommitLog(spark, f"{self.home}/broken", MALFORMED_RECORD_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return envelopes.decode(envelopes.filter_by_topic(stream_df, self._topic))

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.broken.append(
                envelopes.deduplicate_records(envelopes.select_malformed(batch_df)),
                label,
            )
            self._table.merge(
                change_history.get_latest_changes(envelopes.select_changes(batch_df)),
                label,
            )

    def read(self) -> DataFrame:
        """Return non-deleted rows, each with the partition, offset and op of its latest change."""
        return self._table.read().filter("op != 'd'")


class ChangeDeduplicator(StreamJob):
    """Appends each database change exactly once, even if the topic delivers it many times.

    The output table serves as the deduplication state, so duplicates are detected however late they
    arrive, without an unbounded state store. Log positions increase, so a batch is checked only
    against commits whose high-water marks are at or above its minimum position.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, topic: str = EARTHQUAKE_TOPIC
    ):
        super().__init__(spark, job_dir)
        self._topic = topic
        self.changes = CommitLog(spark, f"{self.home}/changes", TYPED_CHANGE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return envelopes.select_changes(
            envelopes.decode(envelopes.filter_by_topic(stream_df, self._topic))
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        dedup_key_sql = f"{change_history.CHANGE_DEDUP_KEY} AS send"
        with cached(batch_df):
            fallback_offset_sql = "IF(source_lsn IS NULL, log_offset, NULL)"
            position_cols = {
                "lsn": F.col("source_lsn"),
                "offset": expr(fallback_offset_sql),
            }
            bounds_df = batch_df.agg(
                *(
                    array(F.min(col), F.max(col)).alias(name)
                    for name, col in position_cols.items()
                )
            )
            bounds = bounds_df.first().asDict()

            def may_overlap(commit: Commit) -> bool:
                pairs = ((commit.note[name], low) for name, (low, _) in bounds.items())
                return any(None not in pair and pair[0] >= pair[1] for pair in pairs)

            def build_metadata(prev_commit: Commit | None) -> Note:
                return {
                    name: advance_high_water_mark(prev_commit, name, high)
                    for name, (_, high) in bounds.items()
                }

            overlapping_commits = [
                commit.number for commit in self.changes.newest_while(may_overlap)
            ]
            existing_keys_df = self.changes.read(overlapping_commits).selectExpr(
                dedup_key_sql
            )
            deduplicated_df = change_history.deduplicate_changes(batch_df).selectExpr(
                "*", dedup_key_sql
            )
            self.changes.append(
                deduplicated_df.join(existing_keys_df, "send", "left_anti"),
                label,
                build_metadata,
            )


class TopicArchiver(StreamJob):
    """Archives records from all topics exactly once, in ``topic=.../log_date=...`` partitions.

    Duplicates of a record share its date, so a batch is deduplicated only against the partitions
    for its own dates. This also makes replays idempotent: only missing records are added.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.path = f"{self.home}/archive"
        self._files = HadoopFileSystem(spark, self.path)

    def prepare(self) -> None:
        self._files.make_folder(self.path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            *TOPIC_RECORD_SCHEMA.names, "date(logged_at) AS log_date"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        dedup_keys = ["topic", *RECORD_ID]
        date_dirs = {
            f"log_date={row.log_date}"
            for row in batch_df.select("log_date").distinct().collect()
        }
        existing_partitions = {
            (topic_dir, date_dir)
            for topic_dir, date_dir in self._folders(self.path)
            if date_dir in date_dirs
        }
        new_df = batch_df.dropDuplicates(dedup_keys).join(
            self._read(existing_partitions), dedup_keys, "left_anti"
        )
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        # Range partitioning writes few files per date but still splits a date too large for one task.
        partitioned_df = new_df.repartitionByRange("topic", "log_date", "log_offset")
        partitioned_df.write.partitionBy("topic", "log_date").parquet(staging_path)
        for topic_dir, date_dir in self._folders(staging_path):
            source = f"{staging_path}/{topic_dir}/{date_dir}"
            target = f"{self.path}/{topic_dir}/{date_dir}"
            if (topic_dir, date_dir) in existing_partitions:
                for file_name in self._files.names(source):
                    self._files.rename(f"{source}/{file_name}", f"{target}/{file_name}")
            else:
                self._files.rename(source, target)

    def read(self) -> DataFrame:
        return self.spark.read.schema(ARCHIVED_RECORD_SCHEMA).parquet(self.path)

    def _folders(self, root: str) -> list[tuple[str, str]]:
        list_dir = self._files.names
        return [
            (topic_dir, date_dir)
            for topic_dir in list_dir(root)
            for date_dir in list_dir(f"{root}/{topic_dir}")
        ]

    def _read(self, partitions: set[tuple[str, str]]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, ARCHIVED_RECORD_SCHEMA)
        paths = [
            f"{self.path}/{topic_dir}/{date_dir}" for topic_dir, date_dir in partitions
        ]
        return (
            self.spark.read.schema(ARCHIVED_RECORD_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )
