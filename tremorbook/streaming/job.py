"""Base class and run loop for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorbook.session import allow_duplicate_json_keys
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.followed import IncrementalSource, FileGroup
from tremorbook.streaming.supervisor import (
    POLL_INTERVAL_SECONDS,
    RETRY_DELAY_SECONDS,
    Supervisor,
)

type Source = DataFrame | IncrementalSource


class StreamJob(ABC):
    """A streaming query that writes each micro-batch under a unique label.

    Spark commits a batch only after it has been written, so it replays the batch after a failure.
    The label is stable across replays, so ``store`` can use it as an idempotency key. No job sets a
    watermark: any key can be updated at any time, so late data must never be dropped. Without a
    watermark Spark's state store would grow without bound, so jobs keep their state in their
    output tables instead.

    ``job_dir`` is the directory for the job's checkpoint and output.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.home = job_dir.rstrip("/")
        self.checkpoint = f"{self.home}/checkpoint"
        self.supervisor = Supervisor(spark)

    def prepare(self) -> None:
        """Create any missing resources. Runs on every start and must not modify existing data."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, *, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start the query. It runs until stopped, or until caught up if ``until_caught_up`` is set."""
        self.prepare()
        return self._start(stream_df, self.checkpoint, until_caught_up)

    def catch_up(self, source: Source) -> None:
        """Process all available data, then stop. Failures propagate to the caller."""
        if isinstance(source, IncrementalSource):
            self.prepare()
            self._drain(source, next(source.looks(self._is_read)))
        else:
            self.start(source, until_caught_up=True).awaitTermination()

    def run_until_stopped(
        self,
        source: Source,
        retry_seconds: float = RETRY_DELAY_SECONDS,
        poll_seconds: float = POLL_INTERVAL_SECONDS,
    ) -> None:
        """Run until ``stop`` is called or, for a DataFrame source, until its query is stopped.

        After any failure, including during startup or recovery, the job waits ``retry_seconds``
        and resumes from its checkpoint. An ``IncrementalSource`` is polled every ``poll_seconds``.
        """
        self.supervisor.retry_seconds, self.supervisor.poll_seconds = (
            retry_seconds,
            poll_seconds,
        )
        self.supervisor.insist(lambda: self._follow(source), type(self).__name__)

    def stop(self) -> None:
        """Stop ``run_until_stopped`` from any thread. The next run replays any interrupted batch."""
        self.supervisor.stop()

    def _follow(self, source: Source) -> None:
        if not isinstance(source, IncrementalSource):
            self._attend(self.start(source))
            return
        self.prepare()
        for file_groups in source.looks(self._is_read):
            self._drain(source, file_groups)
            if self.supervisor.is_stopped or not (
                file_groups or self.supervisor.pause()
            ):
                return

    def _drain(self, source: IncrementalSource, file_groups: list[FileGroup]) -> None:
        """Process each file group to completion, replaying any interrupted batch first."""
        for group in sorted(
            file_groups, key=lambda group: not self._is_mid_batch(group)
        ):
            while not (self.supervisor.is_stopped or self._is_read(group)):
                query = self._start(
                    source.stream(group), self.checkpoint + group.name, True
                )
                self._attend(query)
                # A query stopped early also terminates normally, so only an idle run proves completion.
                if (
                    query.lastProgress
                    and "addBatch" not in query.lastProgress.durationMs
                ):
                    HadoopFileSystem(self.spark, self.checkpoint).make_folder(
                        self._receipt(group)
                    )

    def _start(
        self, stream_df: DataFrame, checkpoint_dir: str, until_caught_up: bool
    ) -> StreamingQuery:
        allow_duplicate_json_keys(self.spark)
        checkpoint_id = self._identity(checkpoint_dir)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(
                    batch_df, f"{checkpoint_id}-{batch_id}"
                )
            )
        )
        return (
            writer.trigger(availableNow=True) if until_caught_up else writer
        ).start()

    def _attend(self, query: StreamingQuery) -> None:
        """Await query termination and raise any failure. Short timeouts keep Ctrl-C responsive."""
        try:
            while not query.awaitTermination(0.5) and not self.supervisor.is_stopped:
                pass
        finally:
            query.stop()

    def _receipt(self, group: FileGroup) -> str:
        return f"{self.checkpoint}{group.name}/read/{group.version}"

    def _is_read(self, group: FileGroup) -> bool:
        return HadoopFileSystem(self.spark, self.checkpoint).exists(
            self._receipt(group)
        )

    def _is_mid_batch(self, group: FileGroup) -> bool:
        fs = HadoopFileSystem(self.spark, self.checkpoint)
        last_started_id, last_committed_id = (
            max(
                map(int, fs.names(f"{self.checkpoint}{group.name}/{log_dir}")),
                default=-1,
            )
            for log_dir in ("offsets", "commits")
        )
        return last_started_id > last_committed_id

    def _identity(self, checkpoint_dir: str) -> str:
        """Get or create the checkpoint's ID. Labels need it because batch IDs reset per checkpoint."""
        id_dir = f"{checkpoint_dir}/identity"
        fs = HadoopFileSystem(self.spark, id_dir)
        if not fs.names(id_dir):
            fs.make_folder(f"{id_dir}/{uuid.uuid4().hex}")
        return fs.names(id_dir)[0]


def catch_up_concurrently(sources: Mapping[StreamJob, Source]) -> None:
    """Catch up independent jobs concurrently, so one job's tasks run while another is planning.

    Any failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(sources), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(job.spark)(job.catch_up), source)
            for job, source in sources.items()
        ]
    for future in futures:
        future.result()
