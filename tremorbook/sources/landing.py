"""Helpers for streaming landed Parquet files and backfilling streaming jobs from stored logs."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorbook.operators.ordering import SPAN_COLUMN, LogOrder
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.workspace import new_scratch_path

MAX_BYTES_PER_BATCH = 1 << 30

# Limit file size for parallelism: one task reads a row group, and one task may write a whole slice.
_ROWS_PER_FILE = 16_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream, oldest first.

    Each micro-batch is limited to ``max_files`` if set, otherwise to ``max_bytes``, but always
    includes at least one whole file. Writers must move completed files into place, or prefix
    in-progress file names with '_'.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.options(**options).parquet(path)


def glob_of(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)


def write_slices(log_df: DataFrame, order_column: str, slices: int, path: str) -> None:
    """Write a log as ``slice=N`` partitions of ascending ``order_column``, without a shuffle."""
    log_order = LogOrder.of(log_df, order_column, spans=slices)
    writer = (
        log_order.with_span(log_df)
        .withColumnRenamed(SPAN_COLUMN, "slice")
        .write.partitionBy("slice")
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(path)


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a stored table in place as a stream, for jobs that do not depend on row order.

    Each iteration yields a stream to process. The first covers one file so that errors surface
    early; the next covers the rest in the remaining batches. A single-file table is one batch.
    """
    fs = HadoopFileSystem(spark, path)
    if not fs.is_folder(path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent_dir, _, name = path.rpartition("/")
        yield read_file_stream(spark, f"{parent_dir}/{{{glob_of(name)}}}", schema)
        return
    file_names = fs.names(path)
    if len(file_names) > 1:
        yield read_file_stream(
            spark, path, schema, pathGlobFilter=glob_of(file_names[0])
        )
    files_per_batch = math.ceil((len(file_names) - 1) / max(num_batches - 1, 1))
    yield read_file_stream(spark, path, schema, max_files=max(files_per_batch, 1))


class LandingZone:
    """A new scratch directory that receives slices of stored logs one at a time."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "backfill")
        self._files = HadoopFileSystem(spark, self._folder)
        self._logs = 0

    def backfill(
        self, log_df: DataFrame, order_column: str, slices: int = 3
    ) -> Iterator[DataFrame]:
        """Replay a log to a streaming job in order, regardless of how its rows are stored.

        The log is split into slices of ascending ``order_column`` and written without a shuffle.
        Each iteration moves one slice into the landing directory and yields the stream to process.
        """
        self._logs += 1
        staging_dir = f"{self._folder}/waiting-{self._logs}"
        landing_dir = f"{self._folder}/landed"
        write_slices(log_df, order_column, slices, staging_dir)
        self._files.make_folder(landing_dir)
        # Files within a slice are unordered, so each slice must be read as a single batch.
        stream_df = read_file_stream(
            log_df.sparkSession, landing_dir, log_df.schema, max_bytes=None
        )
        slice_ids = sorted(
            int(name.removeprefix("slice=")) for name in self._files.names(staging_dir)
        )
        for slice_id in slice_ids:
            self._files.rename(
                f"{staging_dir}/slice={slice_id}",
                f"{landing_dir}/{self._logs}-{slice_id:06d}",
            )
            yield stream_df
        if not slice_ids:
            yield stream_df


def backfill(
    log_df: DataFrame, order_column: str, slices: int = 3
) -> Iterator[DataFrame]:
    """Replay a single stored log to a streaming job in order. See ``LandingZone.backfill``."""
    return LandingZone(log_df.sparkSession).backfill(log_df, order_column, slices)
