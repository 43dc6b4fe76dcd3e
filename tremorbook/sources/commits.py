"""An append-only Parquet table with atomic, idempotent batch commits."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorbook.functions.rows import quoted
from tremorbook.sources.files import HadoopFileSystem

# Commit metadata stored alongside a batch. Must be JSON-serializable.
type Note = Mapping[str, object]

# Extracts a row's commit number from its file path.
COMMIT_NUMBER_EXPR = (
    "bigint(substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1))"
)


class WriteConflictError(RuntimeError):
    """A concurrent writer changed the data this write was based on. Nothing was committed."""


def generate_idempotency_key() -> str:
    """Generate a unique commit label for a write that is not a retry."""
    return uuid.uuid4().hex


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.range(0, 0, 1, 1).selectExpr(*null_exprs).filter("false")


@dataclass(frozen=True)
class Commit:
    """A committed batch, with its sequence number, idempotency key (label) and metadata (note)."""

    number: int
    label: str
    note: Note


class CommitLog:
    """Stores each batch in a numbered directory, staged first and then atomically renamed.

    Readers therefore never see a partial batch. Only one writer can claim a commit number, so
    concurrent writes are safe. The label is an idempotency key: it is committed at most once, so
    retrying a batch after a failure does not apply it twice. Commit numbers are contiguous and
    labels are indexed, so neither writing nor looking up a commit lists the table directory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = HadoopFileSystem(spark, self.path)
        self._last_seen = 0

    def commit(self, number: int) -> Commit:
        record = json.loads(self._files.read_text(f"{self._location(number)}/_commit"))
        return Commit(number, record["label"], record["note"])

    def latest(self) -> Commit | None:
        """Return the latest commit, using exponential search from the last one seen."""
        step = 1
        while step:
            if self._files.exists(self._location(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, step * 2
            else:
                step //= 2
        if self._last_seen:
            return self.commit(self._last_seen)
        if unexpected_names := [
            name for name in self._files.names(self.path) if not name.isdigit()
        ]:
            raise ValueError(
                f"{unexpected_names[0]!r} is no commit, and a table holds nothing else"
            )
        return None

    def newest_while(self, predicate: Callable[[Commit], bool]) -> list[Commit]:
        """Return the most recent consecutive commits that satisfy the predicate, oldest first."""
        matches, commit = [], self.latest()
        while commit and predicate(commit):
            matches.append(commit)
            commit = self.commit(commit.number - 1) if commit.number > 1 else None
        return matches[::-1]

    def find(self, label: str) -> Commit | None:
        for number in map(int, self._files.names(f"{self.path}/_labels/{label}")):
            if self._files.exists(self._location(number)):
                if (commit := self.commit(number)).label == label:
                    return commit
        return None

    def append(
        self,
        rows: DataFrame,
        label: str,
        metadata_fn: Callable[[Commit | None], Note] = lambda _: {},
    ) -> Commit:
        """Commit rows under a label, unless that label is already committed."""
        return self.find(label) or self.publish(self.stage(rows), label, metadata_fn)

    def record(
        self, label: str, metadata_fn: Callable[[Commit | None], Note]
    ) -> Commit:
        """Write a metadata-only commit, unless its label is already committed."""
        return self.publish(self.new_staging_folder(), label, metadata_fn)

    def new_staging_folder(self) -> str:
        return f"{self.path}/_staging/_{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame, **options: object) -> str:
        """Write rows to a staging directory hidden from readers and return its path."""
        staging_dir = self.new_staging_folder()
        rows.selectExpr(*map(quoted, self.schema.names)).write.options(
            **options
        ).parquet(staging_dir)
        return staging_dir

    def read_staged(self, staging_dir: str) -> DataFrame:
        """Read staged rows back to compute their commit metadata.

        An ``Observation`` on the write would avoid this read, but in Spark 4.1 it leaves the session
        unable to apply any fitted ML model.
        """
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir}/*.parquet")

    def publish(
        self, staging_dir: str, label: str, metadata_fn: Callable[[Commit | None], Note]
    ) -> Commit:
        """Publish staged rows as the next commit, retrying if another writer claims its number.

        ``metadata_fn`` receives the previous commit and may raise to abort this one.
        """
        if "/" in label or not label:
            raise ValueError(f"A label must be a plain name, not {label!r}")
        while True:
            previous_commit = self.latest()
            if existing_commit := self.find(label):
                return existing_commit
            commit = Commit(
                previous_commit.number + 1 if previous_commit else 1,
                label,
                metadata_fn(previous_commit),
            )
            commit_json = json.dumps({"label": label, "note": commit.note})
            self._files.write_text(f"{staging_dir}/_commit", commit_json)
            self._files.make_folder(f"{self.path}/_labels/{label}/{commit.number}")
            if self._files.claim(staging_dir, self._location(commit.number)):
                return commit

    def read(self, commit_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the rows of the given commits, or of all commits by default."""
        if commit_numbers is None:
            commit_numbers = (
                range(1, latest.number + 1) if (latest := self.latest()) else ()
            )
        paths = [self._location(number) for number in commit_numbers]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest commit, for tables where each batch is a full snapshot."""
        return self.read([latest.number] if (latest := self.latest()) else [])

    def pattern(self, commit_numbers: Iterable[int]) -> str:
        """Return a glob pattern that matches whichever of the given commits exist."""
        # A slash in each alternative makes Hadoop look it up directly instead of listing the table.
        return f"{self.path}/{{{','.join(f'{number:010d}/' for number in commit_numbers)}}}"

    def size(self, commit_numbers: Iterable[int]) -> int:
        """Return the total size of the given commits in bytes."""
        return sum(
            self._files.size(self._location(number)) for number in commit_numbers
        )

    def _location(self, number: int) -> str:
        return f"{self.path}/{number:010d}"


def create_metadata_log(spark: SparkSession, path: str) -> CommitLog:
    """Create a commit log that stores only metadata."""
    return CommitLog(spark, path, StructType())


def advance_high_water_mark(
    previous_commit: Commit | None, metadata_key: str, value: int | None
) -> int | None:
    """Return the greater of ``value`` and the previous commit's high-water mark, ignoring None."""
    candidates = (
        value,
        previous_commit.note[metadata_key] if previous_commit else None,
    )
    return max((mark for mark in candidates if mark is not None), default=None)
