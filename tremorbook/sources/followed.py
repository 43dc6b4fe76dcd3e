"""Incremental sources whose polling cost stays constant as a directory grows.

Spark's file source lists the entire directory on every trigger, and its checkpoint records every
file it has ever read. These sources therefore split the directory into bounded file groups. Each
group is a file stream with its own checkpoint, and a poll lists only a few of them.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import filterfalse, islice, takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorbook.sources.commits import CommitLog
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.landing import MAX_BYTES_PER_BATCH, glob_of, read_file_stream

# Spark lists up to this many directories without launching a job.
_COMMITS_PER_PART = 32


@dataclass(frozen=True)
class FileGroup:
    """The files matching the glob ``pattern``. ``version`` changes when a file is added."""

    name: str
    version: str
    pattern: str


type IsRead = Callable[[FileGroup], bool]


class IncrementalSource(ABC):
    """Base class for streaming job sources.

    Each micro-batch is limited to ``max_files`` if set, otherwise to ``max_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        max_files: int | None,
        max_bytes: int,
    ):
        self._open = lambda pattern: read_file_stream(
            spark, pattern, schema, max_files, max_bytes
        )

    @abstractmethod
    def looks(self, is_processed: IsRead) -> Iterator[list[FileGroup]]:
        """Poll indefinitely, yielding the file groups found to have new data, oldest first.

        The first poll returns every unprocessed group.
        """

    def stream(self, part: FileGroup) -> DataFrame:
        return self._open(part.pattern)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of this source with ``func`` applied, like ``DataFrame.transform``."""
        transformed = copy(self)
        transformed._open = lambda pattern: func(self._open(pattern))
        return transformed


class LandingFolderSource(IncrementalSource):
    """Source for a landing directory with partitions such as ``day=2024-07-01/hour=9``.

    Partitions may be nested to any depth, and their names must sort chronologically; embedded
    numbers sort numerically. Each partition is a file group. Files outside any partition form a
    group too, so an unpartitioned directory works, but only partitioning keeps the cost constant.

    Each poll scans back from the newest partition until it finds ``recent`` unchanged ones. It also
    checks ``swept`` partitions in round-robin order, so late-arriving files in old partitions are
    delayed but never missed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_files: int | None = None,
        max_bytes: int = MAX_BYTES_PER_BATCH,
        recent: int = 2,
        swept: int = 4,
    ):
        if min(recent, swept) < 1:
            raise ValueError(
                "A look must cover at least one recent partition and one other"
            )
        super().__init__(spark, schema, max_files, max_bytes)
        self._path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self._path)
        self._recent = recent
        self._swept = swept

    def looks(self, is_processed: IsRead) -> Iterator[list[FileGroup]]:
        if not self._files.is_folder(self._path):
            raise FileNotFoundError(f"There is no folder at {self._path}")
        yield [*filterfalse(is_processed, self._newest_first())][::-1]
        sweep_iter = self._newest_first()
        while True:
            swept_groups = [*islice(sweep_iter, self._swept)]
            if len(swept_groups) < self._swept:
                sweep_iter = self._newest_first()
            updated = [
                *filterfalse(is_processed, swept_groups),
                *self._recent_news(is_processed),
            ]
            groups_by_name = {group.name: group for group in updated}
            yield [
                groups_by_name[name]
                for name in sorted(groups_by_name, key=_natural_sort_key)
            ]

    def _recent_news(self, is_processed: IsRead) -> Iterator[FileGroup]:
        unchanged_count = 0
        for group in self._newest_first():
            if not is_processed(group):
                yield group
            elif (unchanged_count := unchanged_count + 1) == self._recent:
                return

    def _newest_first(self, name: str = "") -> Iterator[FileGroup]:
        """Yield file groups from newest to oldest.

        This order ensures that if a file is listed, so are all earlier files in older partitions.
        """
        entries = self._files.names(self._path + name)
        partitions = [entry for entry in entries if "=" in entry]
        for partition in sorted(partitions, key=_natural_sort_key, reverse=True):
            yield from self._newest_first(f"{name}/{partition}")
        if unpartitioned := [entry for entry in entries if "=" not in entry]:
            glob_suffix = (
                f"/{{{','.join(map(glob_of, unpartitioned))}}}" if partitions else ""
            )
            version = hashlib.sha256("/".join(unpartitioned).encode()).hexdigest()[:32]
            yield FileGroup(name, version, self._path + glob_of(name) + glob_suffix)


class CommitLogSource(IncrementalSource):
    """Source for the existing and future rows of a ``CommitLog``, grouped by commit range.

    Commits are atomic and ordered, so a poll never lists the log or revisits a completed group.
    """

    def __init__(
        self,
        log: CommitLog,
        max_files: int | None = None,
        max_bytes: int = MAX_BYTES_PER_BATCH,
    ):
        super().__init__(log.spark, log.schema, max_files, max_bytes)
        self._log = log

    def looks(self, is_processed: IsRead) -> Iterator[list[FileGroup]]:
        while True:
            yield [
                *takewhile(lambda group: not is_processed(group), self._newest_first())
            ][::-1]

    def _newest_first(self) -> Iterator[FileGroup]:
        latest_number = commit.number if (commit := self._log.latest()) else 0
        for start in reversed(range(1, latest_number + 1, _COMMITS_PER_PART)):
            commit_range = range(start, start + _COMMITS_PER_PART)
            yield FileGroup(
                f"/from={start}",
                str(min(commit_range[-1], latest_number)),
                self._log.pattern(commit_range),
            )


def _natural_sort_key(name: str) -> list[str | int]:
    tokens = re.split("([0-9]+)", name)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]
