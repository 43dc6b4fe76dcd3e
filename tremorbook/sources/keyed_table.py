"""A primary-key Parquet table that supports upserts and deletes."""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from tremorbook.functions.rows import quoted
from tremorbook.operators.ordering import latest_per_key
from tremorbook.schemas import (
    BOOLEAN,
    EARTHQUAKE_SCHEMA,
    INT,
    PRIMARY_KEY,
    LONG,
    TEXT,
    get_field_types,
    build_schema,
)
from tremorbook.sources.commits import (
    COMMIT_NUMBER_EXPR,
    Commit,
    CommitLog,
    Note,
    WriteConflictError,
    create_empty_df,
    generate_idempotency_key,
)
from tremorbook.sources.key_filter import should_use_full_scan, build_key_filters

# Commit kinds: BASE is a full snapshot, DELTA is one batch of changes, and FOLD is a minor
# compaction of several deltas. In each commit's metadata, ``merged`` is the cumulative change
# count and ``stored`` is an upper bound on the row count.
BASE, DELTA, FOLD = "base", "delta", "fold"

# Optional metadata columns on a change record. Changes are applied by position, then step.
_WRITE_FIELDS = {"position": LONG, "step": INT, "op": TEXT, "ts_ms": LONG}
_ORDER_COLUMNS = ("_commit", "_position", "_step")

# The base is rewritten only once pending changes reach this fraction of its size.
_COMPACTION_RATIO = 0.2

# Rows per Parquet page, the smallest unit a lookup can read.
_ROWS_PER_PAGE = 2000
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}


class KeyedTable:
    """A merge-on-read table made up of a base snapshot and the changes merged since.

    Parquet files are immutable, and rewriting the whole table for every batch would be expensive.
    A merge writes only its own rows, and ``read`` applies them to the base with an anti-join.
    Files are sorted by key, so ``lookup`` reads only the pages that may contain its keys.

    Compaction cost scales with new changes. Once there are more than ``max_deltas`` deltas, they
    are compacted into one commit without touching the base, and the same threshold applies at each
    higher level. A change is therefore copied once per level, until pending changes reach 20% of
    the base size and the base is rewritten. A latency-sensitive writer can disable
    ``rewrites_base`` and leave another writer to call ``compact_if_due``.

    Every commit is a table version, and its metadata lists the commits that make it up. Any number
    of writers may merge and compact concurrently. The default is last-write-wins. With ``rank_by``,
    the row with the highest values in those columns wins instead, regardless of merge order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = EARTHQUAKE_SCHEMA,
        keys: Sequence[str] = (PRIMARY_KEY,),
        rank_by: Sequence[str] = (),
        max_deltas: int = 24,
        rewrites_base: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._rank_by = list(rank_by)
        self._max_deltas = max(max_deltas, 1)
        self._rewrites_base = rewrites_base
        metadata_fields = {
            f"_{name}": data_type for name, data_type in _WRITE_FIELDS.items()
        }
        storage_schema = build_schema(
            **get_field_types(schema), **metadata_fields, _deleted=BOOLEAN, _commit=LONG
        )
        self.log = CommitLog(spark, path, storage_schema)

    @cached_property
    def identity(self) -> str:
        """The table's unique ID."""
        return self.log.commit(1).note["identity"]

    def exists(self) -> bool:
        return self.log.latest() is not None

    def create(self, df: DataFrame | None = None) -> "KeyedTable":
        """Create the table if it does not exist, empty or from ``df``. Keys must be unique."""
        if not self.exists():
            df = create_empty_df(self.spark, self.schema) if df is None else df
            staged = self._stage_sorted(df)
            metadata = {
                "kind": BASE,
                "identity": generate_idempotency_key(),
                "base": 1,
                "pending": [],
                "levels": [],
            }
            counts = {
                "lsn": 0,
                "merged": 0,
                "stored": self.log.read_staged(staged).count(),
            }
            self.log.publish(staged, "creation", lambda previous: metadata | counts)
        return self

    def has_merged(self, idempotency_key: str) -> bool:
        return self.log.find(idempotency_key) is not None

    def merge(
        self,
        changes_df: DataFrame,
        idempotency_key: str,
        deleted: str = "false",
        based_on: Commit | None = None,
    ) -> Commit:
        """Atomically upsert rows, deleting keys for which the SQL expression ``deleted`` is true.

        A key may appear more than once if ``changes_df`` has a ``position`` column. That column,
        ``step``, ``op`` and ``ts_ms`` are retained for ``writes_of``. Repeating an
        ``idempotency_key`` is a no-op. If the changes were derived from version ``based_on``,
        ``WriteConflictError`` is raised when a later merge has modified any of the same keys.
        """
        if existing_commit := self.log.find(idempotency_key):
            return existing_commit
        self.create()
        metadata_cols = {
            f"_{name}": col(name)
            for name in _WRITE_FIELDS
            if name in changes_df.columns
        }
        delta_df = self._marked(
            changes_df.withColumns({**metadata_cols, "_deleted": expr(deleted)})
        )
        staged = self.log.stage(
            delta_df.sortWithinPartitions(*self.keys), **_PARQUET_PAGE_OPTIONS
        )
        change_count, first_position, last_position = self._summary(staged)
        last_validated = based_on and based_on.number

        def build_commit_metadata(previous: Commit) -> Note:
            nonlocal last_validated
            if based_on:
                self._refuse_overlap(
                    staged, range(last_validated + 1, previous.number + 1)
                )
                last_validated = previous.number
            return {
                "kind": DELTA,
                "base": previous.note["base"],
                "pending": [*previous.note["pending"], previous.number + 1],
                "levels": [*previous.note["levels"], 0],
                "lsn": previous.note["lsn"] + 1 + last_position - first_position,
                "merged": previous.note["merged"] + change_count,
                "stored": previous.note["stored"] + change_count,
                "writes": change_count,
                "first_position": first_position,
                "last_position": last_position,
                "has_ops": "_op" in metadata_cols,
            }

        commit = self.log.publish(staged, idempotency_key, build_commit_metadata)
        self._keep_up(commit)
        return commit

    def read(
        self, columns: Sequence[str] | None = None, at: Commit | None = None
    ) -> DataFrame:
        """Read a snapshot of the latest version, or of ``at``. It stays valid across merges."""
        return self._rows([lit(True)], columns, at or self.log.latest())

    def lookup(
        self,
        keys_df: DataFrame,
        columns: Sequence[str] | None = None,
        at: Commit | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like ``read``, but prune most rows whose first key column is not in ``keys_df``.

        Keys are checked against Parquet's page index, so an isolated key costs one page regardless
        of table size. ``where`` is also pushed down, so if it matches a row, it must match all
        later versions of that row. A batch that is large relative to the table falls back to a
        full scan, which is cheaper.
        """
        version = at or self.log.latest()
        stored_count = version.note["stored"] if version else 0
        if should_use_full_scan(keys_df.count(), stored_count):
            key_filters = [lit(True)]
        else:
            key_filters = build_key_filters(
                keys_df, self.keys[0], stored_count // _ROWS_PER_PAGE
            )
        predicates = (
            key_filters
            if where is None
            else [key_filter & where for key_filter in key_filters]
        )
        return self._rows(predicates, columns, version)

    def merges(self, after: int = 0, through: int | None = None) -> Iterator[Commit]:
        """Return the non-empty merge commits in the version range (``after``, ``through``].

        ``through`` defaults to the latest version.
        """
        if through is None:
            through = latest.number if (latest := self.log.latest()) else 0
        commits = map(self.log.commit, range(after + 1, through + 1))
        return (commit for commit in commits if commit.note.get("writes"))

    def writes_of(self, *merges: Commit) -> DataFrame:
        """Return the change records of one or more merges. Positions must increase across them.

        The result includes ``is_delete`` and an ``lsn`` that increases across all table merges.
        """
        return self.log.read(merge.number for merge in merges).selectExpr(
            "coalesce(_position, 0) AS position",
            *(f"_{name} AS {name}" for name in _WRITE_FIELDS if name != "position"),
            f"{self.lsn_of('coalesce(_position, 0)', merges)} AS lsn",
            "_deleted AS is_delete",
            *map(quoted, self.schema.names),
        )

    @staticmethod
    def lsn_of(position_expr: str, merges: Sequence[Commit]) -> str:
        """Return a SQL expression mapping a position to the ``lsn`` assigned by ``writes_of``."""
        upper_bounds = (
            (merge.note["last_position"], merge.note["lsn"]) for merge in merges
        )
        when_clauses = " ".join(
            f"WHEN {position_expr} <= {last}L THEN {lsn - last}L"
            for last, lsn in upper_bounds
        )
        return f"{position_expr} + CASE {when_clauses} END"

    def compact(self) -> None:
        """Rewrite the current rows as a new base so that reads need no join.

        Merges and minor compactions may run concurrently. Only another base rewrite invalidates
        the result, raising ``WriteConflictError``.
        """
        if version := self.log.latest():
            self._rewrite_base(version)

    def compact_if_due(self) -> bool:
        """Compact if pending changes have reached 20% of the base size. Return whether it ran."""
        version = self.log.latest()
        if is_due := bool(version and self._is_due(version)):
            self._rewrite_base(version)
        return is_due

    def _rows(
        self,
        predicates: Sequence[Column],
        columns: Sequence[str] | None,
        version: Commit | None,
    ) -> DataFrame:
        columns = list(map(quoted, columns or self.schema.names))
        if version is None:
            return create_empty_df(self.spark, self.schema).select(*columns)
        scan_cols = dict.fromkeys(
            [*map(quoted, [*self.keys, *self._rank_by]), *columns]
        )
        scan_cols = [*scan_cols, "_deleted", *_ORDER_COLUMNS]

        def scan(source_df: DataFrame) -> DataFrame:
            return reduce(
                DataFrame.union,
                (source_df.filter(p).select(*scan_cols) for p in predicates),
            )

        df = scan(self.log.read([version.note["base"]]))
        if version.note["pending"]:
            changes_df = scan(self._writes_in(version, version.note["pending"]))
            if not self.log.commit(version.note["base"]).note["stored"]:
                return self._winners(changes_df).filter("NOT _deleted").select(*columns)
            changed_keys_df = changes_df.select(*self.keys).distinct()
            if self._rank_by:
                changes_df = changes_df.unionByName(
                    df.join(changed_keys_df, self.keys, "left_semi")
                )
            unchanged_df = df.join(changed_keys_df, self.keys, "left_anti")
            df = unchanged_df.unionByName(
                self._winners(changes_df).filter("NOT _deleted")
            )
        return df.select(*columns)

    def _writes_in(self, version: Commit, commit_numbers: list[int]) -> DataFrame:
        df = self.log.read(commit_numbers)
        # A minor compaction concurrent with a base rewrite may contain changes the base supersedes.
        if compacted_through := self.log.commit(version.note["base"]).note.get(
            "made_from"
        ):
            df = df.filter(f"_commit IS NULL OR _commit > {compacted_through}")
        return df.withColumn(
            "_commit", expr(f"coalesce(_commit, {COMMIT_NUMBER_EXPR})")
        )

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.keys, [*self._rank_by, *_ORDER_COLUMNS])

    def _marked(self, df: DataFrame) -> DataFrame:
        missing_fields = (
            field for field in self.log.schema if field.name not in df.columns
        )
        metadata_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in missing_fields
            if f.name.startswith("_")
        }
        return df.withColumns(metadata_cols).withColumn(
            "_deleted", expr("_deleted IS TRUE")
        )

    def _stage_sorted(self, df: DataFrame) -> str:
        sorted_df = df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        return self.log.stage(self._marked(sorted_df), **_PARQUET_PAGE_OPTIONS)

    def _summary(self, staged: str) -> list[int]:
        """Return the row count and the min and max position of the staged changes."""
        aggregates = count("*"), F.min("_position"), F.max("_position")
        return [
            value or 0
            for value in self.log.read_staged(staged).agg(*aggregates).first()
        ]

    def _refuse_overlap(self, staged: str, commit_numbers: range) -> None:
        delta_numbers = [
            n for n in commit_numbers if self.log.commit(n).note["kind"] == DELTA
        ]
        if delta_numbers:
            staged_df = self.log.read_staged(staged)
            if not staged_df.join(
                self.log.read(delta_numbers), self.keys, "left_semi"
            ).isEmpty():
                raise WriteConflictError(
                    f"Some of the same keys were written to {self.log.path}"
                )

    def _keep_up(self, version: Commit) -> None:
        # A conflict means another writer has already compacted, so there is nothing left to do.
        with suppress(WriteConflictError):
            while commits_to_compact := self._crowded_level(version):
                if self._rewrites_base and self._is_due(version):
                    version = self._rewrite_base(version)
                else:
                    compacted_df = self._winners(
                        self._writes_in(version, commits_to_compact)
                    )
                    version = self._replace(
                        version, FOLD, commits_to_compact, compacted_df
                    )

    def _is_due(self, version: Commit) -> bool:
        base = version.note["base"]
        pending = version.note["pending"]
        return bool(pending) and self.log.size(
            pending
        ) >= _COMPACTION_RATIO * self.log.size([base])

    def _rewrite_base(self, version: Commit) -> Commit:
        return self._replace(
            version, BASE, version.note["pending"], self.read(at=version)
        )

    def _crowded_level(self, version: Commit) -> list[int]:
        """Return the pending commits at the lowest level that exceeds ``max_deltas``."""
        pending = version.note["pending"]
        levels = version.note["levels"]
        target_level = min(
            (n for n in set(levels) if levels.count(n) > self._max_deltas), default=None
        )
        return [
            number
            for number, level in zip(pending, levels, strict=True)
            if level == target_level
        ]

    def _replace(
        self, version: Commit, kind: str, replaced: list[int], df: DataFrame
    ) -> Commit:
        """Replace some of a version's commits with a single commit, preserving later merges."""
        staged = self._stage_sorted(df)
        removed_count = (
            version.note["stored"] - self.log.read_staged(staged).count()
            if kind == BASE
            else 0
        )

        def build_commit_metadata(previous: Commit) -> Note:
            metadata = previous.note
            commit_number = previous.number + 1
            levels = dict(zip(metadata["pending"], metadata["levels"], strict=True))
            is_already_compacted = kind == FOLD and not levels.keys() >= set(replaced)
            if metadata["base"] != version.note["base"] or is_already_compacted:
                raise WriteConflictError(
                    f"Another writer has compacted {self.log.path}"
                )
            remaining = {
                number: level
                for number, level in levels.items()
                if number not in replaced
            }
            if kind == FOLD:
                remaining[commit_number] = levels[replaced[0]] + 1
            return {
                "kind": kind,
                "made_from": version.number,
                "base": commit_number if kind == BASE else metadata["base"],
                "pending": list(remaining),
                "levels": list(remaining.values()),
                "lsn": metadata["lsn"],
                "merged": metadata["merged"],
                "stored": metadata["stored"] - removed_count,
            }

        return self.log.publish(
            staged, generate_idempotency_key(), build_commit_metadata
        )
