"""Run DML statements against a keyed table."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tremorbook.functions.times import timestamp_literal
from tremorbook.jobs.table_capture import Capture
from tremorbook.operators import mutations
from tremorbook.schemas import get_field_types
from tremorbook.sources.commits import (
    Commit,
    CommitLog,
    WriteConflictError,
    generate_idempotency_key,
)
from tremorbook.sources.keyed_table import KeyedTable

_MAX_COMMIT_ATTEMPTS = 5


class TableEditor:
    """Runs inserts, upserts, updates and deletes, each returning the resulting changes.

    Edits use optimistic concurrency: each is computed from one table version and committed
    atomically. It is retried if a concurrent writer modified any of its keys, and raises
    ``WriteConflictError`` after several attempts. Inserts and upserts that violate the primary key
    are written to ``<base_path>/rejected`` without failing the edit. With a ``capture``, changes
    are published before the call returns.
    """

    def __init__(
        self, table: KeyedTable, base_path: str, capture: Capture | None = None
    ):
        (self._key,) = table.keys
        self.table = table
        self._home = base_path.rstrip("/")
        self._capture = capture

    def insert(self, statements: DataFrame) -> DataFrame:
        """Run the statements whose verb is 'insert'."""
        inserts_df = statements.filter("verb = 'insert'")
        return self._edit(
            lambda df: mutations.insert(df, inserts_df, self._key), inserts_df
        )

    def insert_row(self, values: Mapping[str, Column]) -> DataFrame:
        """Insert one row. The timestamp column defaults to now, and other columns to null.

        Raises ``PrimaryKeyViolation`` if the key is null or already exists.
        """
        field_types = get_field_types(self.table.schema)
        if unknown_columns := set(values) - set(field_types):
            raise ValueError(
                f"The table has no column {', '.join(sorted(unknown_columns))}"
            )
        now = expr(timestamp_literal(datetime.now(UTC)))
        row = {
            name: values.get(name, lit(None)).cast(dtype)
            for name, dtype in field_types.items()
        }
        metadata = {
            "edit_id": lit(0).cast("long"),
            "issued_at": now,
            "verb": lit("insert"),
        }
        statement_df = self.table.spark.range(0, 1, 1, 1).withColumns(
            {**row, **metadata}
        )
        timestamp_col = (
            None if mutations.TIMESTAMP_COLUMN in values else mutations.TIMESTAMP_COLUMN
        )
        insert = partial(
            mutations.insert,
            statements=statement_df,
            key=self._key,
            stamp=timestamp_col,
        )
        changes_df = self._edit(insert, statement_df)
        if changes_df.isEmpty():
            raise mutations.PrimaryKeyViolation(
                f"The row's {self._key} is null or already in the table"
            )
        return changes_df

    def upsert(self, statements: DataFrame) -> DataFrame:
        """Run the statements whose verb is 'upsert'."""
        upserts_df = statements.filter("verb = 'upsert'")
        return self._edit(
            lambda df: mutations.upsert(df, upserts_df, self._key), upserts_df
        )

    def delete_keys(self, statements: DataFrame) -> DataFrame:
        """Run the statements whose verb is 'delete'."""
        deletes_df = statements.filter("verb = 'delete'")
        return self._edit(
            lambda df: mutations.delete_keys(df, deletes_df, self._key), deletes_df
        )

    def run(
        self,
        statements: DataFrame,
        updatable_columns: Sequence[str] = ("mag",),
        label: str | None = None,
    ) -> DataFrame:
        """Run mixed statements in order. Reruns with the same ``label`` are idempotent."""

        def compute_changes(df: DataFrame) -> DataFrame:
            return mutations.run_statements(
                df, statements, self._key, updatable=updatable_columns
            )

        return self._edit(compute_changes, statements, label)

    def update_where(
        self, condition: Column, assignments: Mapping[str, Column]
    ) -> DataFrame:
        """Apply ``assignments`` to the rows that match ``condition``."""
        args = (condition, assignments, 0, datetime.now(UTC), self._key)
        return self._edit(lambda df: mutations.update_where(df, *args))

    def delete_where(self, condition: Column) -> DataFrame:
        """Delete the rows that match ``condition``."""
        args = (condition, 0, datetime.now(UTC), self._key)
        return self._edit(lambda df: mutations.delete_where(df, *args))

    def _edit(
        self,
        compute_changes: Callable[[DataFrame], DataFrame],
        statements: DataFrame | None = None,
        label: str | None = None,
    ) -> DataFrame:
        def compute_changes_at(version: Commit) -> DataFrame:
            if statements is None:
                return compute_changes(self.table.read(at=version))
            return compute_changes(self.table.lookup(statements, at=version))

        self._publish()
        label = label or generate_idempotency_key()
        commit = self.table.log.find(label) or self._commit(compute_changes_at, label)
        changes_df = self.table.writes_of(commit).drop("lsn", "is_delete")
        if statements is not None:
            rejected_df = mutations.find_rejected_writes(
                statements, changes_df, self._key
            )
            rejected_log = CommitLog(
                self.table.spark, f"{self._home}/rejected", rejected_df.schema
            )
            rejected_log.append(rejected_df, label)
        self._publish()
        return changes_df

    def _commit(
        self, compute_changes_at: Callable[[Commit], DataFrame], label: str
    ) -> Commit:
        def try_commit() -> Commit:
            version = self.table.log.latest()
            return self.table.merge(
                compute_changes_at(version), label, "op = 'd'", based_on=version
            )

        for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
            try:
                return try_commit()
            except WriteConflictError:
                continue
        return try_commit()

    def _publish(self) -> None:
        if self._capture:
            self._capture.catch_up()
