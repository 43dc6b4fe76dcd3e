"""Change data capture (CDC) for a keyed table, covering changes from all writers."""

import re
from datetime import UTC, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql.functions import col, expr, lit

from tremorbook.operators import capture, mutations
from tremorbook.operators.key_ranges import Bound, in_range, compute_range_bounds
from tremorbook.schemas import EARTHQUAKE_TOPIC
from tremorbook.sources.commits import Commit, CommitLog, Note, create_metadata_log
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import Cuts, Publisher

DEFAULT_CONNECTOR_NAME = "default"
MAX_WRITES_PER_BATCH = 5_000_000
_MAX_MERGES_PER_BATCH = 256


class Capture(Protocol):
    """Interface that writers call to publish a table's changes."""

    def catch_up(self) -> object: ...


def _get_key_bounds(batch: Commit) -> list[Bound]:
    """Return the bounds of the batch's key range, then those of the remaining snapshot parts."""
    return batch.note.get("bounds", [None, None])


def _count_remaining_parts(batch: Commit) -> int:
    return len(_get_key_bounds(batch)) - 2


class TableCapture:
    """Tails a table's commit log and publishes each write once, in commit order.

    Writers contend only on the table, so the topic stays consistent with it and ``source.lsn``
    increases across all writers. Any writer may call ``catch_up``. A file-based topic supports
    concurrent calls. With Kafka they could deliver a late duplicate batch, so use a single process.

    Capture starts at the table version that is current on the first call. With ``snapshot``, that
    version's rows are published first, as 'r' records. The checkpoint is stored with the
    destination, keyed by table, ``name`` and topic. A new name or a new or cleared destination
    therefore starts from scratch, while a restarted capture resumes from its checkpoint.

    Each batch is logged before it is sent, so a retry sends the same batch. A backlog is sent in
    batches of multiple merges and about ``max_writes`` writes, so it drains faster than it built up.
    A snapshot is split into key ranges of about ``max_writes`` rows, or larger ones if there would
    be more than 256. All parts read the same version, and only the failed part needs a retry.
    """

    def __init__(
        self,
        table: KeyedTable,
        publisher: Publisher,
        topic: str = EARTHQUAKE_TOPIC,
        snapshot: bool = True,
        snapshot_at: datetime | None = None,
        name: str = DEFAULT_CONNECTOR_NAME,
        max_writes: int = MAX_WRITES_PER_BATCH,
    ):
        if not all(
            re.fullmatch(r"[\w.-]+", identifier, re.ASCII)
            for identifier in (name, topic)
        ):
            raise ValueError(
                "A name or topic may hold only letters, digits, '.', '_' and '-'"
            )
        if max_writes < 1:
            raise ValueError("A batch must have room for at least one write")
        (self._key,) = table.keys
        self._table = table
        self._publisher = publisher
        self._topic = topic
        self._snapshot = snapshot
        self._snapshot_at = snapshot_at
        self._name = name
        self._max_writes = max_writes
        self.destination = publisher.destination

    def start(self) -> None:
        """Record the starting table version. Does nothing if capture has already started."""
        if not self._batches.latest():
            version = self._table.log.latest()
            metadata = {
                "through": version.number,
                "snapshot": self._snapshot,
                "merges": [],
            }
            snapshot_plan = self._plan_snapshot(version) if self._snapshot else {}
            self._batches.record("start", lambda _: {**metadata, **snapshot_plan})

    def catch_up(self) -> None:
        """Publish all pending changes up to the current table version."""
        while self.advance():
            pass

    def advance(self) -> bool:
        """Like ``catch_up``, but return True early after sending a non-final snapshot part."""
        self.start()
        batch = self._batches.latest()
        end_version = self._table.log.latest().number
        while batch:
            if not self._is_sent(batch):
                (self._send_snapshot if batch.note["snapshot"] else self._send_changes)(
                    batch
                )
                if _count_remaining_parts(batch):
                    return True
            batch = self._next_part(batch) or self._next_batch(
                batch.note["through"], end_version
            )
        return False

    def position(self) -> int | None:
        """Return the last fully published table version, or None until the snapshot completes."""
        batch = self._batches.latest()
        if batch and not self._is_sent(batch):
            batch = self._batches.commit(batch.number - 1) if batch.number > 1 else None
        return (
            batch.note["through"]
            if batch and not _count_remaining_parts(batch)
            else None
        )

    def parts_due(self) -> int:
        """Return the number of unsent snapshot parts, or 0 if capture has not started."""
        batch = self._batches.latest()
        if not (batch and batch.note["snapshot"]):
            return 0
        return _count_remaining_parts(batch) + (not self._is_sent(batch))

    @cached_property
    def _identity(self) -> str:
        return f"{self._table.identity}+{self._name}+{self._topic}"

    @property
    def _batches(self) -> CommitLog:
        return create_metadata_log(
            self._table.spark, f"{self._publisher.positions}/{self._identity}"
        )

    def _label(self, batch: Commit) -> str:
        return f"{self._identity}+{batch.number}"

    def _is_sent(self, batch: Commit) -> bool:
        is_empty = not (batch.note["snapshot"] or batch.note["merges"])
        return is_empty or self._publisher.has_published(self._label(batch))

    def _plan_snapshot(self, version: Commit) -> Note:
        row_count = version.note["stored"]
        keys_df = self._table.read([self._key], version)
        bounds = compute_range_bounds(
            keys_df, self._key, -(-row_count // self._max_writes), row_count
        )
        return {
            "bounds": bounds,
            "rows": row_count // (len(bounds) - 1),
            "taken_at": self._snapshot_time(),
        }

    def _snapshot_time(self) -> str:
        return (self._snapshot_at or datetime.now(UTC)).isoformat()

    def _next_part(self, batch: Commit) -> Commit | None:
        if not (remaining := _count_remaining_parts(batch)):
            return None
        metadata = {**batch.note, "bounds": _get_key_bounds(batch)[1:]}
        return self._batches.record(f"parts-left-{remaining}", lambda _: metadata)

    def _next_batch(self, after_version: int, end_version: int) -> Commit | None:
        """Log the next batch: consecutive merges with equal ``has_ops`` and increasing positions."""
        merges, write_count = [], 0
        for merge in self._table.merges(after_version, end_version):
            write_count += merge.note["writes"]
            if merges and (
                write_count > self._max_writes
                or len(merges) == _MAX_MERGES_PER_BATCH
                or merge.note["has_ops"] != merges[-1].note["has_ops"]
                or merge.note["first_position"] <= merges[-1].note["last_position"]
            ):
                break
            merges.append(merge)
        if not merges:
            return None
        metadata = {
            "through": merges[-1].number,
            "snapshot": False,
            "merges": [m.number for m in merges],
        }
        return self._batches.record(f"after-{after_version}", lambda _: metadata)

    def _send_snapshot(self, batch: Commit) -> None:
        version = self._table.log.commit(batch.note["through"])
        taken_at = datetime.fromisoformat(
            batch.note.get("taken_at") or self._snapshot_time()
        )
        part_df = self._table.read(at=version).filter(
            in_range(self._key, *_get_key_bounds(batch)[:2])
        )
        snapshot_df = capture.snapshot_to_changes(part_df, taken_at, self._key)
        changes_df = snapshot_df.withColumn("lsn", lit(version.note["lsn"]))
        records_df = capture.topic_records(changes_df, self._topic, self._key)
        boundaries = Cuts.at(
            0, batch.note.get("rows", version.note["stored"]), self._table.spark
        )
        self._publisher.publish(records_df, self._label(batch), boundaries)

    def _send_changes(self, batch: Commit) -> None:
        """Publish a batch of merges, deriving ops from the prior version if none were recorded."""
        table = self._table
        merges = [table.log.commit(number) for number in batch.note["merges"]]
        writes_df = table.writes_of(*merges)
        if merges[0].note["has_ops"]:
            changes_df = writes_df.drop("is_delete")
        else:
            before_df = table.lookup(
                writes_df, [self._key], table.log.commit(merges[0].number - 1)
            )
            events_df = writes_df.select(
                col("position").alias("seq"), "is_delete", *table.schema.names
            )
            derived_df = mutations.derive_changes(before_df, events_df, self._key)
            changes_df = derived_df.withColumn(
                "lsn", expr(table.lsn_of("position", merges))
            )
        records_df = capture.topic_records(changes_df, self._topic, self._key)
        boundaries = Cuts.of(
            writes_df, rows=sum(merge.note["writes"] for merge in merges)
        )
        self._publisher.publish(records_df, self._label(batch), boundaries)
