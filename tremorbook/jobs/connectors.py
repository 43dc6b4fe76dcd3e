"""Register, remove, run and monitor a table's named CDC connectors."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Literal

from tremorbook.jobs.table_capture import MAX_WRITES_PER_BATCH, TableCapture
from tremorbook.schemas import EARTHQUAKE_TOPIC
from tremorbook.sources.commits import (
    Note,
    generate_idempotency_key,
    create_metadata_log,
)
from tremorbook.sources.keyed_table import KeyedTable
from tremorbook.sources.topics import create_publisher
from tremorbook.streaming.supervisor import RETRY_DELAY_SECONDS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Connector:
    """Settings for publishing changes to a topic directory or ``kafka://host:port,host:port``.

    ``snapshot`` applies only the first time a name is registered for a destination and topic.
    ``max_writes`` is the approximate size of each change batch and each snapshot chunk.
    """

    name: str
    destination: str
    topic: str = EARTHQUAKE_TOPIC
    snapshot: bool = True
    max_writes: int = MAX_WRITES_PER_BATCH


@dataclass(frozen=True)
class ConnectorStatus:
    """A connector's progress. The table must retain its files from version ``position`` onward.

    ``state`` is current, behind, snapshot (``parts_due`` chunks pending), unreachable or removed.
    ``writes_behind`` is the lag: the number of writes merged since version ``position``.
    """

    connector: Connector
    state: str
    position: int | None = None
    writes_behind: int | None = None
    parts_due: int | None = None


class ConnectorRegistry:
    """Registry of a table's connectors, stored alongside the table.

    Any process may update it, and a process running the connectors picks up the update on its next
    call. Each connector has its own snapshot and position. Removing a connector retains both, so
    when it is registered again it receives only the changes it missed.

    ``kafka_options`` may contain credentials and are never persisted.
    """

    def __init__(
        self,
        table: KeyedTable,
        kafka_options: Mapping[str, str] | None = None,
        retry_seconds: float = RETRY_DELAY_SECONDS,
    ):
        self._table = table
        self._kafka_options = kafka_options
        self._retry_seconds = retry_seconds
        self._register = create_metadata_log(
            table.spark, f"{table.log.path}/_connectors"
        )
        self._retry_at: dict[Connector, float] = {}

    def capture(self, connector: Connector) -> TableCapture:
        """Build the ``TableCapture`` for a connector, whether or not it is registered."""
        table = self._table
        publisher = create_publisher(
            table.spark,
            connector.destination,
            f"{table.log.path}/_receipts",
            self._kafka_options,
        )
        return TableCapture(
            table,
            publisher,
            connector.topic,
            connector.snapshot,
            name=connector.name,
            max_writes=connector.max_writes,
        )

    def register(self, connector: Connector) -> None:
        """Add or replace a connector by name. A new one starts at the current table version."""
        capture = self.capture(connector)
        capture.start()
        settings = asdict(replace(connector, destination=capture.destination))
        entry = {"settings": settings, "removed": False}
        self._amend(lambda entries: {**entries, connector.name: entry})

    def remove(self, name: str) -> None:
        """Stop publishing for a connector. Raises ``KeyError`` if it was never registered."""
        self._amend(
            lambda entries: {**entries, name: {**entries[name], "removed": True}}
        )

    def catch_up(self) -> list[str]:
        """Bring every registered connector up to date, and return the names of those that failed.

        A failure is logged and blocks neither the other connectors nor the caller. The failed
        connector is skipped for the next ``retry_seconds``.

        Connectors run round-robin, publishing at most one snapshot chunk per round. This keeps the
        others current while a new one backfills, and one removed mid-snapshot stops before its
        next chunk.
        """
        while True:
            active_connectors = (
                connector for connector, removed in self._entries() if not removed
            )
            outcomes = {
                connector.name: self._take_turn(connector)
                for connector in active_connectors
            }
            if "paused" not in outcomes.values():
                return [
                    name for name, outcome in outcomes.items() if outcome == "failed"
                ]

    def status(self) -> list[ConnectorStatus]:
        """Return the status of every connector, including removed ones, sorted by name."""
        return [
            self._status(connector, removed) for connector, removed in self._entries()
        ]

    def _entries(self) -> list[tuple[Connector, bool]]:
        entries = latest.note if (latest := self._register.latest()) else {}
        sorted_entries = map(entries.get, sorted(entries))
        return [
            (Connector(**entry["settings"]), entry["removed"])
            for entry in sorted_entries
        ]

    def _amend(self, update_fn: Callable[[Note], Note]) -> None:
        self._register.record(
            generate_idempotency_key(),
            lambda latest: update_fn(latest.note if latest else {}),
        )

    def _take_turn(self, connector: Connector) -> Literal["done", "paused", "failed"]:
        if time.monotonic() < self._retry_at.get(connector, 0):
            return "failed"
        try:
            return "paused" if self.capture(connector).advance() else "done"
        except Exception as error:
            logger.exception("Connector %s failed: %s", connector.name, error)
            self._retry_at[connector] = time.monotonic() + self._retry_seconds
            return "failed"

    def _status(self, connector: Connector, removed: bool) -> ConnectorStatus:
        try:
            capture = self.capture(connector)
            pending_chunks = capture.parts_due()
            position = capture.position()
        except Exception as error:
            logger.warning(
                "The position of %s cannot be read: %s", connector.name, error
            )
            return ConnectorStatus(connector, "removed" if removed else "unreachable")
        if position is None:
            return ConnectorStatus(
                connector,
                "removed" if removed else "snapshot",
                parts_due=pending_chunks,
            )
        commit_log = self._table.log
        lag = (
            commit_log.latest().note["merged"]
            - commit_log.commit(position).note["merged"]
        )
        state = "removed" if removed else "behind" if lag else "current"
        return ConnectorStatus(connector, state, position, lag, parts_due=0)
