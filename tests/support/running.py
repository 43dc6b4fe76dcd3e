"""Helpers for writing landing files and running jobs in a background thread."""

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.awkward import DST_GAP_TIME, make_frame_json
from tests.support.tables import to_arrow_table
from tremorbook.schemas import FRAME_SCHEMA


def land_frames(path: Path, seqs: Iterable[int]) -> None:
    """Atomically write a Parquet file with one frame per sequence number, each with its own key."""
    rows = [
        {"seq": n, "received_at": DST_GAP_TIME, "frame": make_frame_json(f"K{n}")}
        for n in seqs
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, FRAME_SCHEMA), path.with_name("_unfinished"))
    path.with_name("_unfinished").rename(path)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 240) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@contextmanager
def in_background(
    run: Callable[[], object], stop: Callable[[], object]
) -> Iterator[None]:
    """Call `run` in a thread and assert that it exits after `stop` is called, but not before."""
    thread = threading.Thread(target=run, daemon=True)
    thread.start()
    try:
        yield
        assert thread.is_alive()
    finally:
        stop()
        thread.join(120)
    assert not thread.is_alive()
