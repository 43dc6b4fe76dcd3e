"""Test that long-running jobs retry through outages of any length until they are stopped."""

import os
import signal
import threading
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from tests.support.running import in_background, wait_until
from tremorbook.plans import sql
from tremorbook.schemas import EARTHQUAKE_SCHEMA, FRAME_SCHEMA
from tremorbook.streaming.supervisor import Supervisor


@pytest.fixture
def outage(monkeypatch):
    """Return a helper that makes a method fail five times in a row after `after_calls` calls."""

    def inject_failures(cls: type, method_name: str, after_calls: int = 0) -> None:
        original_method = getattr(cls, method_name)
        call_counter = count(-after_calls)

        def flaky_method(*args, **kwargs):
            if 0 <= next(call_counter) < 5:
                raise ConnectionError(f"made-up outage of {method_name}")
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, flaky_method)

    return inject_failures


def count_logged_outages(caplog, method_name: str) -> int:
    return sum(
        f"made-up outage of {method_name}" in message for message in caplog.messages
    )


def test_stop_interrupts_retry_delay(spark):
    supervisor = Supervisor(spark, retry_seconds=3600)
    with in_background(
        lambda: supervisor.insist(lambda: 1 / 0, "Dividing"), supervisor.stop
    ):
        wait_until(lambda: supervisor.failures)
    assert supervisor.failures == 1


def test_does_not_retry_after_spark_session_stops():
    stopped_session = SimpleNamespace(sparkContext=SimpleNamespace(_jsc=None))
    with pytest.raises(ZeroDivisionError):
        Supervisor(stopped_session, retry_seconds=0).insist(lambda: 1 / 0, "Dividing")
