"""Retry and polling loops that keep a job running through source and sink outages."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 10.0
POLL_INTERVAL_SECONDS = 1.0


@contextmanager
def handling(number: signal.Signals, handler: Callable) -> Iterator[None]:
    """Temporarily install a signal handler. No-op off the main thread, where handlers never run."""
    if threading.current_thread() is not threading.main_thread():
        yield
        return
    previous_handler = signal.signal(number, handler)
    try:
        yield
    finally:
        signal.signal(number, previous_handler)


class Supervisor:
    """Retries a failed operation indefinitely until a stop is requested.

    It cannot distinguish transient from permanent failures, so it logs each one with its cause for
    an operator to diagnose. The operation must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        retry_seconds: float = RETRY_DELAY_SECONDS,
        poll_seconds: float = POLL_INTERVAL_SECONDS,
    ):
        self.retry_seconds = retry_seconds
        self.poll_seconds = poll_seconds
        self.failures = 0
        self.is_stopped = False
        self._context = spark.sparkContext

    def stop(self) -> None:
        """Request a stop, interrupting any wait. Safe to call from any thread or a signal handler."""
        self.is_stopped = True

    def pause(self) -> bool:
        """Sleep for the poll interval and return whether to continue."""
        self._wait(self.poll_seconds)
        return not self.is_stopped

    def insist(self, operation: Callable[[], object], name: str) -> None:
        """Retry ``operation`` until it succeeds or a stop is requested.

        It should include everything that can fail, including startup and recovery. An exception is
        re-raised only if the Spark session has ended, since no retry could recover from that.
        """
        while not self.is_stopped:
            try:
                # PySpark's SIGINT handler can turn Ctrl-C into an ordinary exception.
                with handling(signal.SIGINT, signal.default_int_handler):
                    operation()
                return
            except Exception as exc:
                if not self._has_session():
                    raise
                self.failures += 1
                logger.exception(
                    "%s failed, and is tried again in %g seconds: %s",
                    name,
                    self.retry_seconds,
                    exc,
                )
                self._wait(self.retry_seconds)

    def repeat(self, operation: Callable[[], object], name: str) -> None:
        """Run ``operation`` with retries, sleeping between polls, until a stop is requested."""
        self.insist(operation, name)
        while self.pause():
            self.insist(operation, name)

    def _wait(self, seconds: float) -> None:
        deadline = time.monotonic() + seconds
        while not self.is_stopped and (remaining := deadline - time.monotonic()) > 0:
            time.sleep(min(remaining, 0.1))

    def _has_session(self) -> bool:
        try:
            return (
                self._context._jsc is not None
                and not self._context._jsc.sc().isStopped()
            )
        except (Py4JError, OSError):
            return False
