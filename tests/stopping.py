"""Fault injection that crashes a job after it writes its files but before it commits them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import StreamingQueryException

from cardsieve.sources.files import publish_text

_remaining_changes: dict[str, int] = {}


class Stopped(Exception):
    """Raised to simulate process termination."""


def publish_or_stop(spark, path: str, text: str) -> None:
    """Test replacement for ``publish_text`` that crashes on exceeding the commit limit."""
    for folder in list(_remaining_changes):
        if path.startswith(f"{folder}/"):
            if _remaining_changes[folder] == 0:
                raise Stopped
            _remaining_changes[folder] -= 1
    publish_text(spark, path, text)


@contextmanager
def stopping_after(n_changes: int, folder: str | Path) -> Iterator[None]:
    """Allow ``n_changes`` commits to tables under ``folder``, then crash on the next one."""
    _remaining_changes[str(folder)] = n_changes
    try:
        yield
    finally:
        del _remaining_changes[str(folder)]


def run_with_simulated_crashes(
    job: Callable[[], object], folder: str | Path
) -> tuple[object, int]:
    """Retry ``job`` to completion with one commit per run. Return its result and crash count."""
    for n_crashes in range(30):
        try:
            with stopping_after(1, folder):
                return job(), n_crashes
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
    raise AssertionError("the job makes no progress between restarts")
