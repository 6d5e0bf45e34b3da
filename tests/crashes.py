"""Fault injection that simulates a node failure at a chosen point in a job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from leadlake.sources.folders import Folder
from leadlake.sources.tables import ProgressMarker, Table

CRASH_MESSAGE = "stopped for the test"


@contextmanager
def crash_after(writes: int) -> Iterator[None]:
    """Raise right after ``writes`` table writes, commits or marker updates, and block later ones."""
    write_counter = itertools.count(1)

    def inject_crash(write_fn: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            write_number = next(write_counter)
            if write_number <= writes:
                write_fn(*args, **kwargs)
            if write_number >= writes:
                raise RuntimeError(CRASH_MESSAGE)

        return wrapper

    with (
        mock.patch.object(Table, "_store", inject_crash(Table._store)),
        mock.patch.object(Folder, "rename", inject_crash(Folder.rename)),
        mock.patch.object(
            ProgressMarker, "advance", inject_crash(ProgressMarker.advance)
        ),
    ):
        yield


def run_with_crashes(job: Callable[[], None], points: int) -> None:
    """Crash successive runs of ``job`` after 1 to ``points`` writes, then run it to completion."""
    crash_count = 0
    for writes in range(1, points + 1):
        try:
            with crash_after(writes):
                job()
        except Exception as error:
            assert CRASH_MESSAGE in str(error)
            crash_count += 1
    assert crash_count
    job()
