"""Read the commits in a change feed that a job has not yet processed."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from leadlake.operators.changes import next_version, read_changes


class PendingCommits(NamedTuple):
    """Unprocessed commits and the marker value to store after processing them."""

    changes: DataFrame
    next_version: int


def pending_commits(feed: DataFrame, start: int) -> PendingCommits | None:
    """Return the commits in ``feed`` from version ``start`` onward, or None if there are none.

    All change types are included, so a delete-only commit also advances the marker.
    """
    (end,) = next_version(read_changes(feed, start), previous=start).first()
    return (
        PendingCommits(read_changes(feed, start, end - 1), end) if end > start else None
    )
