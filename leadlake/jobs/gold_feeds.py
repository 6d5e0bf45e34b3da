"""Append one commit to the Gold change feeds for each new Silver commit.

``initial_lines`` is the Silver snapshot before the first commit in ``silver_feed``. Commits are
atomic and ordered, so each feed acts as its own checkpoint and an interrupted run can resume.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import apply_changes, read_changes
from leadlake.plans import gold_feeds
from leadlake.schemas import COMMIT_TIMESTAMP, LINE_KEY, COMMIT_VERSION
from leadlake.sources.feeds import ChangeFeed

# Process a large backlog in batches to bound the work per lead.
COMMITS_PER_PASS = 32


def publish_lead_changes(
    lake: Lakehouse, initial_lines: DataFrame, silver_feed: DataFrame
) -> None:
    """Append to the change feed of the current lead table."""
    _append_to_feed(
        lake.lead_changes, gold_feeds.lead_changes, initial_lines, silver_feed
    )


def publish_history_changes(
    lake: Lakehouse, initial_lines: DataFrame, silver_feed: DataFrame
) -> None:
    """Append to the change feed of both history tables."""
    _append_to_feed(
        lake.history_changes, gold_feeds.history_changes, initial_lines, silver_feed
    )


def publish_performance_changes(
    lake: Lakehouse, initial_lines: DataFrame, silver_feed: DataFrame
) -> None:
    """Append to the change feed of the performance table."""
    _append_to_feed(
        lake.performance_changes,
        gold_feeds.performance_changes,
        initial_lines,
        silver_feed,
    )


def publish_kpi_changes(
    lake: Lakehouse, initial_lines: DataFrame, silver_feed: DataFrame
) -> None:
    """Append to the KPI change feed and refresh the revenue table from the updated totals."""
    kpis = lake.kpis
    kpis.start_from(gold_feeds.compute_kpi_totals(initial_lines))

    def compute_changes(lines: DataFrame, commits: DataFrame) -> DataFrame:
        return gold_feeds.compute_kpi_changes(kpis.read(), lines, commits)

    _append_to_feed(kpis.feed, compute_changes, initial_lines, silver_feed)
    totals = kpis.compact()
    if lake.revenue.is_behind(totals.position()):
        revenue_totals = totals.read().where(F.col("grain") != gold_feeds.LEAD_STATUS)
        lake.revenue.write(revenue_totals, totals.position())


def _append_to_feed(
    feed: ChangeFeed,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    initial_lines: DataFrame,
    silver_feed: DataFrame,
) -> None:
    """Append changes for unpublished commits. Only commit metadata is collected to the driver."""
    unpublished = read_changes(silver_feed, feed.next_version())
    commits = sorted(
        unpublished.groupBy(COMMIT_VERSION)
        .agg(F.max(COMMIT_TIMESTAMP).cast("string"))
        .collect()
    )
    for offset in range(0, len(commits), COMMITS_PER_PASS):
        versions, timestamps = map(
            list, zip(*commits[offset : offset + COMMITS_PER_PASS])
        )
        lines = initial_lines
        if offset or feed.next_version():
            lines = apply_changes(
                lines, read_changes(silver_feed, 0, versions[0] - 1), LINE_KEY
            )
        changes = compute_changes(
            lines, read_changes(silver_feed, versions[0], versions[-1])
        )
        ts_by_version = F.map_from_arrays(
            F.lit(versions).cast("array<bigint>"), F.lit(timestamps)
        )
        feed.append(
            changes.withColumn(
                COMMIT_TIMESTAMP,
                ts_by_version[F.col(COMMIT_VERSION)].cast("timestamp_ntz"),
            )
        )
