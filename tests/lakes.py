"""Assertions on the files and tables stored in a lakehouse."""

from pathlib import Path

from leadlake.operators.changes import apply_changes
from leadlake.plans.feed_audits import find_inconsistent_changes
from leadlake.plans.gold import combine_histories
from leadlake.queries import shared_sql
from leadlake.schemas import LINE_KEY
from tests.compare import assert_matches_sql, to_multiset


def list_stored_files(lake):
    return sorted(Path(lake.root).rglob("*"))


def assert_files_unchanged(lake, job):
    files_before = list_stored_files(lake)
    job()
    assert list_stored_files(lake) == files_before


def assert_feed_matches_silver(lake):
    lines_df, feed_df = lake.silver.with_feed()
    assert to_multiset(
        apply_changes(lines_df.limit(0), feed_df, LINE_KEY)
    ) == to_multiset(lines_df)
    assert (
        find_inconsistent_changes(lines_df.limit(0), feed_df, LINE_KEY).collect() == []
    )


def assert_histories_match_sql(lake, data_dir, lines_sql):
    combined_df = combine_histories(
        lake.status_history.read(), lake.agent_history.read()
    )
    assert_matches_sql(
        combined_df, data_dir, f"FROM {shared_sql.event_intervals_sql(lines_sql)}"
    )
