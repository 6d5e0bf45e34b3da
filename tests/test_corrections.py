"""Tests that correction jobs update every table, recover from crashes and are idempotent."""

from leadlake.jobs import corrections, gold, silver
from leadlake.operators.changes import read_changes
from leadlake.plans.corrections import with_merge_counts
from leadlake.queries import corrections_sql, shared_sql, silver_sql
from leadlake.queries.inputs import read_table
from leadlake.schemas import LINE
from tests.compare import assert_matches_sql, to_multiset
from tests.crashes import run_with_crashes
from tests.lakes import (
    assert_files_unchanged,
    assert_feed_matches_silver,
    assert_histories_match_sql,
)
from tests.tables import at, create_df


def create_lines_df(spark, *lines):
    """Build a DataFrame from (invoice, stock code, day) tuples, reusing the day as the quantity."""
    rows = [
        (*key, None, day, at(f"2025-01-0{day}"), None, None, None)
        for *key, day in lines
    ]
    return create_df(spark, LINE, rows)


def test_merges_split_leads(spark, lake):
    alias_lines = [("C7", "a", 1), ("c 007", "a", 2), ("C07\t", "b", 3)]
    lake.silver.overwrite(
        create_lines_df(
            spark, *alias_lines, ("C70", "a", 1), ("", "a", 1), (" ", "a", 1)
        )
    )
    gold.refresh_gold_from_silver(lake, rerank=False)
    run_with_crashes(lambda: corrections.merge_split_leads(lake), points=2)
    leads = with_merge_counts(lake.lead_current.read(), lake.lead_aliases.read())
    assert to_multiset(
        leads.select("LeadID", "TotalCalls", "spellings", "dropped_lines")
    ) == to_multiset([("C7", 2, 3, 1), ("C70", 1, 1, 0), ("", 1, 1, 0), (" ", 1, 1, 0)])
    closed_intervals = lake.status_history.read().where("NOT IsActive").collect()
    assert [row[:4] for row in closed_intervals] == [
        ("C7", "NEW", at("2025-01-02"), at("2025-01-03"))
    ]
    assert lake.agent_history.read().count() == 5
    assert_feed_matches_silver(lake)
    assert_files_unchanged(lake, lambda: corrections.merge_split_leads(lake))


def test_revert_commit_preserves_later_changes(spark, lake, run):
    initial_state = {
        "update": 1,
        "insert": 1,
        "conflict": 1,
        "already_undone": 1,
        "later": 1,
    }
    bad_state = {
        "update": 2,
        "delete": 2,
        "conflict": 2,
        "already_undone": 2,
        "later": 1,
    }
    for state in (
        initial_state,
        bad_state,
        bad_state | {"conflict": 3, "already_undone": 1, "later": 3},
    ):
        lake.silver.overwrite(
            create_lines_df(spark, *[(name, None, day) for name, day in state.items()])
        )
    run_with_crashes(lambda: run("revert-commit", 1), points=1)
    actions = dict(lake.reverted_lines.read().select("InvoiceNo", "action").collect())
    assert actions == {
        name: name for name in initial_state | bad_state if name != "later"
    }
    run("revert-commit", 1)
    quantities = dict(lake.silver.read().select("InvoiceNo", "Quantity").collect())
    assert quantities == initial_state | {"conflict": 3, "later": 3}
    assert lake.revert_conflicts.read().select("InvoiceNo").collect() == [("conflict",)]
    assert lake.silver.feed.versions() == [0, 1, 2, 3]


def test_repairs_drift(spark, lake, odd_dir):
    feed = read_table(spark, odd_dir, "bronze_changes")
    silver.build_silver(lake, read_changes(feed, 0, 15))
    gold.refresh_gold_from_silver(lake, rerank=False)
    run_with_crashes(lambda: corrections.repair_drift(lake, feed), points=2)
    assert_matches_sql(
        lake.drifted_leads.read(), odd_dir, corrections_sql.DRIFTED_LEADS
    )
    lines_sql = f"({silver_sql.SILVER_WITH_DELETES_APPLIED})"
    assert_matches_sql(lake.silver.read(), odd_dir, lines_sql)
    assert_matches_sql(
        lake.lead_current.read(),
        odd_dir,
        f"FROM {shared_sql.current_leads_sql(lines_sql)}",
    )
    assert_histories_match_sql(lake, odd_dir, lines_sql)
    revision = lake.status_history.revision()
    corrections.repair_drift(lake, feed)
    assert lake.drifted_leads.read().isEmpty()
    assert (lake.silver.feed.versions(), lake.status_history.revision()) == (
        [0, 1],
        revision,
    )
