"""Tests for batch job output, crash recovery and idempotency."""

from datetime import date
from operator import attrgetter

import pytest
from pyspark.sql import functions as F

from leadlake.jobs import bronze, gold, gold_feeds, repairs, runs, silver
from leadlake.operators.changes import apply_changes, read_changes
from leadlake.queries import gold_sql, repairs_sql, shared_sql, silver_sql, streams_sql
from leadlake.queries.inputs import stage_workbooks, read_table, read_tables, table_path
from leadlake.schemas import COMMIT_TIMESTAMP, LINE_KEY, COMMIT_VERSION
from tests.compare import assert_matches_sql, to_multiset
from tests.crashes import CRASH_MESSAGE, crash_after, run_with_crashes
from tests.lakes import (
    assert_files_unchanged,
    assert_feed_matches_silver,
    assert_histories_match_sql,
)


def adopt(lake, data_dir, *table_names):
    for name in table_names:
        lake.stores()[name].adopt(table_path(data_dir, name))


def test_ingest_reports_rejected_files_and_writes_change_feed(
    spark, lake, odd_dir, caplog
):
    bronze.ingest_workbooks(lake, stage_workbooks(spark, odd_dir)[0])
    rejection_reasons = [row.verdict for row in lake.rejected_files.read().collect()]
    assert (
        sorted(rejection_reasons) == ["no_sheet", "unreadable"]
        and "2 files" in caplog.text
    )
    change_counts = (
        lake.bronze.feed.read().groupBy("_change_type", COMMIT_VERSION).count()
    )
    # The 40 rows in the duplicate file are ingested again.
    assert change_counts.collect() == [("insert", 0, 150 + 40)]


def test_rebuild_is_idempotent(spark, lake, odd_dir):
    workbook_dir, _ = stage_workbooks(spark, odd_dir)
    table_names = "bronze silver lead_current status_history agent_history performance sla".split()
    snapshots = []
    for _ in range(2):
        runs.rebuild_all(lake, workbook_dir)
        snapshots.append(
            [to_multiset(lake.stores()[name].read()) for name in table_names]
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])
    assert lake.bronze.feed.read(1).isEmpty() and lake.silver.feed.read(1).isEmpty()
    assert (
        lake.status_history.read().where("IsActive").count()
        == lake.lead_current.read().count()
    )
    assert_files_unchanged(lake, lambda: silver.sync_silver(lake))
    assert_files_unchanged(
        lake, lambda: gold.refresh_gold(lake, *lake.silver.with_feed())
    )


def test_daily_run_recovers_from_crashes_and_is_idempotent(spark, lake, odd_dir):
    exports = read_table(spark, odd_dir, "sheet_rows")
    run_with_crashes(lambda: runs.run_days(lake, exports), points=6)
    latest_export = exports.where(F.col("export_date") == date(2025, 3, 12)).drop(
        "export_date"
    )
    assert to_multiset(lake.bronze.read()) == to_multiset(latest_export)
    assert to_multiset(
        apply_changes(latest_export.limit(0), lake.bronze.feed.read())
    ) == to_multiset(latest_export)
    assert_feed_matches_silver(lake)
    assert_matches_sql(
        lake.lead_current.read(), odd_dir, gold_sql.LEADS_OF_LATEST_EXPORT
    )
    lines_sql = shared_sql.deduplicate_lines_sql(
        "(FROM sheet_rows WHERE export_date = '2025-03-12')"
    )
    assert_histories_match_sql(lake, odd_dir, lines_sql)
    assert_files_unchanged(lake, lambda: runs.run_days(lake, exports))


def test_restart_refreshes_stale_reports(spark, lake, odd_dir):
    export = read_table(spark, odd_dir, "sheet_rows").where(
        "export_date = '2025-03-08'"
    )
    runs.run_days(lake, export)
    run_with_crashes(lambda: runs.run_days(lake, export, reports=True), points=1)
    for report in (lake.performance, lake.sla, lake.revenue, lake.status_summary):
        assert report.position() == lake.gold_marker.value() == 1
    assert_files_unchanged(lake, lambda: runs.run_days(lake, export, reports=True))


def test_failed_stage_skips_downstream_stages(spark, lake, odd_dir):
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(1):
        runs.run_days(lake, read_table(spark, odd_dir, "sheet_rows"))
    assert (
        lake.bronze.exists()
        and not lake.silver.exists()
        and not lake.lead_current.exists()
    )


def test_silver_refresh_does_not_double_count_when_commits_arrive_after_crash(
    spark, lake, odd_dir
):
    feed = read_table(spark, odd_dir, "bronze_changes")
    silver.refresh_silver(lake, read_changes(feed, 0, 1))
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(2):
        silver.refresh_silver(lake, read_changes(feed, 0, 8))
    assert (lake.bronze_balance.position(), lake.silver_marker.value()) == (9, 2)
    run_with_crashes(lambda: silver.refresh_silver(lake, feed), points=3)
    assert_matches_sql(
        lake.silver.read(), odd_dir, silver_sql.SILVER_WITH_DELETES_APPLIED
    )
    assert_feed_matches_silver(lake)
    assert lake.silver_marker.value() == 16
    assert_files_unchanged(lake, lambda: silver.refresh_silver(lake, feed))


def test_mirror_rejects_conflicting_changes_without_writing(spark, lake, odd_dir):
    feed = read_table(spark, odd_dir, "silver_changes")
    with pytest.raises(ValueError, match="compete"):
        silver.mirror_silver(
            lake, feed.union(feed.withColumn("Country", F.lit("elsewhere")))
        )
    assert not lake.silver_mirror.exists()


def test_gold_refresh_recovers_from_crashes_and_is_idempotent(spark, lake, odd_dir):
    lines, feed = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    gold.build_gold(lake, lines)

    def refresh():
        gold.refresh_gold(lake, apply_changes(lines, feed, LINE_KEY), feed)

    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(4):
        refresh()
    assert not lake.gold_marker.exists()
    run_with_crashes(refresh, points=2)
    assert_matches_sql(lake.performance.read(), odd_dir, gold_sql.REFRESHED_PERFORMANCE)
    assert_histories_match_sql(lake, odd_dir, shared_sql.LIVE_LINES)
    assert_files_unchanged(lake, refresh)


def test_delete_only_commit_removes_lead_and_advances_checkpoint(spark, lake, odd_dir):
    lines = read_table(spark, odd_dir, "silver_lines")
    for snapshot in (lines, lines.where("InvoiceNo != 'HOT'")):
        lake.silver.overwrite(snapshot)
        gold.refresh_gold(lake, *lake.silver.with_feed())
    assert lake.gold_marker.value() == 2
    for table in (
        lake.lead_current,
        lake.status_history,
        lake.agent_history,
        lake.performance,
    ):
        assert (
            table.read().where("LeadID = 'HOT'").isEmpty()
            and not table.read().isEmpty()
        )


def test_merge_writes_one_interval_per_event_and_recovers_from_crashes(
    spark, lake, odd_dir, cut_keys
):
    adopt(lake, odd_dir, "lead_current")
    feed = read_table(spark, odd_dir, "silver_changes")
    run_with_crashes(lambda: gold.merge_gold(lake, feed), points=3)
    assert_matches_sql(lake.lead_current.read(), odd_dir, gold_sql.MERGED_LEADS)
    intervals_sql = f"""
        SELECT InvoiceNo AS LeadID, {shared_sql.STATUS} AS Status, InvoiceDate AS StatusStartDate,
            lead(InvoiceDate) OVER (PARTITION BY InvoiceNo ORDER BY InvoiceDate NULLS FIRST,
                StockCode NULLS FIRST, _commit_version, _change_type) AS StatusEndDate
        FROM silver_changes WHERE {shared_sql.IS_UPSERT}"""
    status_history = lake.status_history.read()
    assert_matches_sql(
        status_history.select(status_history.columns[:4]), odd_dir, intervals_sql
    )
    assert lake.agent_history.read().count() == status_history.count()
    assert lake.merge_marker.value() == 16
    assert_files_unchanged(lake, lambda: gold.merge_gold(lake, feed))


def test_incremental_gold_merges_match_full_build(spark, lake, odd_dir):
    feed = read_table(spark, odd_dir, "bronze_changes")
    for version in (8, 15):
        silver.build_silver(lake, read_changes(feed, 0, version))
        gold.merge_gold(lake, lake.silver.feed.read())
    lines_sql = f"({silver_sql.SILVER_IGNORING_DELETES})"
    assert_matches_sql(
        lake.lead_current.read(),
        odd_dir,
        f"FROM {shared_sql.current_leads_sql(lines_sql)}",
    )
    assert_histories_match_sql(lake, odd_dir, lines_sql)
    assert_feed_matches_silver(lake)


@pytest.mark.parametrize(
    "publish, feed_of, sql",
    [
        (gold_feeds.publish_lead_changes, "lead_changes", gold_sql.LEAD_CHANGES),
        (
            gold_feeds.publish_history_changes,
            "history_changes",
            gold_sql.HISTORY_CHANGES,
        ),
        (gold_feeds.publish_kpi_changes, "kpis.feed", gold_sql.KPI_CHANGES),
    ],
    ids=["leads", "histories", "kpis"],
)
def test_gold_feeds_are_unaffected_by_crashes_or_commit_batching(
    spark, lake, odd_dir, monkeypatch, publish, feed_of, sql
):
    monkeypatch.setattr(gold_feeds, "COMMITS_PER_PASS", 3)
    lines, feed = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    publish(lake, lines, read_changes(feed, 0, 1))
    run_with_crashes(lambda: publish(lake, lines, feed), points=1)
    published_feed = attrgetter(feed_of)(lake).read()
    assert_matches_sql(published_feed.drop(COMMIT_TIMESTAMP), odd_dir, sql)
    assert set(
        to_multiset(published_feed.select(COMMIT_VERSION, COMMIT_TIMESTAMP))
    ) == set(to_multiset(feed.select(COMMIT_VERSION, COMMIT_TIMESTAMP)))
    assert_files_unchanged(lake, lambda: publish(lake, lines, feed))


def test_refine_gold_repairs_flags_without_rewinding_checkpoint(lake, odd_dir):
    adopt(lake, odd_dir, "lead_current", "status_history", "agent_history")
    repairs.refine_gold(lake)
    assert (lake.gold_marker.exists(), lake.gold_marker.value()) == (True, 0)
    lake.gold_marker.advance(7)
    run_with_crashes(lambda: repairs.refine_gold(lake), points=1)
    assert lake.gold_marker.value() == 7
    assert_matches_sql(
        lake.status_history.read(), odd_dir, repairs_sql.REPAIRED_STATUS_FLAGS
    )
    assert_matches_sql(
        lake.agent_history.read(), odd_dir, repairs_sql.REPAIRED_AGENT_FLAGS
    )


def test_flag_late_arrivals_is_idempotent(lake, odd_dir):
    adopt(lake, odd_dir, "status_history", "agent_history")
    snapshots = []
    for _ in range(2):
        repairs.flag_late_arrivals(lake)
        snapshots.append(
            (
                to_multiset(lake.status_history.read()),
                to_multiset(lake.agent_history.read()),
            )
        )
    assert snapshots[0] == snapshots[1]


def test_merge_late_lines_is_idempotent(spark, lake, odd_dir):
    adopt(lake, odd_dir, "status_history", "agent_history")
    for _ in range(2):
        repairs.merge_late_lines(lake, read_table(spark, odd_dir, "late_lines"))
    assert_matches_sql(
        lake.status_history.read(), odd_dir, repairs_sql.RESTITCHED_STATUS_HISTORY
    )
    assert_matches_sql(
        lake.agent_history.read(), odd_dir, streams_sql.REBUILT_AGENT_HISTORY
    )
