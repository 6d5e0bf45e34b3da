"""End-to-end CLI tests that invoke commands as a scheduler would."""

import os
import shutil

import pytest

from leadlake.cli import main
from leadlake.operators.changes import apply_changes, replay_feed
from leadlake.plans.engagement import rank_leads_by_engagement, status_summary
from leadlake.plans.gold_feeds import compute_kpi_totals
from leadlake.plans.revenue import build_revenue_rollup
from leadlake.plans.sla import flag_sla_breaches
from leadlake.queries import (
    gold_sql,
    repairs_sql,
    reports_sql,
    silver_sql,
    sla_sql,
    streams_sql,
)
from leadlake.queries.inputs import stage_workbooks, read_table, table_path
from leadlake.sources.exports import write_exports
from tests.compare import assert_matches_sql, to_multiset


def test_runs_individual_stages_from_workbooks(spark, lake, odd_dir, run, capsys):
    run("ingest-workbooks", stage_workbooks(spark, odd_dir)[0])
    for command in ("build-silver", "merge-gold", "flag-late-arrivals", "refine-gold"):
        run(command)
    for report in ("sla", "revenue", "status-summary", "quarantine", "daily-sketches"):
        run(f"publish-{report}")
        assert not lake.stores()[report.replace("-", "_")].read().isEmpty()
    run("publish-lead-changes")
    assert lake.lead_changes.read().count() == lake.performance.read().count() > 0
    run("show", "performance")
    run("superseded")
    output = capsys.readouterr().out
    assert (
        "EngagementScore" in output
        and f"{lake.root}/gold/agent_history/000000-full-0" in output
    )


def test_daily_run_from_csv(spark, lake, odd_dir, run, tmp_path):
    write_exports(read_table(spark, odd_dir, "sheet_rows"), str(tmp_path / "csv"))
    run("daily", str(tmp_path / "csv"))
    assert_matches_sql(
        lake.lead_current.read(), odd_dir, gold_sql.LEADS_OF_LATEST_EXPORT
    )
    current_leads = lake.lead_current.read()
    lines = lake.silver.read()
    assert to_multiset(lake.performance.read()) == to_multiset(
        rank_leads_by_engagement(current_leads)
    )
    assert to_multiset(lake.status_summary.read()) == to_multiset(
        status_summary(current_leads)
    )
    assert to_multiset(lake.revenue.read()) == to_multiset(build_revenue_rollup(lines))
    assert to_multiset(lake.sla.read()) == to_multiset(
        flag_sla_breaches(lake.agent_history.read())
    )
    for name in ("kpi", "performance"):
        run(f"publish-{name}-changes")
    assert to_multiset(lake.kpis.read()) == to_multiset(compute_kpi_totals(lines))
    assert to_multiset(replay_feed(lake.performance_changes.read())) == to_multiset(
        lake.performance.read()
    )
    run("restore-bronze", "0")
    assert lake.restored_bronze.read().count() == 120


def test_streams_from_imported_silver_feed(lake, small_dir, run):
    run("import-rows", "silver", table_path(small_dir, "silver_lines"))
    run("import-feed", "silver", table_path(small_dir, "silver_changes"))
    run("stream-current", "--files-per-batch", "10")
    assert_matches_sql(lake.lead_current.read(), small_dir, streams_sql.CURRENT_LEADS)
    run("stream-revenue")
    assert_matches_sql(lake.daily_revenue.read(), small_dir, streams_sql.DAILY_REVENUE)
    run("stream-workload")
    assert_matches_sql(
        lake.agent_workload.read(), small_dir, streams_sql.AGENT_WORKLOAD
    )
    run("stream-sla-alerts")
    assert_matches_sql(lake.sla_alerts.read(), small_dir, streams_sql.ACTIVE_ALERTS)
    run("stream-activity")
    run("stream-sessions")
    assert (
        not lake.agent_activity.read().isEmpty()
        and not lake.lead_sessions.read().isEmpty()
    )
    run("mirror-silver")
    assert to_multiset(lake.silver_mirror.read()) == to_multiset(lake.silver.read())


def test_refreshes_from_imported_bronze_feed(lake, odd_dir, run):
    run("import-feed", "bronze", table_path(odd_dir, "bronze_changes"))
    run("refresh-silver")
    run("refresh-gold")
    assert_matches_sql(
        lake.silver.read(), odd_dir, silver_sql.SILVER_WITH_DELETES_APPLIED
    )
    assert lake.status_history.read().count() == lake.silver.read().count()


def test_streams_workbooks_to_silver(spark, lake, odd_dir, run):
    run("stream-workbooks", stage_workbooks(spark, odd_dir)[0])
    run("stream-silver", "--from-deliveries")
    keys = (
        lake.delivered_lines.read()
        .select("InvoiceNo", "StockCode")
        .dropna(subset="InvoiceNo")
    )
    assert lake.silver.read().count() == keys.distinct().count() > 0


def test_runs_jobs_on_adopted_history_tables(lake, odd_dir, run):
    for name in ("status_history", "agent_history"):
        run("adopt", name, table_path(odd_dir, name))
    run("publish-sla")
    assert_matches_sql(lake.sla.read(), odd_dir, sla_sql.SLA_BREACHES)
    run("absorb-late-lines", table_path(odd_dir, "late_lines"))
    assert_matches_sql(
        lake.status_history.read(), odd_dir, repairs_sql.RESTITCHED_STATUS_HISTORY
    )


def test_replaying_lead_changes_reproduces_current_table(spark, lake, odd_dir, run):
    exports = read_table(spark, odd_dir, "sheet_rows")
    for export_date in ("2025-03-08", "2025-03-09"):
        lake.bronze.overwrite(exports.where(exports.export_date == export_date))
        run("sync-silver")
        run("publish-lead-changes")
    run("build-gold")
    run("publish-performance")
    current_leads = lake.lead_current.read()
    assert to_multiset(
        apply_changes(current_leads.limit(0), lake.lead_changes.read())
    ) == to_multiset(current_leads)
    assert lake.performance.read().count() == current_leads.count()


def test_processes_late_lines_regardless_of_file_mtime(
    spark, lake, odd_dir, run, tmp_path
):
    inbox = tmp_path / "inbox"
    late_lines = read_table(spark, odd_dir, "late_lines")
    for name in ("status_history", "agent_history"):
        run("adopt", name, table_path(odd_dir, name))

    def run_streams():
        for stream in ("status-history", "agent-history", "distinct-lines"):
            run(f"stream-{stream}", str(inbox))

    late_lines.limit(5).write.parquet(str(inbox))
    run_streams()
    os.utime(shutil.copy(table_path(odd_dir, "late_lines"), inbox), (86_400, 86_400))
    run_streams()
    assert_matches_sql(
        lake.status_history.read(), odd_dir, repairs_sql.RESTITCHED_STATUS_HISTORY
    )
    assert_matches_sql(
        lake.agent_history.read(), odd_dir, streams_sql.REBUILT_AGENT_HISTORY
    )
    assert (
        lake.distinct_lines.read().count()
        == late_lines.drop("arrived_at").distinct().count()
    )


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    main(["query", "revenue_trend", odd_dir, "--output", str(tmp_path / "trend")])
    trend = spark.read.parquet(str(tmp_path / "trend"))
    assert_matches_sql(trend, odd_dir, reports_sql.REVENUE_TREND)


def test_compact_and_locate_print_parquet_paths(spark, odd_dir, run, capsys):
    run("import-rows", "silver", table_path(odd_dir, "silver_lines"))
    run("publish-revenue")
    run("compact", "silver")
    run("compact", "silver")
    run("locate", "revenue")
    silver_path, recompacted_path, revenue_path = capsys.readouterr().out.splitlines()
    assert silver_path == recompacted_path
    assert_matches_sql(spark.read.parquet(silver_path), odd_dir, "FROM silver_lines")
    assert_matches_sql(
        spark.read.parquet(revenue_path), odd_dir, reports_sql.REVENUE_ROLLUP
    )


def test_silver_import_rejects_duplicate_keys(lake, odd_dir, run):
    with pytest.raises(ValueError, match="compete"):
        run("import-rows", "silver", table_path(odd_dir, "late_lines"))
    assert not lake.silver.exists()


def test_unknown_table_error_lists_valid_tables(run):
    with pytest.raises(SystemExit, match="lead_current"):
        run("show", "leeds")
