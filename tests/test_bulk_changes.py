"""Test that bulk changes need few shuffles and produce the same result as a full rebuild."""

import re
from pathlib import Path
from unittest import mock

import pytest

from leadlake.jobs import gold as jobs
from leadlake.jobs.runs import run_days
from leadlake.operators.sequences import OrderedRows
from leadlake.plans import gold as plans
from leadlake.plans import gold_feeds
from leadlake.queries import gold, gold_sql, silver, silver_sql, streams, streams_sql
from leadlake.queries.inputs import read_tables
from leadlake.schemas import KPI
from leadlake.session import default_settings
from leadlake.sources import feeds, histories, layout, tables
from leadlake.sources.layout import SMALL_BYTES_SETTING
from tests.compare import assert_matches_sql, to_multiset

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def bulky(spark, cut_keys, monkeypatch):
    """Force the large-table code path and assert that history tables are fully rewritten, never patched."""
    monkeypatch.setattr(histories, "BULK_EVENTS", 0, raising=False)
    with (
        default_settings(spark, {SMALL_BYTES_SETTING: "0"}),
        mock.patch.object(
            tables, "write_in_key_order", wraps=tables.write_in_key_order
        ) as write_spy,
    ):
        yield
    written_paths = [Path(call.args[1]) for call in write_spy.call_args_list]
    write_types = {
        path.name.split("-")[1]
        for path in written_paths
        if path.parent.match("*_history")
    }
    assert write_types == {"full"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_history_feed_sorts_once_with_bounded_partition_size(
    spark, odd_dir, cut_keys, monkeypatch, capsys
):
    monkeypatch.setattr(gold_feeds, "TASK_EVENTS", 50, raising=False)
    lines_df, feed_df = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    with mock.patch.object(
        OrderedRows, "with_columns", autospec=True, side_effect=OrderedRows.with_columns
    ) as with_columns_spy:
        changes_df = gold_feeds.history_changes(lines_df, feed_df)
    events_df = with_columns_spy.call_args.args[0].sliced
    assert events_df.rdd.getNumPartitions() > events_df.count() / 50 > 1
    windows = re.findall(
        r"windowspecdefinition\(.*?specifiedwindowframe",
        get_query_plan(changes_df, capsys),
    )
    assert windows and all("_slice#" in window for window in windows)


def test_bulk_refresh_rewrites_history_tables(spark, odd_dir, bulky):
    result_df = gold.gold_incremental(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, gold_sql.REFRESHED_PERFORMANCE)


def test_bulk_refresh_recovers_after_restart(spark, odd_dir, bulky):
    result_df = gold.gold_restart_recovery(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, gold_sql.REFRESHED_HISTORIES)


def test_performance_feed_captures_bulk_refresh_changes(spark, odd_dir, bulky):
    result_df = gold.performance_change_feed(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, gold_sql.PERFORMANCE_CHANGES)


def test_silver_refresh_shuffles_only_for_joins(spark, odd_dir, capsys):
    with (
        default_settings(spark, NO_BROADCAST_CONF),
        mock.patch.object(
            feeds, "write_in_key_order", wraps=feeds.write_in_key_order
        ) as write_spy,
    ):
        result_df = silver.silver_incremental(spark, odd_dir)
        plan = get_query_plan(write_spy.call_args.args[0], capsys)
    assert_matches_sql(result_df, odd_dir, silver_sql.SILVER_WITH_DELETES_APPLIED)
    assert "partial_max" in plan
    assert not re.search(r"Exchange.*\n.*functions=\[partial_", plan)


def test_bulk_late_arriving_lines_rewrite_agent_history(spark, odd_dir, bulky):
    result_df = streams.stream_late_agent_history(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, streams_sql.REBUILT_AGENT_HISTORY)


def test_kpi_feed_computes_line_states_once(spark, odd_dir, capsys):
    lines_df, feed_df = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    changes_df = gold_feeds.compute_kpi_changes(
        tables.create_empty_df(spark, KPI), lines_df, feed_df
    )
    assert get_query_plan(changes_df, capsys).count("LeftSemi") <= 1


def test_daily_lead_metrics_are_not_broadcast(spark, odd_dir, capsys):
    with mock.patch.object(
        tables, "write_in_key_order", wraps=tables.write_in_key_order
    ) as write_spy:
        result_df = gold.daily_kpi_job(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, gold_sql.DAILY_LEAD_METRICS)
    metrics_df, path = write_spy.call_args.args[:2]
    assert "journal" in path and not re.search(
        "BroadcastHashJoin.*Inner", get_query_plan(metrics_df, capsys)
    )


def test_bulk_export_writes_no_history_patches_to_broadcast(spark, odd_dir, bulky):
    result_df = gold.daily_refresh_job(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, gold_sql.LEADS_OF_LATEST_EXPORT)


def test_bulk_restart_writes_history_without_shuffle_joins(
    spark, odd_dir, bulky, capsys
):
    with (
        default_settings(spark, NO_BROADCAST_CONF),
        mock.patch.object(
            tables, "write_in_key_order", wraps=tables.write_in_key_order
        ) as write_spy,
    ):
        gold.gold_restart_recovery(spark, odd_dir)
        history_dfs = [
            call.args[0]
            for call in write_spy.call_args_list
            if "_history" in call.args[1]
        ]
        plan = "".join(get_query_plan(df, capsys) for df in history_dfs)
    assert len(history_dfs) == 5 and "Window" in plan
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)


def test_bulk_refresh_preserves_unchanged_leads(
    spark, lake, odd_dir, bulky, monkeypatch
):
    monkeypatch.setattr(layout, "TASK_ROWS", 100, raising=False)
    lines_df, *history_dfs = read_tables(
        spark, odd_dir, "silver_lines", "status_history", "agent_history"
    )
    initial_histories = dict(
        zip((lake.status_history, lake.agent_history), history_dfs)
    )
    for table, df in initial_histories.items():
        table.write(df)
    changed_leads = sorted(
        {lead for df in (lines_df, *history_dfs) for lead, *_ in df.collect()}
    )[::2]
    changes_df = spark.createDataFrame(
        [(lead,) for lead in changed_leads], "InvoiceNo string"
    )
    jobs.refresh_leads(
        [lake.lead_current, *initial_histories],
        lambda keys: keys.rows_of(lines_df),
        changes_df,
    )

    events_df = plans.build_lead_events(
        lines_df.where(lines_df.InvoiceNo.isin(changed_leads))
    )
    assert to_multiset(lake.lead_current.read()) == to_multiset(
        plans.build_current_leads(events_df)
    )
    for table, df in initial_histories.items():
        unchanged_rows = to_multiset(df.where(~df.LeadID.isin(changed_leads)))
        rebuilt_rows = to_multiset(
            plans.build_lead_history(plans.build_event_intervals(events_df), table.spec)
        )
        assert (
            unchanged_rows
            and rebuilt_rows
            and to_multiset(table.read()) == unchanged_rows + rebuilt_rows
        )


def test_history_sort_has_bounded_partition_size(spark, odd_dir, cut_keys, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 20, raising=False)
    (lines_df,) = read_tables(spark, odd_dir, "silver_lines")
    with default_settings(spark, {SMALL_BYTES_SETTING: "0"}):
        intervals_df = plans.build_event_intervals(plans.build_lead_events(lines_df))
    assert intervals_df.rdd.getNumPartitions() > lines_df.count() / 20 > 1


@pytest.mark.parametrize("few_changes", [0, 100_000])
def test_performance_feed_avoids_shuffling_lead_commit_pairs(
    spark, odd_dir, monkeypatch, capsys, few_changes
):
    monkeypatch.setattr(gold_feeds, "FEW_CHANGES", few_changes, raising=False)
    lines_df, feed_df = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    changes_df = gold_feeds.performance_changes(lines_df, feed_df)
    after_last_shuffle = get_query_plan(changes_df, capsys).split("- Exchange")[0]
    assert (
        "BroadcastHashJoin" in after_last_shuffle and "Window" not in after_last_shuffle
    )
    assert_matches_sql(changes_df, odd_dir, gold_sql.PERFORMANCE_CHANGES)


def test_subsequent_exports_use_only_required_range_partitions(
    spark, lake, odd_dir, bulky
):
    (exports_df,) = read_tables(spark, odd_dir, "sheet_rows")
    df_class, call_counts = type(exports_df), []
    with mock.patch.object(
        df_class,
        "repartitionByRange",
        autospec=True,
        side_effect=df_class.repartitionByRange,
    ) as repartition_spy:
        run_days(
            lake,
            exports_df,
            after_day=lambda day: call_counts.append(repartition_spy.call_count),
        )
    partition_counts = [
        call.args[1] for call in repartition_spy.call_args_list[call_counts[0] :]
    ]
    assert partition_counts and all(
        isinstance(count, int) and count == 1 for count in partition_counts
    )
    assert_matches_sql(
        lake.lead_current.read(), odd_dir, gold_sql.LEADS_OF_LATEST_EXPORT
    )
