"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from unittest import mock

import pytest

from leadlake.operators.merge import measured, filter_by_keys
from leadlake.plans.silver import build_silver_from_feed
from leadlake.queries import gold, lifecycle, repairs, reports, sla
from leadlake.queries.inputs import read_table, read_tables
from leadlake.session import default_settings
from leadlake.sources import tables


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        lifecycle.status_spells,
        lifecycle.lead_timeline,
        lifecycle.late_line_attribution,
        lifecycle.status_transitions,
        lifecycle.agent_handoffs,
        repairs.history_integrity_audit,
        reports.lead_revenue_rank,
        sla.sla_open_overdue,
        sla.late_sla_corrections,
    ],
    ids=lambda query: query.__name__,
)
def test_query_windows_are_partitioned_by_slice(
    spark, odd_dir, cut_keys, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    assert windows and all("_slice#" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        gold.scd2_status_history,
        gold.scd2_agent_history,
        repairs.late_arrival_restitch,
        sla.sla_breach_job,
    ],
    ids=lambda query: query.__name__,
)
def test_job_windows_are_bounded_by_slice_or_day(
    spark, odd_dir, cut_keys, plan_of, query
):
    with mock.patch.object(
        tables, "write_in_key_order", wraps=tables.write_in_key_order
    ) as write_spy:
        query(spark, odd_dir)
    plan = "".join(plan_of(call.args[0]) for call in write_spy.call_args_list)
    windows = re.findall(r"windowspecdefinition\(.*?specifiedwindowframe", plan)
    # A window over a lead's daily rows is safe: its size is bounded by the number of days.
    assert windows and all(re.search("_slice#|_day#", window) for window in windows)


@pytest.mark.parametrize("query", [lifecycle.status_spells, lifecycle.agent_handoffs])
def test_chained_lookups_scan_sliced_input_once(
    spark, odd_dir, cut_keys, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert plan.count("_history.parquet") == plan.count("cut-keys") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(LeadID#\d+, _slice", plan)) == 1


def test_chained_lookups_share_one_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(lifecycle.agent_handoffs(spark, odd_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(LeadID#\d+, (?:0, )?\d+\)", plan))
        == 1
    )


def test_silver_build_pushes_down_filters_and_shuffles_once(spark, odd_dir, plan_of):
    plan = plan_of(build_silver_from_feed(read_table(spark, odd_dir, "bronze_changes")))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "In(_change_type" in pushed_filters and "IsNotNull(InvoiceNo)" in pushed_filters
    )
    assert "_commit_timestamp" not in read_schema
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_top_leads_applies_group_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(reports.top_leads_per_agent(spark, odd_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_key_set_from_large_feed_uses_broadcast_join(spark, medium_dir, plan_of):
    lines, feed = read_tables(spark, medium_dir, "silver_lines", "silver_changes")
    last_commit_keys = feed.where("_commit_version = 19").select("InvoiceNo")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert "SortMergeJoin" in plan_of(filter_by_keys(lines, last_commit_keys))
        with measured(last_commit_keys) as affected_keys:
            assert "BroadcastHashJoin" in plan_of(affected_keys.rows_of(lines))


def test_skew_join_splits_hot_key_when_keys_cannot_be_broadcast(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    with default_settings(spark, skew_join_conf):
        matched_df = filter_by_keys(df, df.where("id < 30").select("key"))
        assert len(matched_df.collect()) == 100_020
        assert "skew=true" in plan_of(matched_df)
