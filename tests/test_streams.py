"""Streaming queries produce correct results regardless of input order or crash point."""

import pytest
from pyspark.sql import functions as F

from leadlake.operators.changes import apply_changes, as_inserts
from leadlake.plans.gold import AGENT_SPEC, STATUS_SPEC
from leadlake.queries import repairs_sql, silver_sql, streams, streams_sql
from leadlake.queries.inputs import (
    publish_arrivals,
    read_table,
    read_tables,
    table_path,
)
from leadlake.schemas import LINE_COLUMNS
from leadlake.streaming import activity, bronze, gold, silver
from leadlake.streaming.runner import is_batch_pending
from tests.compare import assert_matches_sql, to_multiset
from tests.crashes import run_with_crashes
from tests.tables import build_workbook


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Stream rows in two random halves, crashing after each of the second batch's ``writes``."""

    def run(df, start_query, writes):
        input_dir = str(tmp_path / "inbox")

        def run_query():
            start_query(
                spark.readStream.schema(df.schema).parquet(input_dir)
            ).awaitTermination()

        first_df, second_df = df.randomSplit([0.5, 0.5], seed=3)
        first_df.write.parquet(input_dir)
        run_query()
        second_df.write.mode("append").parquet(input_dir)
        run_with_crashes(run_query, points=writes)

    return run


@pytest.mark.parametrize(
    "follow, table, writes, sql",
    [
        (gold.follow_current, "lead_current", 2, streams_sql.CURRENT_LEADS),
        (gold.follow_workload, "agent_workload", 3, streams_sql.AGENT_WORKLOAD),
        (gold.follow_revenue, "daily_revenue", 2, streams_sql.DAILY_REVENUE),
        (gold.follow_sla_alerts, "sla_alerts", 2, streams_sql.ACTIVE_ALERTS),
    ],
    ids=["current", "workload", "revenue", "alerts"],
)
def test_gold_streams(spark, lake, odd_dir, run_roughly, follow, table, writes, sql):
    lines_df, changes_df = read_tables(spark, odd_dir, "silver_lines", "silver_changes")
    run_roughly(changes_df, lambda stream: follow(lake, lines_df, stream), writes)
    assert_matches_sql(lake.stores()[table].read(), odd_dir, sql)
    if table == "sla_alerts":
        active_df, alert_changes_df = lake.sla_alerts.with_feed()
        assert not alert_changes_df.where("_change_type = 'delete'").isEmpty()
        assert to_multiset(
            apply_changes(active_df.limit(0), alert_changes_df)
        ) == to_multiset(active_df)


@pytest.mark.parametrize(
    "follow, table, writes, sql",
    [
        (silver.follow_upserts, "versioned_silver", 1, silver_sql.VERSIONED_SILVER),
        (silver.follow_bronze, "silver", 2, silver_sql.SILVER_WITH_DELETES_APPLIED),
    ],
    ids=["upserts", "deletes"],
)
def test_silver_streams(spark, lake, odd_dir, run_roughly, follow, table, writes, sql):
    changes_df = read_table(spark, odd_dir, "bronze_changes")
    run_roughly(changes_df, lambda stream: follow(lake, stream), writes)
    assert_matches_sql(lake.stores()[table].read(), odd_dir, sql)


@pytest.mark.parametrize(
    "follow, table, sql",
    [
        (activity.follow_sessions, "lead_sessions", streams_sql.LEAD_SESSIONS),
        (
            activity.follow_agent_activity,
            "agent_activity",
            streams_sql.AGENT_ACTIVITY_WINDOWS,
        ),
    ],
    ids=["sessions", "windows"],
)
def test_activity_streams(spark, lake, odd_dir, run_roughly, follow, table, sql):
    changes_df = read_table(spark, odd_dir, "silver_changes")
    run_roughly(changes_df, lambda stream: follow(lake, stream), writes=1)
    assert_matches_sql(lake.stores()[table].read(), odd_dir, sql)


@pytest.mark.parametrize(
    "spec, table, sql",
    [
        (STATUS_SPEC, "status_history", repairs_sql.RESTITCHED_STATUS_HISTORY),
        (AGENT_SPEC, "agent_history", streams_sql.REBUILT_AGENT_HISTORY),
    ],
    ids=["status", "agent"],
)
def test_late_line_streams(spark, lake, odd_dir, run_roughly, spec, table, sql):
    lake.history(spec).adopt(table_path(odd_dir, table))
    late_lines_df = read_table(spark, odd_dir, "late_lines")
    run_roughly(
        late_lines_df,
        lambda stream: gold.follow_late_lines(lake, stream, spec),
        writes=2,
    )
    assert_matches_sql(lake.history(spec).read(), odd_dir, sql)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_deduplication_emits_each_distinct_line_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    input_df = read_table(spark, folder, "late_lines")
    output_df = streams.stream_dedup_lines(spark, folder)
    assert to_multiset(output_df.select(*LINE_COLUMNS)) == to_multiset(
        set(to_multiset(input_df.select(*LINE_COLUMNS)))
    )
    assert to_multiset(output_df) <= to_multiset(input_df)


def test_deduplication_is_exactly_once_across_restarts(
    spark, lake, odd_dir, run_roughly
):
    input_df = read_table(spark, odd_dir, "late_lines")
    run_roughly(
        input_df, lambda stream: bronze.deduplicate_lines(lake, stream), writes=1
    )
    output_df = lake.distinct_lines.read().select(*LINE_COLUMNS)
    assert to_multiset(output_df) == to_multiset(
        input_df.select(*LINE_COLUMNS).distinct()
    )


def test_each_workbook_is_ingested_or_rejected_exactly_once(spark, lake, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()

    def run_query():
        bronze.append_workbooks(lake, str(folder), files_per_batch=2).awaitTermination()

    for name in "a_":
        (folder / f"{name}.xlsx").write_bytes(build_workbook([["1"], ["1"]]))
        (folder / f"{name}-bad.xlsx").write_text(
            "made up for the test, and no workbook"
        )
        run_with_crashes(run_query, points=2)
    ingested_df = lake.delivered_lines.read().select("file_name", "sheet_row")
    assert to_multiset(ingested_df) == to_multiset(
        (f"{name}.xlsx", row) for name in "a_" for row in (2, 3)
    )
    assert to_multiset(
        lake.rejected_deliveries.read().select("file_name", "verdict")
    ) == to_multiset((f"{name}-bad.xlsx", "unreadable") for name in "a_")


def test_running_stream_processes_new_commits(spark, lake, odd_dir):
    lines_df = read_table(spark, odd_dir, "silver_lines")
    query = gold.follow_revenue(
        lake, lines_df.limit(0), lake.silver.feed.read_stream(), "0 seconds"
    )
    try:
        for snapshot_df in (lines_df, lines_df.where("Quantity > 0")):
            lake.silver.overwrite(snapshot_df)
            query.processAllAvailable()
            assert (
                lake.daily_revenue.read().agg(F.sum("line_count")).first()[0]
                == snapshot_df.count()
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.stream_bronze_to_gold, streams_sql.LEAD_TOTALS_FROM_BRONZE),
        (streams.stream_daily_revenue, streams_sql.DAILY_REVENUE),
        (streams.stream_late_agent_history, streams_sql.REBUILT_AGENT_HISTORY),
    ],
    ids=["chain", "revenue", "late"],
)
def test_compaction_does_not_change_results(spark, odd_dir, compact_often, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_accepts_only_next_batch_or_replay_of_last_batch():
    assert is_batch_pending(5, batch_id=5) and not is_batch_pending(5, batch_id=4)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_batch_pending(5, batch_id=0)


def test_stream_rejects_table_ahead_of_checkpoint(spark, lake, odd_dir):
    input_df = read_table(spark, odd_dir, "late_lines")
    lake.distinct_lines.commit(as_inserts(input_df), version=4)
    with pytest.raises(Exception, match="has counted 5 batches"):
        bronze.deduplicate_lines(
            lake, next(publish_arrivals(input_df))
        ).awaitTermination()
