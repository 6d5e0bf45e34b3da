"""Queries that run the streaming jobs until all input is processed.

The input is published in batches. After each batch, the stream starts, processes the new data and
stops, so every batch after the first also exercises a restart from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import drop_change_metadata
from leadlake.plans.gold import AGENT_SPEC
from leadlake.queries.inputs import (
    NUM_BATCHES,
    stage_workbooks,
    publish_arrivals,
    publish_commits,
    read_table,
    read_tables,
    create_scratch_lakehouse,
)
from leadlake.schemas import LINE
from leadlake.sources.tables import create_empty_df
from leadlake.sources.workbooks import with_archived_names
from leadlake.streaming import activity, bronze, gold, silver


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into Bronze in micro-batches and return the table."""
    lake = create_scratch_lakehouse(spark)
    folder, file_count = stage_workbooks(spark, data_dir)
    batch_size = file_count // NUM_BATCHES + 1
    bronze.append_workbooks(lake, folder, files_per_batch=batch_size).awaitTermination()
    lines = drop_change_metadata(lake.delivered_lines.read())
    return with_archived_names(lines, read_table(spark, data_dir, "workbooks"))


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered lines, dropping redeliveries but keeping corrections."""
    lake = create_scratch_lakehouse(spark)
    for deliveries in publish_arrivals(read_table(spark, data_dir, "late_lines")):
        bronze.deduplicate_lines(lake, deliveries).awaitTermination()
    return drop_change_metadata(lake.distinct_lines.read())


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze inserts and updates into Silver and return each line with its version."""
    lake = create_scratch_lakehouse(spark)
    for feed in publish_commits(read_table(spark, data_dir, "bronze_changes")):
        silver.follow_upserts(lake, feed).awaitTermination()
    return lake.versioned_silver.read()


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the Bronze-to-Silver and Silver-to-Gold streams and return each lead's totals."""
    lake = create_scratch_lakehouse(spark)
    for feed in publish_commits(read_table(spark, data_dir, "bronze_changes")):
        silver.follow_bronze(lake, feed).awaitTermination()
        silver_feed = lake.silver.feed.read_stream()
        gold.follow_current(
            lake, create_empty_df(spark, LINE), silver_feed
        ).awaitTermination()
    return lake.lead_current.read().select(
        "LeadID", "TotalCalls", "TotalChats", "LastUpdatedAt"
    )


def _run_silver_stream(
    spark: SparkSession,
    data_dir: str,
    follow: Callable[[Lakehouse, DataFrame, DataFrame], StreamingQuery],
) -> Lakehouse:
    lake = create_scratch_lakehouse(spark)
    lines, changes = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    for feed in publish_commits(changes):
        follow(lake, lines, feed).awaitTermination()
    return lake


def stream_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Silver change feed into the current lead table and return the table."""
    return _run_silver_stream(spark, data_dir, gold.follow_current).lead_current.read()


def stream_agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads, calls and chats by current agent and status from the Silver change feed."""
    return _run_silver_stream(
        spark, data_dir, gold.follow_workload
    ).agent_workload.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily revenue by country from the Silver change feed."""
    return _run_silver_stream(spark, data_dir, gold.follow_revenue).daily_revenue.read()


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract SLA alerts from the Silver change feed and return those still active."""
    return _run_silver_stream(spark, data_dir, gold.follow_sla_alerts).sla_alerts.read()


def stream_late_agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving lines into the stored agent history and return the updated history."""
    lake = create_scratch_lakehouse(spark, data_dir, "agent_history")
    for late_lines in publish_arrivals(read_table(spark, data_dir, "late_lines")):
        gold.follow_late_lines(lake, late_lines, AGENT_SPEC).awaitTermination()
    return lake.agent_history.read()


def stream_agent_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver change feed inserts per agent in sliding seven-day windows."""
    lake = create_scratch_lakehouse(spark)
    for feed in publish_commits(read_table(spark, data_dir, "silver_changes")):
        activity.follow_agent_activity(lake, feed).awaitTermination()
    return lake.agent_activity.read()


def stream_lead_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize Silver change feed inserts per lead, splitting on gaps of more than 48 hours."""
    lake = create_scratch_lakehouse(spark)
    for feed in publish_commits(read_table(spark, data_dir, "silver_changes")):
        activity.follow_sessions(lake, feed).awaitTermination()
    return lake.lead_sessions.read()
