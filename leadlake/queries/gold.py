"""Build, refresh and rank the Gold lead tables, individually and in end-to-end pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.money import total_revenue
from leadlake.jobs import gold as jobs
from leadlake.jobs import gold_feeds
from leadlake.jobs.reports import publish_performance, publish_status_summary
from leadlake.jobs.runs import rebuild_all, run_days
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import apply_changes
from leadlake.operators.history import HistorySpec
from leadlake.plans import gold
from leadlake.queries.inputs import (
    stage_workbooks,
    iter_cumulative_feeds,
    read_table,
    read_tables,
    create_scratch_lakehouse,
)
from leadlake.schemas import COMMIT_TIMESTAMP, DAILY_LEAD_METRICS, LINE_KEY
from leadlake.sources.scratch import materialize
from leadlake.sources.tables import Table


def lead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each Silver line to a lead event with a status, an agent and activity counters."""
    return gold.build_lead_events(read_table(spark, data_dir, "silver_lines"))


def _merge_leads(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    table.upsert(gold.build_current_leads(lead_events(spark, data_dir)))
    return table.read()


def scd1_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial SCD Type 1 load of each lead's latest status, latest agent and totals."""
    return _merge_leads(spark, data_dir, create_scratch_lakehouse(spark).lead_current)


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Silver leads into the existing SCD Type 1 table, leaving other leads unchanged."""
    target = create_scratch_lakehouse(spark, data_dir, "lead_current").lead_current
    return _merge_leads(spark, data_dir, target)


def _store_history(spark: SparkSession, data_dir: str, spec: HistorySpec) -> DataFrame:
    table = create_scratch_lakehouse(spark).history(spec)
    table.write(
        gold.build_lead_history(
            gold.build_event_intervals(lead_events(spark, data_dir)), spec
        )
    )
    return table.read()


def scd2_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 status history, with one validity interval per lead event."""
    return _store_history(spark, data_dir, gold.STATUS_SPEC)


def scd2_agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 assignment history, with one validity interval per lead event."""
    return _store_history(spark, data_dir, gold.AGENT_SPEC)


def gold_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending Silver inserts and updates into Gold and return the current leads."""
    lake = create_scratch_lakehouse(spark, data_dir, "lead_current")
    jobs.merge_gold(lake, read_table(spark, data_dir, "silver_changes"))
    return lake.lead_current.read()


def _get_live_lines(initial_lines: DataFrame, feed: DataFrame) -> DataFrame:
    return apply_changes(
        initial_lines.select(*gold.EVENT_INPUT_COLUMNS), feed, LINE_KEY
    )


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, refresh it incrementally as the feed grows, and return the ranked leads."""
    lines, full_feed = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    lake = create_scratch_lakehouse(spark)
    jobs.build_gold(lake, lines)
    publish_performance(lake)
    for feed in iter_cumulative_feeds(full_feed):
        jobs.refresh_gold(lake, _get_live_lines(lines, feed), feed)
    return lake.performance.read()


def gold_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh that fails after writing one table, then recover by restarting it.

    Return the combined status and agent histories with the checkpoint version.
    """
    lines, feed = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    interrupted = create_scratch_lakehouse(spark)
    jobs.build_gold(interrupted, lines)
    # Silver is unchanged between the two runs, so apply its commits and materialize it once.
    live_lines = materialize(_get_live_lines(lines, feed), "live-lines")
    jobs.refresh_leads(
        [interrupted.status_history],
        lambda affected: affected.rows_of(live_lines),
        feed,
    )

    lake = Lakehouse(spark, interrupted.root)
    jobs.refresh_gold(lake, live_lines, feed, rerank=False)
    histories = gold.combine_histories(
        lake.status_history.read(), lake.agent_history.read()
    )
    return histories.withColumn(
        "next_version", F.lit(lake.gold_marker.value()).cast("long")
    )


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the changes to the current leads table for each Silver commit."""
    lines, feed = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    lake = create_scratch_lakehouse(spark)
    gold_feeds.publish_lead_changes(lake, lines, feed)
    return lake.lead_changes.read().drop(COMMIT_TIMESTAMP)


def _build_current_gold(
    spark: SparkSession, data_dir: str
) -> tuple[Lakehouse, DataFrame, DataFrame]:
    """Build up-to-date lead tables; return the lakehouse, initial Silver lines and change feed."""
    lines, feed = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    lake = create_scratch_lakehouse(spark)
    jobs.build_gold(lake, lines)
    jobs.refresh_gold(lake, _get_live_lines(lines, feed), feed, rerank=False)
    return lake, lines, feed


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both history tables and return the interval changes for each Silver commit."""
    lake, lines, feed = _build_current_gold(spark, data_dir)
    gold_feeds.publish_history_changes(lake, lines, feed)
    return lake.history_changes.read().drop(COMMIT_TIMESTAMP)


def performance_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lead rankings and return the row and rank changes for each Silver commit."""
    lake, lines, feed = _build_current_gold(spark, data_dir)
    publish_performance(lake)
    gold_feeds.publish_performance_changes(lake, lines, feed)
    return lake.performance_changes.read().drop(COMMIT_TIMESTAMP)


def kpi_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh revenue and the status summary, and return the KPI changes for each commit."""
    lake, lines, feed = _build_current_gold(spark, data_dir)
    publish_status_summary(lake)
    gold_feeds.publish_kpi_changes(lake, lines, feed)
    return lake.kpis.feed.read().drop(COMMIT_TIMESTAMP)


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each daily export through Bronze, Silver and Gold, and return the current leads."""
    lake = create_scratch_lakehouse(spark)
    run_days(lake, read_table(spark, data_dir, "sheet_rows"))
    return lake.lead_current.read()


def _join_ranks_and_breaches(lake: Lakehouse) -> DataFrame:
    breaches = (
        lake.sla.read()
        .groupBy("LeadID")
        .agg(F.count_if("SLA_breach").alias("sla_breaches"))
    )
    # Both sides contain every lead. Use a sort-merge join to avoid broadcasting via the driver.
    return lake.performance.read().join(breaches.hint("merge"), "LeadID")


def daily_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each daily export, refresh the reports, and return the daily lead metrics."""
    lake = create_scratch_lakehouse(spark)
    metrics_table = Table(spark, f"{lake.root}/journal", DAILY_LEAD_METRICS)

    def append_metrics(export_date: date) -> None:
        revenue = (
            gold.build_lead_events(lake.silver.read())
            .groupBy("LeadID")
            .agg(total_revenue())
        )
        metrics = _join_ranks_and_breaches(lake).join(revenue.hint("merge"), "LeadID")
        metrics_table.append(metrics.withColumn("export_date", F.lit(export_date)))

    run_days(
        lake,
        read_table(spark, data_dir, "sheet_rows"),
        reports=True,
        after_day=append_metrics,
    )
    return metrics_table.read()


def full_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the workbooks, and return each lead's rank and SLA breaches."""
    lake = create_scratch_lakehouse(spark)
    staging_dir, _ = stage_workbooks(spark, data_dir)
    rebuild_all(lake, staging_dir)
    return _join_ranks_and_breaches(lake).select(
        "LeadID",
        "LastUpdatedAt",
        "EngagementScore",
        "rank",
        "dense_rank",
        "sla_breaches",
    )
