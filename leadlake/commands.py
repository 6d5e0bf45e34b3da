"""Lakehouse commands. Each one runs a job with the stored tables it needs as input.

``cli`` exposes every public function here as a subcommand: parameters without a default become
positional arguments, and the rest become options.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.jobs import (
    bronze,
    corrections,
    gold,
    gold_feeds,
    repairs,
    reports,
    runs,
    silver,
)
from leadlake.lakehouse import Lakehouse
from leadlake.operators.merge import validate_unique_keys
from leadlake.plans.gold import AGENT_SPEC, STATUS_SPEC
from leadlake.schemas import LATE_LINE
from leadlake.sources import workbooks
from leadlake.sources.feeds import ChangeFeed, TrackedTable
from leadlake.sources.streams import stream_files
from leadlake.sources.tables import Table
from leadlake.streaming import activity as activity_streams
from leadlake.streaming import bronze as bronze_streams
from leadlake.streaming import gold as gold_streams
from leadlake.streaming import silver as silver_streams


def daily(lake: Lakehouse, folder: str) -> None:
    """Process each new CSV export incrementally through all layers and update the reports."""
    runs.run_csv_days(lake, folder)


def rebuild(lake: Lakehouse, folder: str) -> None:
    """Rebuild every layer from a folder of workbooks, including rankings and SLA breaches."""
    runs.rebuild_all(lake, folder)


def ingest_workbooks(
    lake: Lakehouse, folder: str, sheet: str = "Sheet1", start: str = "A1"
) -> None:
    """Overwrite Bronze from a folder of workbooks and record the rejected files."""
    bronze.ingest_workbooks(lake, folder, workbooks.SheetLayout(sheet, start))


def land_exports(lake: Lakehouse, folder: str) -> None:
    """Load a folder of daily CSV exports, preserving the raw values."""
    bronze.land_exports(lake, folder)


def restore_bronze(lake: Lakehouse, version: int) -> None:
    """Write a snapshot of Bronze as of a version to the restored_bronze table."""
    bronze.restore_bronze(lake, lake.bronze.feed.read(0, version), version)


def build_silver(lake: Lakehouse) -> None:
    """Rebuild Silver from all rows ever written to Bronze, ignoring deletes."""
    silver.build_silver(lake, lake.bronze.feed.read())


def refresh_silver(lake: Lakehouse) -> None:
    """Apply new Bronze commits to Silver, including deletes. Keep the last row added per key."""
    start = min(lake.silver_marker.value(), lake.bronze_balance.position())
    silver.refresh_silver(lake, lake.bronze.feed.read(start))


def sync_silver(lake: Lakehouse) -> None:
    """Sync Silver with the current Bronze snapshot, keeping the latest row per key by date."""
    silver.sync_silver(lake)


def mirror_silver(lake: Lakehouse) -> None:
    """Merge new Silver commits into the silver_mirror table."""
    silver.mirror_silver(lake, lake.silver.feed.read(lake.silver_mirror.position()))


def build_gold(lake: Lakehouse) -> None:
    """Rebuild the current lead table and both history tables from Silver."""
    gold.build_gold(lake, lake.silver.read())


def refresh_gold(lake: Lakehouse) -> None:
    """Recompute the changed leads and update the rankings. The result matches a full rebuild."""
    gold.refresh_gold_from_silver(lake)


def merge_gold(lake: Lakehouse) -> None:
    """Upsert leads from Silver's new events alone. Run it once after each build-silver."""
    gold.merge_gold(lake, lake.silver.feed.read(gold.next_merge_version(lake)))


def flag_late_arrivals(lake: Lakehouse) -> None:
    """Move the last-row flag to each lead's latest row in both history tables."""
    repairs.flag_late_arrivals(lake)


def refine_gold(lake: Lakehouse) -> None:
    """Repair all current-row flags in both history tables and rank the leads."""
    repairs.refine_gold(lake)


def absorb_late_lines(lake: Lakehouse, path: str) -> None:
    """Merge late-arriving and corrected lines from a Parquet table into both history tables."""
    repairs.merge_late_lines(lake, lake.spark.read.schema(LATE_LINE).parquet(path))


def publish_sla(lake: Lakehouse) -> None:
    """Publish the agent history with SLA breaches flagged."""
    reports.publish_sla(lake)


def publish_performance(lake: Lakehouse) -> None:
    """Publish the leads ranked by engagement."""
    reports.publish_performance(lake)


def publish_status_summary(lake: Lakehouse) -> None:
    """Publish lead, call and chat totals by current status."""
    reports.publish_status_summary(lake)


def publish_revenue(lake: Lakehouse) -> None:
    """Publish revenue by country, month and status."""
    reports.publish_revenue(lake, lake.silver.read())


def publish_daily_sketches(lake: Lakehouse) -> None:
    """Publish one sketch of the active leads per day."""
    reports.publish_daily_sketches(lake, lake.silver.read())


def publish_quarantine(lake: Lakehouse) -> None:
    """Quarantine the raw rows that are dropped or have values set to null in Silver."""
    reports.publish_quarantine(lake, lake.bronze.feed.read())


def publish_lead_changes(lake: Lakehouse) -> None:
    """Append one commit per new Silver commit to the current lead table's change feed."""
    gold_feeds.publish_lead_changes(
        lake, *_get_silver_snapshot_and_changes(lake, lake.lead_changes)
    )


def publish_history_changes(lake: Lakehouse) -> None:
    """Refresh Gold and append to the change feed of both history tables."""
    gold.refresh_gold_from_silver(lake, rerank=False)
    gold_feeds.publish_history_changes(
        lake, *_get_silver_snapshot_and_changes(lake, lake.history_changes)
    )


def publish_performance_changes(lake: Lakehouse) -> None:
    """Refresh and re-rank Gold, then append to the performance table's change feed."""
    gold.refresh_gold_from_silver(lake)
    gold_feeds.publish_performance_changes(
        lake, *_get_silver_snapshot_and_changes(lake, lake.performance_changes)
    )


def publish_kpi_changes(lake: Lakehouse) -> None:
    """Refresh revenue and the status summary, and append to the kpis table's change feed."""
    gold.refresh_gold_from_silver(lake, rerank=False)
    gold_feeds.publish_kpi_changes(
        lake, *_get_silver_snapshot_and_changes(lake, lake.kpis.feed)
    )
    if lake.status_summary.is_behind(lake.gold_marker.value()):
        reports.publish_status_summary(lake)


def merge_leads(lake: Lakehouse) -> None:
    """Merge leads whose ids differ only in case, spacing or leading zeros, in Silver and Gold."""
    corrections.merge_split_leads(lake)


def revert_commit(lake: Lakehouse, version: int) -> None:
    """Revert a Silver commit with a new commit. Report lines changed since in revert_conflicts."""
    corrections.revert_commit(lake, version)


def repair_drift(lake: Lakehouse) -> None:
    """Reconcile Silver and Gold with the current Bronze rows, reporting drift in drifted_leads."""
    corrections.repair_drift(lake, lake.bronze.feed.read())


def expire_changes(lake: Lakehouse, horizon: int) -> None:
    """Compact the Silver change feed up to a version, keeping one change per line."""
    lake.silver.feed.expire(horizon)


def stream_workbooks(
    lake: Lakehouse, folder: str, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Append each new workbook in a folder to the delivered_lines feed."""
    return bronze_streams.append_workbooks(lake, folder, every, files_per_batch)


def stream_silver(
    lake: Lakehouse,
    from_deliveries: bool = False,
    every: str = "",
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Stream Bronze changes, including deletes, into Silver and its change feed."""
    feed = lake.delivered_lines if from_deliveries else lake.bronze.feed
    return silver_streams.follow_bronze(lake, feed.read_stream(files_per_batch), every)


def stream_versioned_silver(
    lake: Lakehouse,
    from_deliveries: bool = False,
    every: str = "",
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Stream Bronze inserts and updates into the versioned_silver table."""
    feed = lake.delivered_lines if from_deliveries else lake.bronze.feed
    return silver_streams.follow_upserts(lake, feed.read_stream(files_per_batch), every)


def stream_current(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Maintain the current lead table from the Silver change feed."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return gold_streams.follow_current(
        lake, _get_initial_silver_snapshot(lake), feed, every
    )


def stream_workload(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Maintain lead, call and chat totals by agent and status."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return gold_streams.follow_workload(
        lake, _get_initial_silver_snapshot(lake), feed, every
    )


def stream_revenue(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Maintain daily revenue by country."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return gold_streams.follow_revenue(
        lake, _get_initial_silver_snapshot(lake), feed, every
    )


def stream_sla_alerts(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Emit SLA alerts and retract those invalidated by later changes."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return gold_streams.follow_sla_alerts(
        lake, _get_initial_silver_snapshot(lake), feed, every
    )


def stream_activity(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Maintain event counts per agent over sliding seven-day windows."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return activity_streams.follow_agent_activity(lake, feed, every)


def stream_sessions(
    lake: Lakehouse, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Maintain activity sessions for each lead."""
    feed = lake.silver.feed.read_stream(files_per_batch)
    return activity_streams.follow_sessions(lake, feed, every)


def stream_status_history(
    lake: Lakehouse, folder: str, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Stream late-arriving lines from a Parquet folder and merge them into the status history."""
    late_lines = stream_files(lake.spark, folder, LATE_LINE, files_per_batch)
    return gold_streams.follow_late_lines(lake, late_lines, STATUS_SPEC, every)


def stream_agent_history(
    lake: Lakehouse, folder: str, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Stream late-arriving lines from a Parquet folder and merge them into the agent history."""
    late_lines = stream_files(lake.spark, folder, LATE_LINE, files_per_batch)
    return gold_streams.follow_late_lines(lake, late_lines, AGENT_SPEC, every)


def stream_distinct_lines(
    lake: Lakehouse, folder: str, every: str = "", files_per_batch: int = 0
) -> StreamingQuery:
    """Deduplicate lines from a Parquet folder and append them to the distinct_lines feed."""
    lines = stream_files(lake.spark, folder, LATE_LINE, files_per_batch)
    return bronze_streams.deduplicate_lines(lake, lines, every)


def adopt(lake: Lakehouse, table: str, path: str) -> None:
    """Register existing Parquet data as the contents of a table, without copying it."""
    _store(lake, table, Table).adopt(path)


def import_rows(lake: Lakehouse, table: str, path: str) -> None:
    """Overwrite bronze or silver with existing Parquet data in a single commit."""
    target = _store(lake, table, TrackedTable)
    rows = lake.spark.read.parquet(path)
    if target.keys:
        validate_unique_keys(rows, target.keys)
    target.overwrite(rows)


def import_feed(lake: Lakehouse, table: str, path: str) -> None:
    """Append the commits of an existing Parquet change feed to bronze or silver."""
    target = _store(lake, table, TrackedTable)
    target.apply(lake.spark.read.schema(target.feed.schema).parquet(path))


def show(lake: Lakehouse, table: str) -> None:
    """Print the first rows of a stored table."""
    _store(lake, table).read().show()


def locate(lake: Lakehouse, table: str) -> None:
    """Print a table's current Parquet locations for external tools to read."""
    target = _store(lake, table, Table)
    if not target.is_plain():
        raise SystemExit(
            f"{table} has patches that other tools cannot apply; use compact"
        )
    print(*target.locations(), sep="\n")


def compact(lake: Lakehouse, table: str) -> None:
    """Compact a table's commits or patches into plain Parquet and print its locations."""
    print(*_store(lake, table, Table | TrackedTable).compact().locations(), sep="\n")


def superseded(lake: Lakehouse) -> None:
    """Print the folders of old snapshots and expired commits, which can be deleted."""
    for path in lake.superseded():
        print(path)


def _get_silver_snapshot_and_changes(
    lake: Lakehouse, feed: ChangeFeed
) -> tuple[DataFrame, DataFrame]:
    """Return Silver as of the last version in ``feed``, and the Silver commits after it."""
    start = feed.next_version()
    return lake.silver.read(start - 1), lake.silver.feed.read(start)


def _get_initial_silver_snapshot(lake: Lakehouse) -> DataFrame:
    """Return a stream's initial state: Silver as of the last expired commit, usually empty."""
    return lake.silver.read(lake.silver.feed.horizon())


def _store(lake: Lakehouse, table: str, kind: type = object):
    stores = {
        name: store for name, store in lake.stores().items() if isinstance(store, kind)
    }
    if table not in stores:
        raise SystemExit(f"{table} is not one of: {', '.join(stores)}")
    return stores[table]
