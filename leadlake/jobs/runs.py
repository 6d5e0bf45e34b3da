"""End-to-end Bronze, Silver and Gold pipeline runs. A failed stage stops the downstream stages.

Each daily export replaces Bronze, and only the changes propagate. Every stage has its own progress
marker, so a rerun or restart processes only pending work and never rereads an earlier export.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.jobs.bronze import (
    ingest_workbooks,
    get_last_export_date,
    load_csv_export,
    load_export,
)
from leadlake.jobs.gold import build_gold, refresh_gold_from_silver
from leadlake.jobs.repairs import refine_gold
from leadlake.jobs.reports import publish_daily_reports, publish_sla
from leadlake.jobs.silver import sync_silver
from leadlake.lakehouse import Lakehouse
from leadlake.plans.silver import build_silver_from_snapshot
from leadlake.sources.exports import list_export_folders


def run_incremental(lake: Lakehouse, reports: bool = False) -> None:
    """Propagate pending Bronze changes to Silver and Gold, and optionally publish daily reports."""
    sync_silver(lake)
    refresh_gold_from_silver(lake, rerank=False)
    if reports:
        publish_daily_reports(lake)


def run_days(
    lake: Lakehouse,
    exports_df: DataFrame,
    reports: bool = False,
    after_day: Callable[[date], None] = lambda day: None,
) -> None:
    """Process each new ``export_date``, oldest first, optionally publishing reports after each."""
    run_incremental(lake, reports)
    export_date = F.col("export_date")
    new_exports_df = exports_df.where(
        export_date > get_last_export_date(lake).isoformat()
    )
    for (day,) in sorted(new_exports_df.select(export_date).distinct().collect()):
        load_export(lake, exports_df.where(export_date == day), day)
        run_incremental(lake, reports)
        after_day(day)


def run_csv_days(lake: Lakehouse, folder: str) -> None:
    """Process each new CSV export under ``folder``, oldest first, then publish the reports once."""
    run_incremental(lake)
    for day, export_folder in list_export_folders(lake.spark, folder).items():
        if day > get_last_export_date(lake):
            load_csv_export(lake, export_folder, day)
            run_incremental(lake)
    publish_daily_reports(lake)


def rebuild_all(lake: Lakehouse, workbook_folder: str) -> None:
    """Rebuild every layer from a folder of workbooks, including ranks and SLA breaches."""
    ingest_workbooks(lake, workbook_folder)
    lake.silver.overwrite(
        build_silver_from_snapshot(lake.bronze.read(), lake.date_formats)
    )
    lake.silver_marker.advance(lake.bronze.feed.next_version())
    build_gold(lake, lake.silver.read())
    lake.gold_marker.advance(lake.silver.feed.next_version())
    refine_gold(lake)
    publish_sla(lake)
