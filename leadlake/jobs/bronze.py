"""Ingest raw rows into Bronze as unmodified strings."""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import read_changes, replay_feed
from leadlake.operators.cleaning import cast_to_string, normalize_column_names
from leadlake.schemas import LINE_COLUMNS, RAW_LINE
from leadlake.sources import workbooks
from leadlake.sources.exports import filter_malformed, read_exports, filter_well_formed
from leadlake.sources.folders import Folder
from leadlake.sources.scratch import cached

log = logging.getLogger(__name__)


def ingest_workbooks(
    lake: Lakehouse,
    folder: str,
    layout: workbooks.SheetLayout = workbooks.SheetLayout(),
) -> None:
    """Overwrite Bronze with the rows of all workbooks in ``folder`` and record rejected files."""
    files = workbooks.list_workbooks(lake.spark, folder)
    with cached(workbooks.scan_sheets(files, layout)) as sheet_rows:
        lines = workbooks.extract_data_rows(sheet_rows, layout).select(*layout.columns)
        lake.bronze.overwrite(normalize_column_names(lines))
        lake.rejected_files.write(
            workbooks.rejected_files(sheet_rows).hint("rebalance")
        )
    if count := lake.rejected_files.read().count():
        log.warning(
            "%d files in %s gave no rows; see the table rejected_files", count, folder
        )


def land_exports(lake: Lakehouse, folder: str) -> None:
    """Load all CSV exports under ``folder`` into one table with an ``export_date`` column."""
    with cached(read_exports(lake.spark, folder)) as export_rows:
        _report_malformed(lake, export_rows, folder)
        lake.landed_exports.write(filter_well_formed(export_rows))


def load_csv_export(lake: Lakehouse, folder: str, export_date: date) -> None:
    """Overwrite Bronze with the CSV files in ``folder``. A header-only export empties the table.

    A folder with no header or data is treated as not yet delivered and raises an error.
    """
    files = Folder(lake.spark, folder).files()
    if not any(file.size and not file.is_hidden for file in files):
        raise FileNotFoundError(f"the export in {folder} has not even a header")
    rows = read_exports(lake.spark, folder, RAW_LINE)
    with cached(rows.withColumn("export_date", F.lit(export_date))) as export_rows:
        _report_malformed(lake, export_rows, folder)
        load_export(lake, filter_well_formed(export_rows), export_date)


def _report_malformed(lake: Lakehouse, export_rows: DataFrame, folder: str) -> None:
    """Record rows with the wrong field count, replacing earlier ones for the same export date."""
    if count := filter_malformed(export_rows).count():
        lake.malformed_rows.upsert(filter_malformed(export_rows))
        log.warning(
            "%d rows in %s were set aside; see the table malformed_rows", count, folder
        )


def get_last_export_date(lake: Lakehouse) -> date:
    """Return the date of the last export loaded into Bronze, or ``date.min`` if there is none."""
    marker = lake.export_marker
    return date.fromisoformat(f"{marker.value():08d}") if marker.exists() else date.min


def load_export(lake: Lakehouse, rows: DataFrame, export_date: date) -> None:
    """Overwrite Bronze with the full export for ``export_date``."""
    lines = cast_to_string(normalize_column_names(rows), LINE_COLUMNS)
    lake.bronze.overwrite(lines, at=datetime.combine(export_date, time.min))
    lake.export_marker.advance(int(f"{export_date:%Y%m%d}"))


def restore_bronze(lake: Lakehouse, bronze_feed: DataFrame, version: int) -> None:
    """Write a snapshot of Bronze as of ``version`` to a separate table."""
    lake.restored_bronze.write(replay_feed(read_changes(bronze_feed, 0, version)))
