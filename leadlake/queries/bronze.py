"""Bronze ingestion and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs import bronze as jobs
from leadlake.operators.changes import capture_daily_changes
from leadlake.operators.cleaning import cast_to_string
from leadlake.plans import quality
from leadlake.queries.inputs import (
    stage_workbooks,
    read_table,
    create_scratch_lakehouse,
)
from leadlake.schemas import LINE_COLUMNS
from leadlake.sources.exports import write_exports
from leadlake.sources.scratch import create_scratch_folder
from leadlake.sources.workbooks import extract_data_rows, scan_sheets


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from all readable workbooks as strings, with source file and row number."""
    return extract_data_rows(scan_sheets(read_table(spark, data_dir, "workbooks")))


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks into Bronze as strings, with a change feed, and return the table."""
    lake = create_scratch_lakehouse(spark)
    staging_dir, _ = stage_workbooks(spark, data_dir)
    jobs.ingest_workbooks(lake, staging_dir)
    return lake.bronze.read()


def bronze_land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sheet rows to daily CSV folders and ingest them losslessly."""
    lake = create_scratch_lakehouse(spark)
    export_dir = f"{create_scratch_folder(spark, 'exports')}/csv"
    write_exports(read_table(spark, data_dir, "sheet_rows"), export_dir)
    jobs.land_exports(lake, export_dir)
    return lake.landed_exports.read()


def bronze_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ``late_lines`` to Bronze as strings that Silver can parse losslessly."""
    bronze = create_scratch_lakehouse(spark).bronze
    bronze.overwrite(
        cast_to_string(read_table(spark, data_dir, "late_lines"), LINE_COLUMNS)
    )
    return bronze.read()


def bronze_capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each daily export's inserts and deletes to a change feed, one commit per export."""
    feed = create_scratch_lakehouse(spark).bronze.feed
    feed.append(
        capture_daily_changes(read_table(spark, data_dir, "sheet_rows"), "export_date")
    )
    return feed.read()


def bronze_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 10
) -> DataFrame:
    """Restore the Bronze snapshot as of commit ``version``."""
    lake = create_scratch_lakehouse(spark)
    jobs.restore_bronze(lake, read_table(spark, data_dir, "bronze_changes"), version)
    return lake.restored_bronze.read()


def bronze_normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map workbook headers to normalized column names and report collisions."""
    return quality.audit_headers(read_table(spark, data_dir, "workbooks"))


def workbook_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's row count, whether it is readable and whether it is a duplicate."""
    return quality.audit_deliveries(read_table(spark, data_dir, "workbooks"))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in each daily export."""
    return quality.profile_columns(read_table(spark, data_dir, "sheet_rows"))
