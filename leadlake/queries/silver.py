"""Bronze-to-Silver queries for type coercion, deduplication and data quality reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs.reports import publish_quarantine
from leadlake.jobs.silver import build_silver, refresh_silver
from leadlake.operators.cleaning import coerce_types, deduplicate, drop_null_keys
from leadlake.plans import quality
from leadlake.plans.silver import LOCAL_DATE_FORMATS
from leadlake.queries.inputs import (
    iter_cumulative_feeds,
    read_table,
    create_scratch_lakehouse,
)
from leadlake.schemas import LINE_KEY, LINE_TYPES


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all inserts and updates in the Bronze feed, and return it."""
    lake = create_scratch_lakehouse(spark)
    build_silver(lake, read_table(spark, data_dir, "bronze_changes"))
    return lake.silver.read()


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver incrementally, applying only new Bronze commits (including deletes) per run."""
    lake = create_scratch_lakehouse(spark)
    for feed in iter_cumulative_feeds(read_table(spark, data_dir, "bronze_changes")):
        refresh_silver(lake, feed)
    return lake.silver.read()


def silver_coerce_types(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = LOCAL_DATE_FORMATS
) -> DataFrame:
    """Cast sheet rows to the Silver column types, setting invalid values to null.

    Dates may be in ISO format or any of ``date_formats``.
    """
    return coerce_types(
        read_table(spark, data_dir, "sheet_rows"), LINE_TYPES, date_formats
    )


def silver_require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sheet rows with a null invoice number. Empty strings are kept."""
    return drop_null_keys(read_table(spark, data_dir, "sheet_rows"), "InvoiceNo")


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate late-arriving lines by invoice and product, keeping the latest arrival."""
    late_lines = read_table(spark, data_dir, "late_lines")
    return deduplicate(late_lines, LINE_KEY, ["arrived_at", "InvoiceDate"])


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that Silver drops or partially nulls out, with reason codes."""
    lake = create_scratch_lakehouse(spark)
    publish_quarantine(lake, read_table(spark, data_dir, "bronze_changes"))
    return lake.quarantine.read()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line keys, flagging those with conflicting rows in their latest commit."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "bronze_changes"))


def silver_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze change rows by counting each as ignored, dropped, superseded or kept."""
    return quality.reconcile_row_counts(read_table(spark, data_dir, "bronze_changes"))


def lead_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate leads whose IDs differ only in case, spacing or leading zeros."""
    return quality.find_key_variants(read_table(spark, data_dir, "silver_lines"))
