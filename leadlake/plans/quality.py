"""Data quality checks on raw data, from the delivered files through to the Silver build."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.ordering import min_struct
from leadlake.functions.parsing import parse_as
from leadlake.operators.changes import is_upsert, filter_upserts
from leadlake.operators.cleaning import normalize_header, drop_null_keys
from leadlake.schemas import LINE_COLUMNS, LINE_KEY, LINE_TYPES, COMMIT_VERSION
from leadlake.sources.scratch import materialize
from leadlake.sources.workbooks import (
    OK,
    SheetLayout,
    extract_header_cells,
    scan_sheets,
)

_PARSE_FAILURE_REASONS = {
    "Quantity": "bad_quantity",
    "InvoiceDate": "bad_date",
    "UnitPrice": "bad_price",
    "CustomerID": "bad_customer",
}


def audit_deliveries(
    workbooks: DataFrame, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Report each workbook's size, read status, row count and any earlier file it duplicates.

    Files are compared by SHA-256 digest, so their contents are never shuffled.
    """
    row_count = F.count_if(F.col("sheet_row") >= layout.first_data_row)
    scan_results = (
        scan_sheets(workbooks, layout)
        .groupBy("file_name", "verdict")
        .agg(F.when(F.col("verdict") == OK, row_count).alias("data_rows"))
    )
    file_metadata = workbooks.select(
        "file_name",
        "delivered_at",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    files = materialize(file_metadata, "digests")
    originals = files.groupBy(F.col("digest").alias("shared_digest")).agg(
        min_struct("delivered_at", "file_name")["file_name"].alias("original")
    )
    copy_of = F.nullif("original", "file_name").alias("copy_of")
    return (
        files.join(originals, F.col("digest").eqNullSafe(F.col("shared_digest")))
        .join(scan_results, "file_name")
        .select("file_name", "size_bytes", "verdict", "data_rows", copy_of)
    )


def audit_headers(
    workbooks: DataFrame, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Normalize headers to column names and flag case-insensitive duplicates within each file."""
    headers = extract_header_cells(scan_sheets(workbooks, layout), layout)
    normalized = headers.withColumn("column_name", normalize_header(F.col("raw_name")))
    # A sheet has at most 16,384 columns, which bounds the window.
    name_window = Window.partitionBy("file_name", F.lower("column_name"))
    return normalized.withColumn("clashes", F.count("*").over(name_window) > 1)


def profile_columns(exports: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and max length per export and raw column."""
    cells = exports.unpivot("export_date", list(LINE_COLUMNS), "column_name", "text")
    value_counts = cells.groupBy("export_date", "column_name", "text").agg(
        F.count("*").alias("rows")
    )
    text, trimmed = F.col("text"), F.trim("text")
    conditions = {
        "null_count": text.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != text),
    }
    counts = [
        F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return value_counts.groupBy("export_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        *counts,
        F.count(text).alias("distinct_count"),
        F.max(F.length(text)).alias("max_length"),
    )


def find_quarantined_rows(bronze_feed: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that Silver drops or partly nulls out, with the reasons."""
    is_dropped = F.isnull("InvoiceNo")
    parse_failures = [
        F.when(
            F.isnotnull(name) & parse_as(F.col(name), LINE_TYPES[name]).isNull(), reason
        )
        for name, reason in _PARSE_FAILURE_REASONS.items()
    ]
    reasons = F.concat_ws(",", F.when(is_dropped, "missing_key"), *parse_failures)
    checked = filter_upserts(bronze_feed).select(
        *LINE_COLUMNS,
        COMMIT_VERSION,
        reasons.alias("reasons"),
        is_dropped.alias("dropped"),
    )
    return checked.where(F.col("reasons") != "")


def find_duplicate_keys(bronze_feed: DataFrame) -> DataFrame:
    """Return duplicate line keys, marked ``ambiguous`` if rows conflict in their latest commit."""
    candidates = drop_null_keys(filter_upserts(bronze_feed), "InvoiceNo")
    variants = candidates.groupBy(*LINE_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min(COMMIT_VERSION).alias("first"),
        F.max(COMMIT_VERSION).alias("last"),
    )
    by_last_commit = variants.groupBy(*LINE_KEY, "last").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("rivals"),
        F.min("first").alias("first"),
    )
    key_stats = by_last_commit.groupBy(*LINE_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("rivals").alias("variants"),
        F.min("first").alias("first_version"),
        F.max("last").alias("last_version"),
        (F.max_by("rivals", "last") > 1).alias("ambiguous"),
    )
    return key_stats.where(F.col("row_count") > 1)


def reconcile_row_counts(bronze_feed: DataFrame) -> DataFrame:
    """Count the rows in each commit that the Silver build ignores, drops, supersedes and keeps."""
    commit_counts = bronze_feed.groupBy(COMMIT_VERSION).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(~is_upsert()).alias("ignored"),
        F.count_if(is_upsert() & F.isnull("InvoiceNo")).alias("missing_key"),
    )
    candidates = drop_null_keys(filter_upserts(bronze_feed), "InvoiceNo")
    latest_versions = candidates.groupBy(*LINE_KEY).agg(
        F.max(COMMIT_VERSION).alias(COMMIT_VERSION)
    )
    retained_by_commit = latest_versions.groupBy(COMMIT_VERSION).agg(
        F.count("*").alias("wins")
    )
    retained_count = F.zeroifnull("wins")
    superseded_count = (
        F.col("feed_rows") - F.col("ignored") - F.col("missing_key") - retained_count
    )
    return commit_counts.join(retained_by_commit, COMMIT_VERSION, "left").select(
        *commit_counts.columns,
        superseded_count.alias("superseded"),
        retained_count.alias("kept"),
    )


def find_key_variants(lines: DataFrame) -> DataFrame:
    """Find lead IDs that differ from a canonical ID only in case, spaces or leading zeros.

    Keys are matched exactly everywhere else, so each variant splits one real lead in two. The
    canonical ID (``likely_lead``) is the one with the most lines, with ties broken by lowest ID.
    """
    normalized_id = F.regexp_replace(
        F.upper(F.replace("LeadID", F.lit(" "))), "^0+", ""
    )
    leads = (
        lines.groupBy(F.col("InvoiceNo").alias("LeadID"))
        .agg(F.count("*").alias("line_count"))
        .withColumn("plain", normalized_id)
    )
    canonical_id = min_struct(-F.col("line_count"), "LeadID")["LeadID"]
    collisions = (
        leads.groupBy(F.col("plain").alias("shared"))
        .agg(canonical_id.alias("likely_lead"), F.count("*").alias("spellings"))
        .where(F.col("spellings") > 1)
    )
    variants = leads.join(collisions, F.col("plain").eqNullSafe(F.col("shared")))
    non_canonical = variants.where(F.col("LeadID") != F.col("likely_lead"))
    return non_canonical.select("LeadID", "line_count", "likely_lead", "spellings")
