"""Compute the changes needed to merge duplicate leads, revert a commit or repair table drift."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.ordering import min_struct
from leadlake.operators.changes import explode_change_images
from leadlake.operators.cleaning import deduplicate
from leadlake.schemas import CHANGE_TYPE, LINE_COLUMNS, LINE_KEY

ALREADY_REVERTED = "already_undone"
CONFLICT = "conflict"


def normalize_invoice_no(column: str) -> Column:
    """Uppercase an invoice number and strip whitespace and the numeric part's leading zeros."""
    stripped = F.regexp_replace(column, r"[\x20\x09-\x0D]", "")
    upper = F.translate(stripped, string.ascii_lowercase, string.ascii_uppercase)
    return F.regexp_replace(upper, "^([^0-9]*)0+(?=[0-9])", "$1")


def find_lead_aliases(lines: DataFrame) -> DataFrame:
    """Map ``InvoiceNo`` variants that share a normalized form to the shortest one, as ``LeadID``."""
    normalized = F.nullif(normalize_invoice_no("InvoiceNo"), F.lit(""))
    variants = lines.select("InvoiceNo").distinct().withColumn("plain", normalized)
    canonical_id = min_struct(F.length("InvoiceNo"), "InvoiceNo")["InvoiceNo"]
    leads = variants.groupBy("plain").agg(
        canonical_id.alias("LeadID"), F.count("*").alias("ways")
    )
    return variants.join(leads.where(F.col("ways") > 1), "plain").select(
        "InvoiceNo", "LeadID"
    )


def merge_lines(lines: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return aliased lines re-keyed to their canonical lead, and dropped line counts per alias.

    ``aliases`` comes from ``find_lead_aliases``. If two share a product, the latest line is kept.
    """
    matched = lines.join(aliases, "InvoiceNo")
    latest = deduplicate(matched, ["LeadID", "StockCode"], ["InvoiceDate", "InvoiceNo"])
    deltas = matched.withColumn("lost", F.lit(1)).unionByName(
        latest.withColumn("lost", F.lit(-1))
    )
    dropped_counts = deltas.groupBy("InvoiceNo", "LeadID").agg(
        F.sum("lost").alias("dropped_lines")
    )
    return (
        latest.withColumn("InvoiceNo", F.col("LeadID")).select(*LINE_COLUMNS),
        dropped_counts,
    )


def with_merge_counts(current: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add each lead's alias count (``spellings``) and the number of lines dropped by the merge."""
    merge_counts = aliases.groupBy("LeadID").agg(
        F.count("*").alias("spellings"), F.sum("dropped_lines").alias("dropped_lines")
    )
    return current.join(merge_counts, "LeadID", "left").fillna(
        {"spellings": 1, "dropped_lines": 0}
    )


def plan_revert(before: DataFrame, after: DataFrame, current: DataFrame) -> DataFrame:
    """Return the revert ``action`` and the ``old`` and ``present`` rows per key a commit changed.

    A line modified again after the commit is marked as a conflict and left unchanged.
    """

    def to_keyed_struct(lines: DataFrame, name: str) -> DataFrame:
        return lines.select(
            F.struct(*LINE_KEY).alias("key"), F.struct(*LINE_COLUMNS).alias(name)
        )

    preimage = F.col("old")
    postimage = F.col("bad")
    current_row = F.col("present")
    joined = to_keyed_struct(before, "old").join(
        to_keyed_struct(after, "bad"), "key", "full"
    )
    action = (
        F.when(current_row.eqNullSafe(preimage), ALREADY_REVERTED)
        .when(~current_row.eqNullSafe(postimage), CONFLICT)
        .when(preimage.isNull(), "delete")
        .when(current_row.isNull(), "insert")
        .otherwise("update")
    )
    changed = joined.where(~preimage.eqNullSafe(postimage)).join(
        to_keyed_struct(current, "present"), "key", "left"
    )
    return changed.select("key", preimage, current_row, action.alias("action"))


def build_revert_changes(plan: DataFrame) -> DataFrame:
    """Build the change records that apply a ``plan_revert`` result, skipping conflicts."""
    images = explode_change_images(F.col("present"), F.col("old"))
    return (
        plan.where(F.col("action") != CONFLICT)
        .select(images)
        .select("row.*", CHANGE_TYPE)
    )


def get_revert_outcomes(plan: DataFrame) -> DataFrame:
    """Return each ``plan_revert`` key with its post-revert values (null if absent) and action."""
    final_row = F.when(F.col("action") == CONFLICT, F.col("present")).otherwise(
        F.col("old")
    )
    value_cols = [
        final_row[name].alias(name) for name in LINE_COLUMNS if name not in LINE_KEY
    ]
    return plan.select("key.*", *value_cols, "action")


def drifted_leads(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return leads that differ between two current tables, side by side. A missing side is null."""
    columns_by_suffix = {
        "status": "CurrentStatus",
        "agent": "CurrentAgent",
        "calls": "TotalCalls",
        "date": "LastUpdatedAt",
    }

    def to_keyed_struct(current: DataFrame, name: str) -> DataFrame:
        fields = [
            F.col(column).alias(f"{name}_{suffix}")
            for suffix, column in columns_by_suffix.items()
        ]
        return current.select("LeadID", F.struct(*fields).alias(name))

    joined = to_keyed_struct(stored, "stored").join(
        to_keyed_struct(rebuilt, "rebuilt"), "LeadID", "full"
    )
    mismatched = joined.where(~F.col("stored").eqNullSafe(F.col("rebuilt")))
    return mismatched.select("LeadID", "stored.*", "rebuilt.*")
