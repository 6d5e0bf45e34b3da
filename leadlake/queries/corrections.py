"""Data correction queries: merge duplicate leads, revert a bad commit and repair table drift."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs import corrections as jobs
from leadlake.jobs.gold import refresh_gold_from_silver
from leadlake.jobs.silver import build_silver
from leadlake.operators.changes import read_changes
from leadlake.plans.corrections import with_merge_counts
from leadlake.queries.inputs import read_table, create_scratch_lakehouse


def lead_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge leads with variant spellings of the same ID and return the current leads."""
    lake = create_scratch_lakehouse(spark)
    lake.silver.overwrite(read_table(spark, data_dir, "silver_lines"))
    refresh_gold_from_silver(lake, rerank=False)
    jobs.merge_split_leads(lake)
    return with_merge_counts(lake.lead_current.read(), lake.lead_aliases.read())


def silver_revert_commit_job(
    spark: SparkSession, data_dir: str, version: int = 9
) -> DataFrame:
    """Revert Silver commit ``version`` and return the outcome for each line it changed."""
    lake = create_scratch_lakehouse(spark)
    lake.silver.start_from(read_table(spark, data_dir, "silver_lines"))
    lake.silver.apply(read_table(spark, data_dir, "silver_changes"))
    jobs.revert_commit(lake, version)
    return lake.reverted_lines.read()


def gold_drift_repair_job(
    spark: SparkSession, data_dir: str, built_at: int = 15
) -> DataFrame:
    """Repair layers that missed deletes and commits after ``built_at``; return drifted leads."""
    lake = create_scratch_lakehouse(spark)
    feed = read_table(spark, data_dir, "bronze_changes")
    build_silver(lake, read_changes(feed, 0, built_at))
    refresh_gold_from_silver(lake, rerank=False)
    jobs.repair_drift(lake, feed)
    return lake.drifted_leads.read()
