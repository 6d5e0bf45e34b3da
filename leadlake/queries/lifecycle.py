"""Lead lifecycle queries covering status changes and agent assignments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadlake.plans import lifecycle
from leadlake.queries.inputs import read_table, read_tables


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each lead's consecutive history rows with the same status into one interval."""
    return lifecycle.build_status_spells(read_table(spark, data_dir, "status_history"))


def lead_state_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 9, 1)
) -> DataFrame:
    """Return each lead's status and agent as of the timestamp ``at``."""
    histories = read_tables(spark, data_dir, "status_history", "agent_history")
    return lifecycle.get_state_as_of(*histories, at)


def lead_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each lead's status and agent histories into one timeline of validity intervals."""
    return lifecycle.build_lead_timeline(
        *read_tables(spark, data_dir, "status_history", "agent_history")
    )


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead dwell times by agent and status."""
    return lifecycle.compute_dwell_times(lead_timeline(spark, data_dir))


def late_line_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each late-arriving line to the agent assigned to its lead at event time."""
    late_lines, history = read_tables(spark, data_dir, "late_lines", "agent_history")
    return lifecycle.attribute_late_lines(late_lines, history)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly status transition counts and mean time to transition."""
    return lifecycle.compute_status_transitions(
        read_table(spark, data_dir, "status_history")
    )


def agent_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute handoff counts, mean time to handoff and reversed handoffs per agent pair."""
    return lifecycle.compute_agent_handoffs(
        read_table(spark, data_dir, "agent_history")
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each status at the end of each day."""
    return lifecycle.compute_daily_status_counts(
        read_table(spark, data_dir, "status_history")
    )


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and time to qualification for each monthly cohort."""
    return lifecycle.compute_cohort_conversion(
        read_table(spark, data_dir, "silver_lines")
    )


def qualification_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative qualification rate of each cohort's new leads by lead age.

    Uses the Kaplan-Meier estimator to account for right-censoring of recent leads.
    """
    return lifecycle.compute_qualification_curve(
        read_table(spark, data_dir, "silver_lines")
    )


def status_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Find leads whose reported status as of ``cutoff`` was later restated by the change feed."""
    lines, feed = read_tables(spark, data_dir, "silver_lines", "silver_changes")
    return lifecycle.find_restated_statuses(lines, feed, cutoff)
