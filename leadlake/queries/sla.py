"""Assignment SLA queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs.reports import publish_sla
from leadlake.plans import sla
from leadlake.queries.inputs import read_table, read_tables, create_scratch_lakehouse


def sla_breach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the agent history with days since the previous assignment and an SLA breach flag."""
    lake = create_scratch_lakehouse(spark, data_dir, "agent_history")
    publish_sla(lake)
    return lake.sla.read()


def sla_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SLA breach rates per agent.

    Each interval between assignments is attributed to the agent assigned during that interval.
    """
    return sla.compute_breach_rates(read_table(spark, data_dir, "agent_history"))


def sla_open_overdue(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Build each agent's queue of unqualified leads whose open assignment exceeds the SLA."""
    history, current_leads = read_tables(
        spark, data_dir, "agent_history", "lead_current"
    )
    return sla.build_overdue_queue(history, current_leads, report_date)


def late_sla_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SLA breaches raised or cleared by late-arriving lines."""
    return sla.find_late_breach_corrections(
        *read_tables(spark, data_dir, "agent_history", "late_lines")
    )
