"""Queries that audit and repair the stored lead tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.jobs.repairs import flag_late_arrivals, refine_gold, restitch_history
from leadlake.operators.history import HistorySpec, mark_latest
from leadlake.plans import gold_audits
from leadlake.plans.gold import AGENT_SPEC, STATUS_SPEC
from leadlake.queries.inputs import read_table, read_tables, create_scratch_lakehouse


def _to_common_schema(
    history: DataFrame, spec: HistorySpec, name: str, is_active: Column
) -> DataFrame:
    return history.select(
        F.lit(name).alias("history"),
        spec.key,
        spec.seq,
        F.col(spec.value).alias("tracked_value"),
        F.col(spec.start).alias("start_date"),
        F.col(spec.end).alias("end_date"),
        is_active.alias("is_active"),
        F.col(spec.last_flag).alias("is_last"),
    )


def late_arrival_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag only the latest row per lead in both history tables and return their union."""
    lake = create_scratch_lakehouse(spark, data_dir, "status_history", "agent_history")
    flag_late_arrivals(lake)
    statuses = _to_common_schema(
        lake.status_history.read(), STATUS_SPEC, "status", F.col("IsActive")
    )
    agents = _to_common_schema(
        lake.agent_history.read(), AGENT_SPEC, "agent", F.lit(None)
    )
    return statuses.unionByName(agents)


def gold_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the flags in both history tables, rank all leads, and return the ranked table."""
    lake = create_scratch_lakehouse(
        spark, data_dir, "lead_current", "status_history", "agent_history"
    )
    refine_gold(lake)
    return lake.performance.read()


def repair_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history with exactly one row per lead flagged as active and latest."""
    return mark_latest(
        read_table(spark, data_dir, "status_history"), STATUS_SPEC, STATUS_SPEC.flags
    )


def repair_agent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent history with exactly one assignment per lead flagged as latest."""
    return mark_latest(
        read_table(spark, data_dir, "agent_history"), AGENT_SPEC, AGENT_SPEC.flags
    )


def late_arrival_restitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history after merging late-arriving lines and rebuilding affected leads."""
    lake = create_scratch_lakehouse(spark, data_dir, "status_history")
    restitch_history(lake, read_table(spark, data_dir, "late_lines"), STATUS_SPEC)
    return lake.status_history.read()


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose histories have gaps, overlaps, duplicate events or incorrect flags."""
    histories = read_tables(spark, data_dir, "status_history", "agent_history")
    return gold_audits.audit_history_integrity(*histories)


def gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between ``lead_current`` and the two history tables."""
    tables = read_tables(
        spark, data_dir, "lead_current", "status_history", "agent_history"
    )
    return gold_audits.find_gold_mismatches(*tables)
