"""Integrity and cross-table consistency checks for the stored Gold tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.ordering import max_struct
from leadlake.operators.history import HistorySpec
from leadlake.operators.sequences import following, in_order
from leadlake.plans.gold import AGENT_SPEC, STATUS_SPEC


def _count_distinct_events(spec: HistorySpec) -> Column:
    """Count distinct sequence values, wrapped in a struct so that null counts as a value."""
    return F.count_distinct(F.struct(spec.seq))


def find_history_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the leads whose history fails an integrity check.

    A lead fails if it has duplicate events, does not have exactly one row flagged as last, or has
    inverted intervals, gaps or overlaps.
    """
    start = F.col(spec.start)
    end = F.col(spec.end)
    copy_count = F.col("copies")
    intervals = history.groupBy(spec.key, spec.start, spec.seq, spec.end).agg(
        F.count("*").alias("copies"), F.count_if(spec.last_flag).alias("flags")
    )
    order_by = [spec.start, spec.seq, end.isNull(), end]
    ordered = in_order(intervals, spec.key, order_by, like=history)
    windowed = ordered.with_columns(after=following(spec.start)).rows()
    next_start = F.when(start.isNotNull(), F.col("after")[spec.start])

    def sum_if(condition: Column, row_count: Column | int) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    def overlaps(successor_start: Column) -> Column:
        return successor_start.isNotNull() & (end.isNull() | (end > successor_start))

    # Every copy of a duplicated row except the last is followed by a copy with the same start.
    gap_count = sum_if(end < start, copy_count - 1) + sum_if(end < next_start, 1)
    overlap_count = sum_if(overlaps(start), copy_count - 1) + sum_if(
        overlaps(next_start), 1
    )
    lead_stats = windowed.groupBy(spec.key).agg(
        F.sum(copy_count).alias("row_count"),
        (F.sum(copy_count) - _count_distinct_events(spec)).alias("replayed"),
        F.sum("flags").alias("last_flags"),
        sum_if(end < start, copy_count).alias("inverted"),
        gap_count.alias("gap_count"),
        overlap_count.alias("overlap_count"),
    )
    max_violation_count = F.greatest(
        "replayed", "inverted", "gap_count", "overlap_count"
    )
    return lead_stats.where((F.col("last_flags") != 1) | (max_violation_count > 0))


def audit_history_integrity(
    status_history: DataFrame, agent_history: DataFrame
) -> DataFrame:
    """Run ``find_history_violations`` on both histories, labeling rows in a ``history`` column."""
    status = find_history_violations(status_history, STATUS_SPEC).select(
        F.lit("status").alias("history"), "*"
    )
    agent = find_history_violations(agent_history, AGENT_SPEC).select(
        F.lit("agent").alias("history"), "*"
    )
    return status.unionByName(agent)


def find_gold_mismatches(
    current_leads: DataFrame, status_history: DataFrame, agent_history: DataFrame
) -> DataFrame:
    """Reconcile the current table with the histories, returning a row per lead and failed check."""
    latest_statuses = status_history.groupBy("LeadID").agg(
        max_struct(*STATUS_SPEC.event_order).alias("status"),
        _count_distinct_events(STATUS_SPEC).alias("events"),
    )
    latest_agents = agent_history.groupBy("LeadID").agg(
        max_struct(*AGENT_SPEC.event_order).alias("agent")
    )
    leads = (
        current_leads.withColumn("listed", F.lit(True))
        .join(latest_statuses, "LeadID", "full")
        .join(latest_agents, "LeadID", "full")
    )

    def is_mismatch(stored_col: str, derived_col: str, history_col: str) -> Column:
        return (
            F.col("listed")
            & F.isnotnull(history_col)
            & ~F.col(stored_col).eqNullSafe(F.col(derived_col))
        )

    checks = {
        "no_current": F.isnull("listed"),
        "no_status_history": F.isnull("status"),
        "no_agent_history": F.isnull("agent"),
        "status": is_mismatch("CurrentStatus", "status.Status", "status"),
        "updated_at": is_mismatch("LastUpdatedAt", "status.StatusStartDate", "status"),
        "calls": is_mismatch("TotalCalls", "events", "status"),
        "agent": is_mismatch("CurrentAgent", "agent.AssignedAgent", "agent"),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return leads.select("LeadID", F.explode(failed_checks).alias("check_name"))
