"""Assignment SLA reports, based on the calendar days between a lead's consecutive assignments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day, calendar_days_between, month_start
from leadlake.functions.leads import NEW, SLA_DAYS
from leadlake.functions.ordering import max_struct, min_struct
from leadlake.operators.history import (
    pair_consecutive_events,
    get_latest_events,
    with_previous_start,
)
from leadlake.operators.merge import filter_by_keys
from leadlake.operators.sequences import in_order, previous_row, sum_before
from leadlake.plans.gold import AGENT_SPEC, to_history_events, get_affected_leads


def compute_assignment_gaps(agent_history: DataFrame) -> DataFrame:
    """Add the previous assignment date and the gap in calendar days to each history row."""
    lagged = with_previous_start(agent_history, AGENT_SPEC, "prev_assign_date")
    gap_days = calendar_days_between("prev_assign_date", AGENT_SPEC.start)
    return lagged.select("*", gap_days.alias("days_since_last_assign"))


def flag_sla_breaches(agent_history: DataFrame, max_days: int = SLA_DAYS) -> DataFrame:
    """Flag gaps over ``max_days``. The flag is null for unknown gaps, as on a lead's first row."""
    is_breach = F.col("days_since_last_assign") > max_days
    return compute_assignment_gaps(agent_history).select(
        "*", is_breach.alias("SLA_breach")
    )


def sla_alerts(lines: DataFrame, max_days: int = SLA_DAYS) -> DataFrame:
    """Return Silver lines dated more than ``max_days`` after the lead's previous line.

    Only a lead's first line of a day can breach, so the window needs just one row per lead and day.
    """
    events = AGENT_SPEC.dated_events(to_history_events(lines, AGENT_SPEC))
    daily_bounds = events.groupBy(AGENT_SPEC.key, calendar_day(AGENT_SPEC.start)).agg(
        min_struct(*AGENT_SPEC.event_order).alias("first"),
        F.max(AGENT_SPEC.start).alias("last"),
    )
    prev_assign_date = F.lag("last").over(
        Window.partitionBy(AGENT_SPEC.key).orderBy("last")
    )
    gap_days = calendar_days_between("prev_assign_date", AGENT_SPEC.start)
    return (
        daily_bounds.select(
            AGENT_SPEC.key, "first.*", prev_assign_date.alias("prev_assign_date")
        )
        .where(gap_days > max_days)
        .select(
            AGENT_SPEC.key,
            AGENT_SPEC.seq,
            AGENT_SPEC.value,
            AGENT_SPEC.start,
            "prev_assign_date",
        )
        .withColumn("days_since_last_assign", gap_days)
    )


def compute_breach_rates(
    agent_history: DataFrame, max_days: int = SLA_DAYS
) -> DataFrame:
    """Aggregate monthly waits and breaches, attributed to the agent assigned during the wait."""
    wait_days = calendar_days_between("from_time", "to_time")
    is_breach = wait_days > max_days
    agent = F.col("from_value")
    month = month_start("to_time")
    waits = pair_consecutive_events(agent_history, AGENT_SPEC)
    return waits.groupBy(agent.alias(AGENT_SPEC.value), month.alias("month_start")).agg(
        F.count("*").alias("waits"),
        F.count_if(is_breach).alias("breaches"),
        F.avg(is_breach.cast("int")).alias("breach_rate"),
        F.count_distinct(F.when(is_breach, F.col(AGENT_SPEC.key))).alias(
            "breached_leads"
        ),
        F.max(wait_days).alias("worst_days"),
    )


def build_overdue_queue(
    agent_history: DataFrame,
    current_leads: DataFrame,
    report_date: date,
    max_days: int = SLA_DAYS,
) -> DataFrame:
    """Queue each agent's unqualified leads whose open assignment exceeds the SLA, oldest first.

    These leads have no next event yet, so checking gaps between events would miss them.
    """
    events = AGENT_SPEC.dated_events(agent_history)
    days_open = F.datediff(F.lit(report_date), calendar_day(AGENT_SPEC.start))
    progressed_leads = current_leads.where(F.col("CurrentStatus") != NEW)
    overdue = (
        get_latest_events(events, AGENT_SPEC)
        .withColumn("days_open", days_open)
        .where(F.col("days_open") > max_days)
        .join(progressed_leads, AGENT_SPEC.key, "left_anti")
    )
    queues = in_order(
        overdue, AGENT_SPEC.value, [AGENT_SPEC.start, AGENT_SPEC.key], like=events
    )
    numbered = queues.with_columns(
        ahead=sum_before(F.lit(1)), queue_no=F.col("ahead") + 1
    )
    return numbered.rows().drop("ahead")


def find_late_breach_corrections(
    agent_history: DataFrame, late_lines: DataFrame, max_days: int = SLA_DAYS
) -> DataFrame:
    """Find events whose SLA breach is ``raised`` or ``cleared`` by late-arriving lines."""
    stored = agent_history.select(
        AGENT_SPEC.key, AGENT_SPEC.seq, F.col(AGENT_SPEC.start).alias("time")
    )
    late = late_lines.select(
        F.col("InvoiceNo").alias(AGENT_SPEC.key),
        F.col("StockCode").alias(AGENT_SPEC.seq),
        F.col("InvoiceDate").alias("time"),
        "arrived_at",
    )
    affected = filter_by_keys(stored, get_affected_leads(late_lines))
    event_versions = affected.unionByName(late, allowMissingColumns=True)
    # New events get a null "before" timestamp, which yields the same gaps as excluding them.
    events = event_versions.groupBy(AGENT_SPEC.key, AGENT_SPEC.seq).agg(
        F.max(F.when(F.isnull("arrived_at"), F.col("time"))).alias("before"),
        max_struct("arrived_at", "time")["time"].alias("after"),
    )
    for state in ("before", "after"):
        reference = stored.unionByName(late.drop("arrived_at")).withColumnRenamed(
            "time", state
        )
        ordered = in_order(
            events, AGENT_SPEC.key, [state, AGENT_SPEC.seq], like=reference
        )
        lagged = ordered.with_columns(earlier=previous_row(state)).rows()
        gap_days = calendar_days_between(f"earlier.{state}", state)
        events = lagged.select(*events.columns, gap_days.alias(f"days_{state}"))

    was_breach, is_breach = (
        F.zeroifnull(col) > max_days for col in ("days_before", "days_after")
    )
    correction = F.when(is_breach, "raised").otherwise("cleared")
    return events.where(was_breach != is_breach).select(
        AGENT_SPEC.key,
        AGENT_SPEC.seq,
        "days_before",
        "days_after",
        correction.alias("correction"),
    )
