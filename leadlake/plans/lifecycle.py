"""Lead lifecycle reports on status and agent changes over time.

Late-arriving events make stored end dates and flags stale, so these reports use start dates only.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import (
    calendar_day,
    calendar_days_between,
    elapsed_hours,
    timestamp_literal,
    month_start,
)
from leadlake.functions.leads import is_qualified
from leadlake.operators.changes import apply_changes
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.history import (
    HistorySpec,
    pair_consecutive_events,
    join_as_of,
    get_latest_events,
    collapse_value_runs,
)
from leadlake.operators.ranking import exact_median
from leadlake.operators.sequences import following, in_order, last_before, previous_row
from leadlake.plans.gold import (
    AGENT_SPEC,
    EVENT_INPUT_COLUMNS,
    STATUS_SPEC,
    build_current_leads,
    build_lead_events,
)
from leadlake.schemas import LINE_KEY
from leadlake.sources.scratch import materialize


def build_status_spells(status_history: DataFrame) -> DataFrame:
    """Collapse consecutive history rows with the same status into a single interval."""
    column_mapping = {
        "run_no": "spell_no",
        "run_start": "spell_start",
        "run_end": "spell_end",
    }
    return collapse_value_runs(status_history, STATUS_SPEC).withColumnsRenamed(
        column_mapping
    )


def get_state_as_of(
    status_history: DataFrame, agent_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the status and agent, with their start times, of each lead existing at ``as_of``."""

    def get_effective_events(
        history: DataFrame, spec: HistorySpec, start_alias: str
    ) -> DataFrame:
        started = history.where(F.col(spec.start) <= timestamp_literal(as_of))
        return get_latest_events(started, spec).withColumnRenamed(
            spec.start, start_alias
        )

    statuses = get_effective_events(status_history, STATUS_SPEC, "status_since")
    return statuses.join(
        get_effective_events(agent_history, AGENT_SPEC, "agent_since"), "LeadID", "full"
    )


def build_lead_timeline(
    status_history: DataFrame, agent_history: DataFrame
) -> DataFrame:
    """Merge both histories into intervals during which neither status nor agent changed."""

    def select_events(history: DataFrame, spec: HistorySpec, alias: str) -> DataFrame:
        event = F.struct(spec.seq, spec.value).alias(alias)
        start = F.col(spec.start).alias("valid_from")
        return spec.dated_events(history).select("LeadID", start, event)

    events = select_events(status_history, STATUS_SPEC, "new_status").unionByName(
        select_events(agent_history, AGENT_SPEC, "new_agent"), allowMissingColumns=True
    )
    events_by_time = events.groupBy("LeadID", "valid_from").agg(
        F.max("new_status").alias("new_status"), F.max("new_agent").alias("new_agent")
    )
    is_first = F.isnull("old_status") & F.isnull("old_agent")
    previous_state = F.struct("old_status.Status", "old_agent.AssignedAgent")
    return (
        in_order(events_by_time, "LeadID", ["valid_from"], like=events, chained=True)
        .with_columns(
            old_status=last_before(F.col("new_status")),
            old_agent=last_before(F.col("new_agent")),
            Status=F.coalesce("new_status", "old_status")["Status"],
            AssignedAgent=F.coalesce("new_agent", "old_agent")["AssignedAgent"],
        )
        .where(is_first | (F.struct("Status", "AssignedAgent") != previous_state))
        .with_columns(after=following("valid_from"), valid_to=F.col("after.valid_from"))
        .rows()
        .select("LeadID", "valid_from", "valid_to", "Status", "AssignedAgent")
    )


def compute_dwell_times(timeline: DataFrame) -> DataFrame:
    """Compute interval counts and durations per agent and status.

    ``timeline`` is the output of ``build_lead_timeline``. Durations exclude open intervals.
    """
    hours = elapsed_hours("valid_from", "valid_to")
    return timeline.groupBy("AssignedAgent", "Status").agg(
        F.count("*").alias("stays"),
        F.count_distinct("LeadID").alias("leads"),
        F.count_if(F.isnull("valid_to")).alias("open_stays"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def attribute_late_lines(late_lines: DataFrame, agent_history: DataFrame) -> DataFrame:
    """Join each late-arriving line to the agent assignment in effect at its event time."""
    lines = late_lines.select(*LINE_KEY, "InvoiceDate", "arrived_at")
    return join_as_of(lines, "InvoiceNo", "InvoiceDate", agent_history, AGENT_SPEC)


def compute_status_transitions(status_history: DataFrame) -> DataFrame:
    """Compute monthly transition counts and mean elapsed hours for each pair of statuses."""
    transitions = pair_consecutive_events(status_history, STATUS_SPEC).groupBy(
        month_start("to_time").alias("month_start"),
        F.col("from_value").alias("from_status"),
        F.col("to_value").alias("to_status"),
    )
    return transitions.agg(
        F.count("*").alias("moves"),
        F.count_distinct("LeadID").alias("leads"),
        F.avg(elapsed_hours("from_time", "to_time")).alias("mean_hours"),
    )


def compute_agent_handoffs(agent_history: DataFrame) -> DataFrame:
    """Summarize reassignments per pair of agents, ignoring events that keep the same agent.

    Reports the number of handoffs, the mean hours before a handoff, and how many were followed by
    a handoff back to the previous agent.
    """
    events = AGENT_SPEC.dated_events(agent_history).toDF(
        "LeadID", "since", "seq", "agent"
    )
    is_agent_change = F.isnull("before") | ~F.col("before.agent").eqNullSafe(
        F.col("agent")
    )
    handoffs = (
        in_order(
            events.distinct(),
            "LeadID",
            ["since", "seq", "agent"],
            like=events,
            chained=True,
        )
        .with_columns(before=previous_row("agent"))
        .where(is_agent_change)
        .with_columns(
            giver=previous_row("agent", "since"), successor=following("agent")
        )
        .where(F.isnotnull("giver"))
        .rows()
    )
    from_agent = F.col("giver.agent")
    to_agent = F.col("agent")
    is_handed_back = F.isnotnull("successor") & F.col("successor.agent").eqNullSafe(
        from_agent
    )
    return handoffs.groupBy(
        from_agent.alias("from_agent"), to_agent.alias("to_agent")
    ).agg(
        F.count("*").alias("handoffs"),
        F.count_distinct("LeadID").alias("leads"),
        F.avg(elapsed_hours("giver.since", "since")).alias("mean_hours_held"),
        F.count_if(is_handed_back).alias("bounced"),
    )


def compute_daily_status_counts(status_history: DataFrame) -> DataFrame:
    """Count the leads in each status at the end of every day.

    To avoid expanding leads to one row per day, each end-of-day status contributes +1 and the
    previous status -1. The counts are the running sum of these deltas by date.
    """
    events = STATUS_SPEC.dated_events(status_history)
    day = calendar_day(STATUS_SPEC.start)
    # Only one row per lead and day remains, so the window is bounded by the number of days.
    daily_statuses = get_latest_events(
        events, STATUS_SPEC, day.alias("report_date")
    ).withColumn(
        "left",
        F.lag("Status").over(Window.partitionBy("LeadID").orderBy("report_date")),
    )
    stacked_deltas = F.stack(F.lit(2), "Status", F.lit(1), "left", F.lit(-1)).alias(
        "Status", "change"
    )
    deltas = drop_null_keys(
        daily_statuses.select("report_date", stacked_deltas), "Status"
    )

    day_numbers = events.agg(
        F.sequence(F.unix_date(F.min(day)), F.unix_date(F.max(day)))
    )
    statuses = (
        events.select("Status").distinct().withColumn("days", day_numbers.scalar())
    )
    date_spine = statuses.select("Status", F.explode("days").alias("day_no")).select(
        F.date_from_unix_date("day_no").alias("report_date"),
        "Status",
        F.lit(0).alias("change"),
    )
    grouped_deltas = deltas.unionByName(date_spine).groupBy("report_date", "Status")
    cumulative_window = Window.partitionBy("Status").orderBy("report_date")
    return grouped_deltas.agg(F.sum("change").alias("net_change")).select(
        "report_date",
        "Status",
        F.sum("net_change").over(cumulative_window).alias("leads"),
        "net_change",
    )


def _compute_milestones(lines: DataFrame) -> DataFrame:
    """Compute each lead's start time, first qualified time and cohort month from dated lines."""
    leads = build_lead_events(drop_null_keys(lines, "InvoiceDate")).groupBy("LeadID")
    return leads.agg(
        F.min("InvoiceDate").alias("started"),
        F.min(F.when(is_qualified(), F.col("InvoiceDate"))).alias("qualified"),
    ).withColumn("cohort_month", month_start("started"))


def compute_qualification_curve(lines: DataFrame) -> DataFrame:
    """Estimate the share qualified by each age in days, per cohort of leads that start as new.

    A simple rate understates recent cohorts, so this uses the Kaplan-Meier estimator: leads that
    have not yet qualified are right-censored at their last observed age.
    """
    observation_end = lines.agg(F.max("InvoiceDate")).scalar()
    leads = (
        _compute_milestones(lines)
        .where(~F.col("qualified").eqNullSafe(F.col("started")))
        .withColumn("observed_until", F.coalesce("qualified", observation_end))
        .withColumn("age_days", calendar_days_between("started", "observed_until"))
    )
    counts_by_age = leads.groupBy("cohort_month", "age_days").agg(
        F.count("*").alias("leaving"), F.count("qualified").alias("qualified")
    )
    # Only one row per cohort and day remains, so the windows are bounded by the number of days.
    cohort_window = Window.partitionBy("cohort_month")
    risk_table = counts_by_age.withColumn(
        "at_risk", F.sum("leaving").over(cohort_window.orderBy(F.desc("age_days")))
    )
    conditional_survival = 1 - F.col("qualified") / F.col("at_risk")
    qualified_share = 1 - F.product(conditional_survival).over(
        cohort_window.orderBy("age_days")
    )
    return risk_table.select(
        "cohort_month",
        "age_days",
        "at_risk",
        "qualified",
        qualified_share.alias("qualified_share"),
    )


def compute_cohort_conversion(lines: DataFrame) -> DataFrame:
    """Compute overall and 7-day conversions and the median time to qualify per monthly cohort."""
    milestones = _compute_milestones(lines).select(
        "cohort_month",
        calendar_days_between("started", "qualified").alias("days"),
        elapsed_hours("started", "qualified").alias("hours"),
    )
    leads = materialize(milestones, "cohorts")
    counts = leads.groupBy("cohort_month").agg(
        F.count("*").alias("leads"),
        F.count("days").alias("qualified"),
        (F.count("days") / F.count("*")).alias("conversion_rate"),
        F.count_if(F.col("days") <= 7).alias("within_7_days"),
    )
    # Exclude leads that start out qualified, as they have no meaningful time to qualify.
    medians = exact_median(
        leads.where(F.col("hours") > 0), "cohort_month", "hours", "median_hours"
    )
    return counts.join(medians, "cohort_month", "left")


def find_restated_statuses(
    lines: DataFrame, feed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the leads whose status just before ``cutoff`` changes when ``feed`` is applied."""

    def get_status_at_cutoff(snapshot: DataFrame, alias: str) -> DataFrame:
        leads = build_current_leads(
            build_lead_events(
                snapshot.where(F.col("InvoiceDate") < timestamp_literal(cutoff))
            )
        )
        return leads.select("LeadID", F.col("CurrentStatus").alias(alias))

    updated_lines = apply_changes(lines.select(*EVENT_INPUT_COLUMNS), feed, LINE_KEY)
    joined = get_status_at_cutoff(lines, "reported_status").join(
        get_status_at_cutoff(updated_lines, "restated_status"), "LeadID", "full"
    )
    return joined.where(~F.col("reported_status").eqNullSafe(F.col("restated_status")))
