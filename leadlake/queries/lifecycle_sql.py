"""DuckDB reference SQL for the lifecycle queries."""

from leadlake.queries.shared_sql import (
    AGENT_EVENTS,
    LIVE_LINES,
    NEWEST_FIRST,
    OLDEST_FIRST,
    STATUS_EVENTS,
    current_leads_sql,
    days,
    hours_between_sql,
    steps,
)


def _value_runs_sql(events: str) -> str:
    """Return SQL that groups each lead's consecutive equal values into runs (gaps and islands).

    Within a run, the difference between the per-lead and per-value row numbers is constant.
    """
    return f"""(
    WITH placed AS (SELECT *, row_number() OVER {OLDEST_FIRST} AS place FROM {events}),
    islands AS (
        SELECT *, place - row_number() OVER (PARTITION BY LeadID, held ORDER BY place) AS island
        FROM placed)
    SELECT LeadID, held, min(since) AS since, min(place) AS place, count(*) AS row_count
    FROM islands GROUP BY LeadID, held, island)"""


def _latest_event_per_start_sql(events: str) -> str:
    """Return SQL that keeps the event with the highest sequence per lead and start time."""
    return f"""(FROM {events}
    QUALIFY 1 = row_number() OVER (PARTITION BY LeadID, since ORDER BY seq DESC, held DESC))"""


STATUS_SPELLS = f"""
SELECT LeadID, row_number() OVER w AS spell_no, held AS Status, since AS spell_start,
    lead(since) OVER w AS spell_end, row_count
FROM {_value_runs_sql(STATUS_EVENTS)} WINDOW w AS (PARTITION BY LeadID ORDER BY place)
"""

STATE_ON_1_SEPTEMBER = f"""
WITH s AS (FROM {STATUS_EVENTS} WHERE since <= TIMESTAMP '2024-09-01'
    QUALIFY 1 = row_number() OVER {NEWEST_FIRST}),
a AS (FROM {AGENT_EVENTS} WHERE since <= TIMESTAMP '2024-09-01'
    QUALIFY 1 = row_number() OVER {NEWEST_FIRST})
SELECT LeadID, s.held AS Status, s.since AS status_since, a.held AS AssignedAgent,
    a.since AS agent_since
FROM s FULL JOIN a USING (LeadID)
"""

LEAD_TIMELINE = f"""
WITH moments AS (
    SELECT LeadID, since FROM {STATUS_EVENTS} UNION SELECT LeadID, since FROM {AGENT_EVENTS}),
states AS (
    SELECT m.LeadID, m.since AS valid_from, s.held AS Status, a.held AS AssignedAgent
    FROM moments m
    ASOF LEFT JOIN {_latest_event_per_start_sql(STATUS_EVENTS)} s ON m.LeadID = s.LeadID AND m.since >= s.since
    ASOF LEFT JOIN {_latest_event_per_start_sql(AGENT_EVENTS)} a ON m.LeadID = a.LeadID AND m.since >= a.since),
changes AS (
    FROM states QUALIFY [Status, AssignedAgent] IS DISTINCT FROM
        lag([Status, AssignedAgent]) OVER (PARTITION BY LeadID ORDER BY valid_from))
SELECT LeadID, valid_from,
    lead(valid_from) OVER (PARTITION BY LeadID ORDER BY valid_from) AS valid_to,
    Status, AssignedAgent
FROM changes
"""

DWELL_TIMES = f"""
SELECT AssignedAgent, Status, count(*) AS stays, count(DISTINCT LeadID) AS leads,
    count(*) - count(valid_to) AS open_stays, avg({hours_between_sql("valid_from", "valid_to")}) AS mean_hours,
    max({hours_between_sql("valid_from", "valid_to")}) AS max_hours
FROM ({LEAD_TIMELINE}) GROUP BY ALL
"""

ATTRIBUTED_LATE_LINES = f"""
SELECT InvoiceNo, StockCode, InvoiceDate, arrived_at, held AS AssignedAgent,
    since AS AssignmentStartDate
FROM late_lines
ASOF LEFT JOIN {_latest_event_per_start_sql(AGENT_EVENTS)} ON InvoiceNo = LeadID AND InvoiceDate >= since
"""

STATUS_TRANSITIONS = f"""
SELECT CAST(date_trunc('month', next_since) AS DATE) AS month_start, held AS from_status,
    next_held AS to_status, count(*) AS moves, count(DISTINCT LeadID) AS leads,
    avg({hours_between_sql("since", "next_since")}) AS mean_hours
FROM {steps(STATUS_EVENTS)} GROUP BY ALL
"""

AGENT_HANDOFFS = f"""
WITH handoffs AS (
    SELECT LeadID, since, held AS from_agent, lead(held) OVER w AS to_agent,
        lead(since) OVER w AS until, lead([held], 2) OVER w IS NOT DISTINCT FROM [held] AS back
    FROM {_value_runs_sql(AGENT_EVENTS)} WINDOW w AS (PARTITION BY LeadID ORDER BY place))
SELECT from_agent, to_agent, count(*) AS handoffs, count(DISTINCT LeadID) AS leads,
    avg({hours_between_sql("since", "until")}) AS mean_hours_held, count(*) FILTER (back) AS bounced
FROM handoffs WHERE until IS NOT NULL GROUP BY ALL
"""

DAILY_STATUS_COUNTS = f"""
WITH spans AS (
    SELECT held, CAST(since AS DATE) AS first_day,
        CAST(lead(since) OVER {OLDEST_FIRST} AS DATE) AS next_day
    FROM {STATUS_EVENTS}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY)) AS DATE)
        AS report_date
    FROM spans),
counts AS (
    SELECT report_date, held AS Status, count(*) FILTER (
        first_day <= report_date AND (next_day IS NULL OR next_day > report_date)) AS leads
    FROM calendar, spans GROUP BY ALL)
SELECT *, leads - lag(leads, 1, 0) OVER (PARTITION BY Status ORDER BY report_date) AS net_change
FROM counts
"""

_MILESTONES = """(
    SELECT min(InvoiceDate) AS started, min(InvoiceDate) FILTER (Quantity > 5) AS won
    FROM silver_lines WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceNo)"""

QUALIFICATION_CURVE = f"""
WITH leads AS (
    SELECT CAST(date_trunc('month', started) AS DATE) AS cohort_month, won,
        {days("started", "coalesce(won, (SELECT max(InvoiceDate) FROM silver_lines))")} AS age
    FROM {_MILESTONES} WHERE won IS DISTINCT FROM started),
ages AS (
    SELECT cohort_month, age_days, count(*) FILTER (age >= age_days) AS at_risk,
        count(won) FILTER (age = age_days) AS qualified
    FROM (SELECT DISTINCT cohort_month, age AS age_days FROM leads) JOIN leads USING (cohort_month)
    GROUP BY ALL)
SELECT *, 1 - product(1 - qualified / at_risk) OVER (PARTITION BY cohort_month ORDER BY age_days)
    AS qualified_share
FROM ages
"""

COHORT_CONVERSION = f"""
SELECT CAST(date_trunc('month', started) AS DATE) AS cohort_month, count(*) AS leads,
    count(won) AS qualified, count(won) / count(*) AS conversion_rate,
    count(*) FILTER ({days("started", "won")} <= 7) AS within_7_days,
    median({hours_between_sql("started", "won")}) FILTER (won > started) AS median_hours
FROM {_MILESTONES} GROUP BY ALL
"""

_BEFORE_CUTOFF = "WHERE InvoiceDate < TIMESTAMP '2025-09-01'"

RESTATED_STATUSES = f"""
SELECT LeadID, old.CurrentStatus AS reported_status, new.CurrentStatus AS restated_status
FROM {current_leads_sql(f"(FROM silver_lines {_BEFORE_CUTOFF})")} old
FULL JOIN {current_leads_sql(f"(FROM {LIVE_LINES} {_BEFORE_CUTOFF})")} new USING (LeadID)
WHERE old.CurrentStatus IS DISTINCT FROM new.CurrentStatus
"""
