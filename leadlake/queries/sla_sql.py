"""DuckDB reference SQL for the SLA queries."""

from leadlake.queries.shared_sql import AGENT_EVENTS, NEWEST_FIRST, days, steps

SLA_BREACHES = f"""
WITH linked AS (
    SELECT *, lag(AssignmentStartDate) OVER (PARTITION BY LeadID ORDER BY
        AssignmentStartDate NULLS FIRST, EventSeq NULLS FIRST, AssignmentEndDate NULLS LAST,
        AssignedAgent NULLS FIRST, IsLastAssignedAgent) AS prev_assign_date
    FROM agent_history)
SELECT *, {days("prev_assign_date", "AssignmentStartDate")} AS days_since_last_assign,
    days_since_last_assign > 2 AS SLA_breach
FROM linked
"""

BREACH_RATES = f"""
WITH gaps AS (SELECT *, {days("since", "next_since")} AS gap FROM {steps(AGENT_EVENTS)})
SELECT held AS AssignedAgent, CAST(date_trunc('month', next_since) AS DATE) AS month_start,
    count(*) AS waits, count(*) FILTER (gap > 2) AS breaches, breaches / waits AS breach_rate,
    count(DISTINCT LeadID) FILTER (gap > 2) AS breached_leads, max(gap) AS worst_days
FROM gaps GROUP BY 1, 2
"""

OVERDUE_QUEUE = f"""
WITH open_assignments AS (
    SELECT LeadID, held AS AssignedAgent, since AS AssignmentStartDate,
        {days("since", "'2025-01-01'")} AS days_open
    FROM {AGENT_EVENTS} QUALIFY 1 = row_number() OVER {NEWEST_FIRST})
SELECT o.*,
    row_number() OVER (PARTITION BY AssignedAgent ORDER BY AssignmentStartDate, LeadID) AS queue_no
FROM open_assignments o LEFT JOIN lead_current USING (LeadID)
WHERE days_open > 2 AND coalesce(CurrentStatus, 'NEW') = 'NEW'
"""

_GAP = days(
    "lag(since) OVER (PARTITION BY LeadID ORDER BY since NULLS FIRST, EventSeq NULLS FIRST)",
    "since",
)

LATE_CORRECTIONS = f"""
WITH stored AS (
    SELECT LeadID, EventSeq, max(AssignmentStartDate) AS since FROM agent_history GROUP BY ALL),
late AS (
    SELECT InvoiceNo, StockCode, InvoiceDate FROM late_lines
    QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode
        ORDER BY arrived_at DESC, InvoiceDate DESC)),
corrected AS (
    FROM stored ANTI JOIN late ON LeadID = InvoiceNo AND EventSeq IS NOT DISTINCT FROM StockCode
    UNION ALL FROM late),
old AS (SELECT *, {_GAP} AS days_before FROM stored),
new AS (SELECT *, {_GAP} AS days_after FROM corrected)
SELECT new.LeadID, new.EventSeq, days_before, days_after,
    CASE WHEN days_after > 2 THEN 'raised' ELSE 'cleared' END AS correction
FROM new LEFT JOIN old ON new.LeadID = old.LeadID AND new.EventSeq IS NOT DISTINCT FROM old.EventSeq
WHERE coalesce(days_before > 2, false) <> coalesce(days_after > 2, false)
"""
