"""DuckDB SQL for the expected output of each stream once all input is processed."""

from leadlake.queries.repairs_sql import restitched_history_sql
from leadlake.queries.shared_sql import (
    AGENT,
    LIVE_LINES,
    REVENUE,
    current_leads_sql,
    days,
)
from leadlake.queries.silver_sql import SILVER_WITH_DELETES_APPLIED

LEAD_TOTALS_FROM_BRONZE = f"""
SELECT LeadID, TotalCalls, TotalChats, LastUpdatedAt FROM {current_leads_sql(f"({SILVER_WITH_DELETES_APPLIED})")}
"""

CURRENT_LEADS = f"SELECT * FROM {current_leads_sql(LIVE_LINES)}"

AGENT_WORKLOAD = f"""
SELECT CurrentAgent, CurrentStatus, count(*) AS leads, CAST(sum(TotalCalls) AS BIGINT) AS calls,
    CAST(sum(TotalChats) AS BIGINT) AS chats
FROM {current_leads_sql(LIVE_LINES)} GROUP BY ALL
"""

DAILY_REVENUE = f"""
SELECT Country, CAST(InvoiceDate AS DATE) AS report_date, count(*) AS line_count,
    {REVENUE} AS revenue
FROM {LIVE_LINES} GROUP BY 1, 2
"""

ACTIVE_ALERTS = f"""
WITH events AS (
    SELECT InvoiceNo AS LeadID, StockCode AS EventSeq, {AGENT} AS AssignedAgent,
        InvoiceDate AS AssignmentStartDate, lag(InvoiceDate) OVER (PARTITION BY InvoiceNo
            ORDER BY InvoiceDate, StockCode NULLS FIRST) AS prev_assign_date
    FROM {LIVE_LINES} WHERE InvoiceDate IS NOT NULL)
SELECT *, {days("prev_assign_date", "AssignmentStartDate")} AS days_since_last_assign
FROM events WHERE days_since_last_assign > 2
"""

REBUILT_AGENT_HISTORY = f"""
SELECT * FROM agent_history WHERE LeadID NOT IN (SELECT InvoiceNo FROM late_lines)
UNION ALL
SELECT LeadID, held, since, until, is_last, seq FROM {restitched_history_sql("agent", AGENT, "CustomerID")}
"""

_DATED_INSERTS = (
    "(FROM silver_changes WHERE _change_type = 'insert' AND InvoiceDate IS NOT NULL)"
)

AGENT_ACTIVITY_WINDOWS = f"""
SELECT CAST(InvoiceDate AS DATE) - to_days(CAST(age AS INTEGER)) AS window_start,
    window_start + INTERVAL 7 DAY AS window_end, {AGENT} AS AssignedAgent,
    count(*) AS event_count, count(*) FILTER (Quantity > 5) AS qualified_events
FROM (SELECT DISTINCT * FROM {_DATED_INSERTS}), range(7) ages(age) GROUP BY 1, 3
"""

LEAD_SESSIONS = f"""
WITH events AS (SELECT DISTINCT InvoiceNo, StockCode, InvoiceDate FROM {_DATED_INSERTS}),
starts AS (
    SELECT DISTINCT InvoiceNo AS LeadID, InvoiceDate AS session_start FROM events e
    WHERE NOT EXISTS (FROM events p WHERE p.InvoiceNo = e.InvoiceNo
        AND p.InvoiceDate < e.InvoiceDate AND p.InvoiceDate >= e.InvoiceDate - INTERVAL 48 HOUR))
SELECT LeadID, session_start, max(InvoiceDate) AS session_end, count(*) AS event_count
FROM events ASOF JOIN starts ON InvoiceNo = LeadID AND InvoiceDate >= session_start GROUP BY ALL
"""
