"""DuckDB reference SQL for the repair and audit queries."""

from leadlake.queries.shared_sql import OLDEST_FIRST, STATUS, performance

_BOTH_HISTORIES = """(
    SELECT 'status' AS history, LeadID, EventSeq, Status AS tracked_value,
        StatusStartDate AS start_date, StatusEndDate AS end_date, IsActive AS is_active,
        IsLastStatus AS is_last
    FROM status_history
    UNION ALL
    SELECT 'agent', LeadID, EventSeq, AssignedAgent, AssignmentStartDate, AssignmentEndDate, NULL,
        IsLastAssignedAgent
    FROM agent_history)"""

FLAGGED_HISTORIES = f"""
SELECT * REPLACE (1 = row_number() OVER (PARTITION BY history, LeadID ORDER BY start_date DESC,
    EventSeq DESC, end_date DESC NULLS FIRST, tracked_value DESC, is_active DESC) AS is_last)
FROM {_BOTH_HISTORIES}
"""

STORED_LEAD_PERFORMANCE = f"SELECT * FROM {performance('lead_current')}"

REPAIRED_STATUS_FLAGS = f"""
SELECT LeadID, tracked_value AS Status, start_date AS StatusStartDate, end_date AS StatusEndDate,
    is_last AS IsActive, is_last AS IsLastStatus, EventSeq
FROM ({FLAGGED_HISTORIES}) WHERE history = 'status'
"""

REPAIRED_AGENT_FLAGS = f"""
SELECT LeadID, tracked_value AS AssignedAgent, start_date AS AssignmentStartDate,
    end_date AS AssignmentEndDate, is_last AS IsLastAssignedAgent, EventSeq
FROM ({FLAGGED_HISTORIES}) WHERE history = 'agent'
"""


def restitched_history_sql(history_name: str, value_expr: str, tiebreaker: str) -> str:
    """Return SQL that rebuilds the ``status`` or ``agent`` history for leads in ``late_lines``."""
    return f"""(
    WITH late AS (
        SELECT InvoiceNo AS LeadID, StockCode AS seq, InvoiceDate AS since, {value_expr} AS held
        FROM late_lines QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode
            ORDER BY arrived_at DESC, InvoiceDate DESC, {tiebreaker} DESC)),
    kept AS (
        SELECT LeadID, EventSeq, start_date, tracked_value FROM {_BOTH_HISTORIES} h
        WHERE history = '{history_name}' AND LeadID IN (SELECT LeadID FROM late) AND NOT EXISTS (
            FROM late WHERE LeadID = h.LeadID AND seq IS NOT DISTINCT FROM h.EventSeq)
        QUALIFY 1 = row_number() OVER (PARTITION BY LeadID, EventSeq
            ORDER BY start_date DESC, tracked_value DESC))
    SELECT *, lead(since) OVER w AS until, lead(1) OVER w IS NULL AS is_last
    FROM (FROM late UNION ALL FROM kept) WINDOW w AS {OLDEST_FIRST})"""


RESTITCHED_STATUS_HISTORY = f"""
SELECT * FROM status_history WHERE LeadID NOT IN (SELECT InvoiceNo FROM late_lines)
UNION ALL
SELECT LeadID, held, since, until, is_last, is_last, seq
FROM {restitched_history_sql("status", STATUS, "Quantity")}
"""

HISTORY_VIOLATIONS = f"""
WITH linked AS (
    SELECT *, lead(start_date) OVER (PARTITION BY history, LeadID, start_date IS NULL
        ORDER BY start_date, EventSeq NULLS FIRST, end_date NULLS LAST) AS next_start
    FROM {_BOTH_HISTORIES})
SELECT history, LeadID, count(*) AS row_count, count(*) - count(DISTINCT [EventSeq]) AS replayed,
    count(*) FILTER (is_last) AS last_flags, count(*) FILTER (end_date < start_date) AS inverted,
    count(*) FILTER (end_date < next_start) AS gap_count,
    count(*) FILTER (next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start))
        AS overlap_count
FROM linked GROUP BY history, LeadID
HAVING last_flags <> 1 OR replayed + inverted + gap_count + overlap_count > 0
"""

GOLD_MISMATCHES = """
WITH leads AS (
    SELECT LeadID FROM lead_current UNION SELECT LeadID FROM status_history
    UNION SELECT LeadID FROM agent_history),
statuses AS (
    SELECT *, count(DISTINCT [EventSeq]) OVER (PARTITION BY LeadID) AS events
    FROM status_history JOIN lead_current USING (LeadID)
    QUALIFY 1 = row_number() OVER (PARTITION BY LeadID
        ORDER BY StatusStartDate DESC, EventSeq DESC, Status DESC)),
agents AS (
    SELECT * FROM agent_history JOIN lead_current USING (LeadID)
    QUALIFY 1 = row_number() OVER (PARTITION BY LeadID
        ORDER BY AssignmentStartDate DESC, EventSeq DESC, AssignedAgent DESC))
SELECT LeadID, 'no_current' AS check_name FROM leads ANTI JOIN lead_current USING (LeadID)
UNION ALL SELECT LeadID, 'no_status_history' FROM leads ANTI JOIN status_history USING (LeadID)
UNION ALL SELECT LeadID, 'no_agent_history' FROM leads ANTI JOIN agent_history USING (LeadID)
UNION ALL SELECT LeadID, 'status' FROM statuses WHERE CurrentStatus <> Status
UNION ALL SELECT LeadID, 'updated_at' FROM statuses
    WHERE LastUpdatedAt IS DISTINCT FROM StatusStartDate
UNION ALL SELECT LeadID, 'calls' FROM statuses WHERE TotalCalls <> events
UNION ALL SELECT LeadID, 'agent' FROM agents WHERE CurrentAgent IS DISTINCT FROM AssignedAgent
"""
