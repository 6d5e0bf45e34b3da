"""DuckDB reference SQL for the Gold queries."""

from collections.abc import Callable

from leadlake.queries.feeds_sql import LINE_VERSIONS
from leadlake.queries.shared_sql import (
    IS_UPSERT,
    AGENT,
    LIVE_LINES,
    MONTH,
    REVENUE,
    STATUS,
    current_leads_sql,
    days,
    event_intervals_sql,
    performance,
    deduplicate_lines_sql,
)

LEAD_EVENTS = f"""
SELECT InvoiceNo AS LeadID, * EXCLUDE (InvoiceNo), {STATUS} AS Status,
    InvoiceDate AS StatusChangeDate, {AGENT} AS AssignedAgent, InvoiceDate AS AssignmentDate,
    1 AS Calls, 1 AS Chats
FROM silver_lines
"""

CURRENT_LEADS = f"SELECT * FROM {current_leads_sql('silver_lines')}"

UPSERTED_LEADS = f"""
{CURRENT_LEADS}
UNION ALL
SELECT * FROM lead_current WHERE LeadID NOT IN (SELECT InvoiceNo FROM silver_lines)
"""

STATUS_HISTORY = f"""
SELECT LeadID, Status, start_date AS StatusStartDate, end_date AS StatusEndDate,
    end_date IS NULL AS IsActive, end_date IS NULL AS IsLastStatus, EventSeq
FROM {event_intervals_sql("silver_lines")}
"""

AGENT_HISTORY = f"""
SELECT LeadID, AssignedAgent, start_date AS AssignmentStartDate, end_date AS AssignmentEndDate,
    end_date IS NULL AS IsLastAssignedAgent, EventSeq
FROM {event_intervals_sql("silver_lines")}
"""

_FEED_LEADS = current_leads_sql(
    f"(FROM silver_changes WHERE {IS_UPSERT})",
    ties=", _commit_version DESC, _change_type DESC",
)

MERGED_LEADS = f"""
WITH source AS {_FEED_LEADS}
SELECT * FROM source
UNION ALL
SELECT * FROM lead_current WHERE LeadID NOT IN (SELECT LeadID FROM source)
"""

REFRESHED_PERFORMANCE = f"SELECT * FROM {performance(current_leads_sql(LIVE_LINES))}"

REFRESHED_HISTORIES = f"""
SELECT *, (SELECT coalesce(max(_commit_version) + 1, 0) FROM silver_changes) AS next_version
FROM {event_intervals_sql(LIVE_LINES)}
"""


def _change_feed_sql(build_table_sql: Callable[[str], str], *keys: str) -> str:
    """Return SQL that diffs a derived table before and after each Silver commit ``v``."""
    join_condition = " AND ".join(
        f"n.{key} IS NOT DISTINCT FROM o.{key}" for key in (*keys, "v")
    )
    return f"""
WITH states AS ({LINE_VERSIONS}),
commits AS (SELECT DISTINCT _commit_version AS v FROM silver_changes),
lines_after AS (FROM states JOIN commits
    ON coalesce(valid_from_version, -1) <= v AND v < coalesce(valid_to_version, v + 1)),
lines_before AS (FROM states JOIN commits
    ON coalesce(valid_from_version, -1) < v AND v <= coalesce(valid_to_version, v)),
new AS {build_table_sql("lines_after")},
old AS {build_table_sql("lines_before")}
SELECT * EXCLUDE (v), CASE WHEN EXISTS (FROM old o WHERE {join_condition})
    THEN 'update_postimage' ELSE 'insert' END AS _change_type, v AS _commit_version
FROM (FROM new EXCEPT FROM old) n
UNION ALL
SELECT * EXCLUDE (v), CASE WHEN EXISTS (FROM new n WHERE {join_condition})
    THEN 'update_preimage' ELSE 'delete' END, v
FROM (FROM old EXCEPT FROM new) o
"""


def _leads_by_commit_sql(lines: str) -> str:
    return current_leads_sql(lines, by=", v")


def _histories_by_commit_sql(lines: str) -> str:
    return f"""(
    SELECT history, InvoiceNo AS LeadID, StockCode AS EventSeq,
        CASE history WHEN 'status' THEN {STATUS} ELSE {AGENT} END AS tracked_value,
        InvoiceDate AS start_date, lead(InvoiceDate) OVER onward AS end_date,
        lead(InvoiceDate) OVER onward IS NULL AS is_last, v
    FROM (SELECT *, unnest(['status', 'agent']) AS history FROM {lines})
    WINDOW onward AS (PARTITION BY history, InvoiceNo, v
        ORDER BY InvoiceDate NULLS FIRST, StockCode NULLS FIRST))"""


def _ranks_by_commit_sql(lines: str) -> str:
    return f"""(
    SELECT *, TotalCalls + TotalChats AS EngagementScore,
        CAST(rank() OVER best AS INTEGER) AS rank,
        CAST(dense_rank() OVER best AS INTEGER) AS dense_rank
    FROM {_leads_by_commit_sql(lines)} WINDOW best AS (PARTITION BY v ORDER BY TotalCalls DESC))"""


def _kpis_by_commit_sql(lines: str) -> str:
    lead_status = f"""first({STATUS}) OVER (
        PARTITION BY InvoiceNo, v ORDER BY InvoiceDate DESC, StockCode DESC)"""
    dimensions_by_grain = {
        "status": f"Country, {MONTH}, {STATUS}",
        "month": f"Country, {MONTH}, NULL",
        "country": "Country, NULL, NULL",
        "total": "NULL, NULL, NULL",
        "lead_status": f"NULL, NULL, {lead_status}",
    }
    union_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {dimensions}, InvoiceNo, Quantity, UnitPrice, v FROM {lines}"
        for grain, dimensions in dimensions_by_grain.items()
    )
    return f"""(
    SELECT grain, Country, month_start, Status, count(*) AS line_count,
        count(DISTINCT InvoiceNo) AS leads, {REVENUE} AS revenue, v
    FROM ({union_sql}) grouped(grain, Country, month_start, Status) GROUP BY ALL)"""


LEAD_CHANGES = _change_feed_sql(_leads_by_commit_sql, "LeadID")
HISTORY_CHANGES = _change_feed_sql(
    _histories_by_commit_sql, "history", "LeadID", "EventSeq"
)
PERFORMANCE_CHANGES = _change_feed_sql(_ranks_by_commit_sql, "LeadID")
KPI_CHANGES = _change_feed_sql(
    _kpis_by_commit_sql, "grain", "Country", "month_start", "Status"
)

DAILY_LEAD_METRICS = f"""
WITH lines AS (
    SELECT *, lag(InvoiceDate) OVER onward AS earlier, row_number() OVER onward AS place
    FROM {deduplicate_lines_sql("sheet_rows", by=", export_date")}
    WINDOW onward AS (PARTITION BY export_date, InvoiceNo
        ORDER BY InvoiceDate NULLS FIRST, StockCode NULLS FIRST))
SELECT export_date, InvoiceNo AS LeadID, arg_max({STATUS}, place) AS CurrentStatus,
    2 * count(*) AS EngagementScore,
    CAST(rank() OVER (PARTITION BY export_date ORDER BY count(*) DESC) AS INTEGER) AS rank,
    count(*) FILTER ({days("earlier", "InvoiceDate")} > 2) AS sla_breaches, {REVENUE} AS revenue
FROM lines GROUP BY export_date, InvoiceNo
"""

_LATEST_EXPORT = (
    "(FROM sheet_rows WHERE export_date = (SELECT max(export_date) FROM sheet_rows))"
)

LEADS_OF_LATEST_EXPORT = (
    f"SELECT * FROM {current_leads_sql(deduplicate_lines_sql(_LATEST_EXPORT))}"
)
