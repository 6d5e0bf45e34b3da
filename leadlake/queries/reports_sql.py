"""DuckDB reference SQL for the revenue and engagement reports."""

from leadlake.queries.shared_sql import (
    AGENT,
    LIVE_LINES,
    MONTH,
    REVENUE,
    STATUS,
    current_leads_sql,
    performance,
    rank_by_sql,
)
from leadlake.queries.silver_sql import SILVER_IGNORING_DELETES

ENGAGEMENT_RANKS = (
    f"SELECT * FROM {performance(current_leads_sql(f'({SILVER_IGNORING_DELETES})'))}"
)

ENGAGEMENT_SCORES = (
    "SELECT *, TotalCalls + TotalChats AS EngagementScore FROM lead_current"
)

REVENUE_ROLLUP = f"""
SELECT CASE grouping(Country, month_start, Status)
        WHEN 0 THEN 'status' WHEN 1 THEN 'month' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
    Country, month_start, Status, count(*) AS line_count, count(DISTINCT InvoiceNo) AS leads,
    {REVENUE} AS revenue
FROM (SELECT *, {MONTH} AS month_start, {STATUS} AS Status FROM silver_lines)
GROUP BY ROLLUP (Country, month_start, Status)
"""

STATUS_SUMMARY = """
SELECT CurrentStatus, count(*) AS leads, count(*) - count(CurrentAgent) AS unassigned,
    CAST(sum(TotalCalls) AS BIGINT) AS calls, CAST(sum(TotalChats) AS BIGINT) AS chats,
    count(*) / (SELECT count(*) FROM lead_current) AS lead_share
FROM lead_current GROUP BY CurrentStatus
"""

REVENUE_TREND = f"""
WITH daily AS (
    SELECT Country, CAST(InvoiceDate AS DATE) AS report_date, {REVENUE} AS revenue
    FROM silver_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2)
SELECT d.Country, d.report_date, d.revenue,
    sum(e.revenue) FILTER (d.report_date - e.report_date <= 6) AS revenue_7_days,
    sum(e.revenue) FILTER (year(d.report_date) = year(e.report_date)) AS revenue_year_to_date
FROM daily d
JOIN daily e ON d.Country IS NOT DISTINCT FROM e.Country AND e.report_date <= d.report_date
GROUP BY ALL
"""

PRODUCT_RETURNS = f"""
WITH named AS (SELECT *, count(Description) OVER (PARTITION BY StockCode, Description) AS uses
    FROM silver_lines)
SELECT StockCode, first(Description ORDER BY uses DESC, Description) AS usual_description,
    count(DISTINCT InvoiceNo) AS leads,
    CAST(coalesce(sum(Quantity) FILTER (Quantity > 0), 0) AS BIGINT) AS units_sold,
    CAST(coalesce(-sum(Quantity) FILTER (Quantity < 0), 0) AS BIGINT) AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate, {REVENUE} AS revenue
FROM named GROUP BY StockCode
"""

LEAD_REVENUE_RANKS = f"""
WITH leads AS (SELECT InvoiceNo AS LeadID, {REVENUE} AS revenue FROM silver_lines GROUP BY 1)
SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS cumulative_revenue,
    CAST(1 + 10 * (rank - 1) // count(*) OVER () AS INTEGER) AS decile
FROM {rank_by_sql("leads", "revenue")}
"""

AGENT_SCORECARD = f"""
WITH months AS (
    SELECT {AGENT} AS AssignedAgent, {MONTH} AS month_start, count(*) AS event_count,
        count(DISTINCT InvoiceNo) AS leads,
        count(*) FILTER (Quantity > 5) / count(*) AS qualified_share, {REVENUE} AS revenue
    FROM silver_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2)
SELECT m.*, m.revenue - earlier.revenue AS revenue_change,
    CAST(rank() OVER (PARTITION BY m.month_start ORDER BY m.revenue DESC) AS INTEGER) AS month_rank
FROM months m LEFT JOIN months earlier ON m.AssignedAgent IS NOT DISTINCT FROM earlier.AssignedAgent
    AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

CUSTOMER_PERFORMANCE = f"""
WITH customers AS (
    SELECT CustomerID, count(DISTINCT InvoiceNo) AS leads,
        count(*) FILTER (Quantity > 5) AS qualified_events, {REVENUE} AS revenue,
        max(InvoiceDate) AS LastUpdatedAt, 2 * count(*) AS EngagementScore
    FROM silver_lines WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT * FROM {rank_by_sql("customers")}
"""

CALL_LISTS = """
SELECT CurrentAgent, CurrentStatus,
    CAST(row_number() OVER (PARTITION BY CurrentAgent, CurrentStatus
        ORDER BY TotalCalls + TotalChats DESC, LastUpdatedAt DESC, LeadID) AS INTEGER) AS list_no,
    LeadID, TotalCalls + TotalChats AS EngagementScore, LastUpdatedAt
FROM lead_current QUALIFY list_no <= 10
"""

RANK_MOVEMENT = f"""
SELECT LeadID, old.EngagementScore AS score_before, old.rank AS rank_before,
    new.EngagementScore AS score_after, new.rank AS rank_after, old.rank - new.rank AS places_gained
FROM {performance(current_leads_sql("silver_lines"))} old
FULL JOIN {performance(current_leads_sql(LIVE_LINES))} new USING (LeadID)
"""
