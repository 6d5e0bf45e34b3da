"""DuckDB reference SQL for the correction queries."""

from string import ascii_lowercase, ascii_uppercase

from leadlake.queries.shared_sql import (
    LINE_COLUMNS_SQL,
    LIVE_LINES,
    current_leads_sql,
    apply_changes_sql,
    same_line_key_sql,
)
from leadlake.queries.silver_sql import (
    SILVER_WITH_DELETES_APPLIED,
    SILVER_IGNORING_DELETES,
)

MERGED_LEAD_ALIASES = rf"""
WITH squeezed AS (
    SELECT *, translate(regexp_replace(InvoiceNo, '[\x20\x09-\x0D]', '', 'g'),
        '{ascii_lowercase}', '{ascii_uppercase}') AS bare
    FROM silver_lines),
owned AS (
    SELECT *, CASE WHEN bare = '' THEN InvoiceNo ELSE first(InvoiceNo) OVER (
        PARTITION BY regexp_replace(bare, '^([^0-9]*)0+([0-9])', '\1\2')
        ORDER BY length(InvoiceNo), InvoiceNo) END AS owner
    FROM squeezed),
winners AS (
    FROM owned QUALIFY 1 = row_number() OVER (
        PARTITION BY owner, StockCode ORDER BY InvoiceDate DESC, InvoiceNo DESC)),
totals AS (
    SELECT owner AS LeadID, count(DISTINCT InvoiceNo) AS spellings, count(*) AS all_lines
    FROM owned GROUP BY owner)
SELECT * EXCLUDE (all_lines), all_lines - TotalCalls AS dropped_lines
FROM {current_leads_sql("(SELECT * REPLACE (owner AS InvoiceNo) FROM winners)")} JOIN totals USING (LeadID)
"""

REVERTED_VERSION_9 = f"""
WITH old AS {apply_changes_sql("(FROM silver_changes WHERE _commit_version <= 8)")},
bad AS {apply_changes_sql("(FROM silver_changes WHERE _commit_version <= 9)")},
present AS {LIVE_LINES},
changed AS (
    SELECT DISTINCT InvoiceNo, StockCode
    FROM ((FROM old EXCEPT FROM bad) UNION (FROM bad EXCEPT FROM old))),
decided AS (
    SELECT k.*, CASE
        WHEN p IS NOT DISTINCT FROM o THEN 'already_undone'
        WHEN p IS DISTINCT FROM b THEN 'conflict'
        WHEN o.InvoiceNo IS NULL THEN 'delete'
        WHEN p.InvoiceNo IS NULL THEN 'insert' ELSE 'update' END AS action,
        CASE WHEN action = 'conflict' THEN p ELSE o END AS line
    FROM changed k
    LEFT JOIN old o ON {same_line_key_sql("k", "o")}
    LEFT JOIN bad b ON {same_line_key_sql("k", "b")}
    LEFT JOIN present p ON {same_line_key_sql("k", "p")})
SELECT {LINE_COLUMNS_SQL}, action
FROM (SELECT InvoiceNo, StockCode, line.* EXCLUDE (InvoiceNo, StockCode), action FROM decided)
"""


def _drift_side_sql(prefix: str, lines_sql: str) -> str:
    return f"""(
    SELECT LeadID, CurrentStatus AS {prefix}_status, CurrentAgent AS {prefix}_agent,
        TotalCalls AS {prefix}_calls, LastUpdatedAt AS {prefix}_date
    FROM {current_leads_sql(f"({lines_sql})")})"""


DRIFTED_LEADS = f"""
WITH rebuilt AS {_drift_side_sql("rebuilt", SILVER_WITH_DELETES_APPLIED)},
early AS (FROM bronze_changes WHERE _commit_version <= 15),
lagging AS (WITH bronze_changes AS (FROM early) FROM {_drift_side_sql("stored", SILVER_IGNORING_DELETES)})
SELECT * FROM lagging FULL JOIN rebuilt USING (LeadID)
WHERE (stored_status, stored_agent, stored_calls, stored_date)
    IS DISTINCT FROM (rebuilt_status, rebuilt_agent, rebuilt_calls, rebuilt_date)
"""
