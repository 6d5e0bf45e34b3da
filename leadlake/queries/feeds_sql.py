"""DuckDB reference SQL for the change feed queries."""

from leadlake.queries.shared_sql import (
    IS_UPSERT,
    LINE_COLUMNS_SQL,
    LIVE_LINES,
    days,
    same_line_key_sql,
)

CHANGES_FROM_VERSION_9 = "SELECT * FROM silver_changes WHERE _commit_version >= 9"

UPSERTS = f"SELECT * FROM silver_changes WHERE {IS_UPSERT}"

NEXT_VERSION = (
    "SELECT coalesce(max(_commit_version) + 1, 0) AS next_version FROM silver_changes"
)

APPLIED_CHANGES = f"SELECT * FROM {LIVE_LINES}"

NET_CHANGES = f"""
WITH live AS {LIVE_LINES}, changes AS (
    SELECT *, CASE WHEN EXISTS (FROM silver_lines o WHERE {same_line_key_sql("o", "n")})
        THEN 'update_postimage' ELSE 'insert' END AS _change_type
    FROM (FROM live EXCEPT FROM silver_lines) n
    UNION ALL
    SELECT *, CASE WHEN EXISTS (FROM live n WHERE {same_line_key_sql("o", "n")})
        THEN 'update_preimage' ELSE 'delete' END
    FROM (FROM silver_lines EXCEPT FROM live) o)
SELECT *, (SELECT max(_commit_version) FROM silver_changes) AS _commit_version,
    (SELECT max(_commit_timestamp) FROM silver_changes) AS _commit_timestamp
FROM changes
"""

LINE_VERSIONS = f"""
WITH states AS (
    SELECT *, CAST(NULL AS BIGINT) AS valid_from_version FROM silver_lines
    UNION ALL
    SELECT {LINE_COLUMNS_SQL}, _commit_version FROM silver_changes WHERE {IS_UPSERT}
    QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode, _commit_version
        ORDER BY _change_type = 'update_postimage' DESC))
SELECT *, (
    SELECT min(_commit_version) FROM silver_changes c
    WHERE {same_line_key_sql("s", "c")} AND _commit_version > coalesce(valid_from_version, -1)
) AS valid_to_version
FROM states s
"""

SILVER_AT_VERSION_10 = f"""
SELECT {LINE_COLUMNS_SQL} FROM ({LINE_VERSIONS})
WHERE coalesce(valid_from_version <= 10, true) AND coalesce(valid_to_version > 10, true)
"""

COLUMN_CHANGES = """
WITH cells AS (
    FROM (SELECT DISTINCT CAST(COLUMNS(* EXCLUDE (_commit_version)) AS VARCHAR), _commit_version
        FROM silver_changes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name
        IN (Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country)))
SELECT _commit_version, column_name, count(*) AS updates,
    count(*) FILTER (old.cell IS DISTINCT FROM new.cell) AS changed,
    count(*) FILTER (old.cell IS NULL AND new.cell IS NOT NULL) AS filled,
    count(*) FILTER (old.cell IS NOT NULL AND new.cell IS NULL) AS cleared
FROM cells old JOIN cells new USING (InvoiceNo, _commit_version, column_name)
WHERE old.StockCode IS NOT DISTINCT FROM new.StockCode
    AND old._change_type = 'update_preimage' AND new._change_type = 'update_postimage'
GROUP BY ALL
"""

COMMIT_SUMMARY = """
WITH changes AS (
    SELECT 'bronze' AS feed, InvoiceNo, COLUMNS('^_') FROM bronze_changes
    UNION ALL
    SELECT 'silver', InvoiceNo, COLUMNS('^_') FROM silver_changes),
commits AS (
    SELECT feed, _commit_version, max(_commit_timestamp) AS committed_at,
        count(*) FILTER (_change_type = 'insert') AS inserts,
        count(*) FILTER (_change_type = 'delete') AS deletes,
        count(*) FILTER (_change_type = 'update_preimage') AS preimages,
        count(*) FILTER (_change_type = 'update_postimage') AS postimages,
        count(DISTINCT InvoiceNo) AS leads
    FROM changes GROUP BY ALL)
SELECT *, CAST(sum(inserts + postimages - deletes - preimages)
        OVER (PARTITION BY feed ORDER BY _commit_version) AS BIGINT) AS net_rows,
    _commit_version + 1 AS next_version
FROM commits
"""

INCONSISTENT_CHANGES = f"""
WITH states AS (SELECT *, CAST(row({LINE_COLUMNS_SQL}) AS VARCHAR) AS line FROM ({LINE_VERSIONS})),
changes AS (
    SELECT *, CAST(row({LINE_COLUMNS_SQL}) AS VARCHAR) AS line, NOT {IS_UPSERT} AS removal FROM silver_changes)
SELECT c.InvoiceNo, c.StockCode, _commit_version, CASE
    WHEN bool_or(removal AND s.line IS NULL) THEN 'missing_line'
    WHEN bool_or(removal AND s.line <> c.line) THEN 'stale_image'
    WHEN bool_and(NOT removal AND s.line IS NOT NULL) THEN 'silent_overwrite' END AS problem
FROM changes c LEFT JOIN states s ON {same_line_key_sql("s", "c")} AND valid_to_version = _commit_version
GROUP BY c.InvoiceNo, c.StockCode, _commit_version HAVING problem IS NOT NULL
"""

ARRIVAL_LATENESS = f"""
WITH first_inserts AS (
    SELECT * FROM silver_changes c WHERE _change_type = 'insert'
        AND NOT EXISTS (FROM silver_lines s WHERE {same_line_key_sql("s", "c")})
    QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY _commit_version)),
arrivals AS (
    SELECT *, {days("InvoiceDate", "_commit_timestamp")} AS delay,
        EXISTS (FROM silver_lines s
            WHERE s.InvoiceNo = a.InvoiceNo AND s.InvoiceDate > a.InvoiceDate)
        OR EXISTS (FROM first_inserts e WHERE e.InvoiceNo = a.InvoiceNo
            AND e.InvoiceDate > a.InvoiceDate AND e._commit_version < a._commit_version) AS early
    FROM first_inserts a WHERE InvoiceDate IS NOT NULL)
SELECT _commit_version, count(*) AS arrivals, avg(delay) AS mean_delay_days,
    max(delay) AS max_delay_days, count(*) FILTER (delay > 7) AS over_7_days,
    count(*) FILTER (early) AS out_of_order
FROM arrivals GROUP BY ALL
"""

FEED_COMPACTED_TO_VERSION_12 = f"""
SELECT * FROM silver_changes WHERE _commit_version > 12
UNION ALL
SELECT * REPLACE (CASE WHEN {IS_UPSERT} THEN 'insert' ELSE 'delete' END AS _change_type) FROM (
    FROM silver_changes WHERE _commit_version <= 12
    QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY _commit_version DESC,
        list_position(['update_postimage', 'insert', 'delete', 'update_preimage'], _change_type)))
"""

LINE_LINEAGE = f"""
WITH RECURSIVE stays AS (
    SELECT a._change_id AS id, a._change_type AS kind, a._commit_version AS v, a.InvoiceNo,
        a.StockCode, r._change_id AS exit_id, r._change_type AS exit_kind,
        r._commit_version AS exit_v
    FROM (FROM paired_changes WHERE {IS_UPSERT}) a
    LEFT JOIN (FROM paired_changes WHERE NOT {IS_UPSERT}) r
        ON {same_line_key_sql("a", "r")} AND r._commit_version > a._commit_version
    QUALIFY 1 = row_number() OVER (PARTITION BY id, kind ORDER BY exit_v, exit_id, exit_kind)),
walk AS (
    SELECT id AS insert_id, InvoiceNo AS first_invoice, StockCode AS first_code,
        0::BIGINT AS updates, 0::BIGINT AS moves, * FROM stays WHERE kind = 'insert'
    UNION ALL
    SELECT insert_id, first_invoice, first_code, updates + 1,
        moves + CAST(s.InvoiceNo <> w.InvoiceNo AS BIGINT), s.*
    FROM walk w JOIN stays s ON s.id = w.exit_id AND s.v = w.exit_v
    WHERE w.exit_kind = 'update_preimage' AND s.kind = 'update_postimage')
SELECT insert_id, first_invoice, first_code, InvoiceNo AS last_invoice, StockCode AS last_code,
    CASE exit_kind WHEN 'delete' THEN 'deleted' WHEN 'update_preimage' THEN 'lost' ELSE 'live' END
        AS outcome,
    updates, moves, count(DISTINCT InvoiceNo) OVER (PARTITION BY insert_id) AS leads
FROM walk QUALIFY updates = max(updates) OVER (PARTITION BY insert_id)
"""
