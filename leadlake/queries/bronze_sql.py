"""DuckDB reference SQL for the Bronze queries."""

from leadlake.queries.shared_sql import IS_UPSERT, LINE_COLUMNS_SQL

LANDED_EXPORTS = "SELECT * FROM sheet_rows"

EXPORT_CHANGES = f"""
WITH commits AS (
    SELECT export_date, lag(export_date) OVER w AS day_before,
        row_number() OVER w - 1 AS _commit_version
    FROM (SELECT DISTINCT export_date FROM sheet_rows) WINDOW w AS (ORDER BY export_date)),
new AS (SELECT {LINE_COLUMNS_SQL}, _commit_version FROM sheet_rows JOIN commits USING (export_date)),
old AS (
    SELECT {LINE_COLUMNS_SQL}, _commit_version FROM sheet_rows s JOIN commits ON s.export_date = day_before),
changes AS (
    SELECT *, 'insert' AS _change_type FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL
    SELECT *, 'delete' FROM (FROM old EXCEPT ALL FROM new))
SELECT {LINE_COLUMNS_SQL}, _change_type, _commit_version, CAST(export_date AS TIMESTAMP) AS _commit_timestamp
FROM changes JOIN commits USING (_commit_version)
"""

BRONZE_AT_VERSION_10 = f"""
SELECT {LINE_COLUMNS_SQL} FROM bronze_changes WHERE _commit_version <= 10 AND {IS_UPSERT}
EXCEPT ALL
SELECT {LINE_COLUMNS_SQL} FROM bronze_changes WHERE _commit_version <= 10 AND NOT {IS_UPSERT}
"""

COLUMN_PROFILE = f"""
SELECT export_date, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% '))
        AS padded_count,
    count(DISTINCT cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_length
FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({LINE_COLUMNS_SQL}))
GROUP BY ALL
"""
