"""DuckDB reference SQL for the Silver queries."""

from leadlake.queries.shared_sql import (
    IS_UPSERT,
    CUSTOMER,
    ISO_TIMESTAMP,
    LINE_COLUMNS_SQL,
    PRICE,
    QUANTITY,
    trim_sql,
    coerce_types_sql,
    deduplicate_lines_sql,
)

VERSIONED_SILVER = f"""
SELECT {LINE_COLUMNS_SQL}, _commit_version AS source_version
FROM {deduplicate_lines_sql(f"(FROM bronze_changes WHERE {IS_UPSERT})", "_commit_version")}
"""

SILVER_IGNORING_DELETES = f"SELECT {LINE_COLUMNS_SQL} FROM ({VERSIONED_SILVER})"

_LIVE_RAW_ROWS = f"""(
    SELECT {LINE_COLUMNS_SQL}, max(_commit_version) FILTER ({IS_UPSERT}) AS added FROM bronze_changes
    GROUP BY {LINE_COLUMNS_SQL} HAVING count(*) FILTER ({IS_UPSERT}) > count(*) FILTER (NOT {IS_UPSERT}))"""

SILVER_WITH_DELETES_APPLIED = (
    f"SELECT {LINE_COLUMNS_SQL} FROM {deduplicate_lines_sql(_LIVE_RAW_ROWS, 'added')}"
)

_DATE_TEXT = trim_sql("InvoiceDate")
_MULTI_FORMAT_TIMESTAMP = rf"""coalesce({ISO_TIMESTAMP},
    CASE WHEN regexp_full_match({_DATE_TEXT}, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
        THEN try_strptime(regexp_replace({_DATE_TEXT}, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
    WHEN regexp_full_match({_DATE_TEXT}, '\d\d\.\d\d\.\d{{4}} \d\d:\d\d')
        THEN try_strptime({_DATE_TEXT}, '%d.%m.%Y %H:%M') END)"""

TYPED_SHEET_ROWS = (
    f"SELECT * FROM {coerce_types_sql('sheet_rows', _MULTI_FORMAT_TIMESTAMP)}"
)

QUARANTINED_ROWS = f"""
SELECT * FROM (
    SELECT {LINE_COLUMNS_SQL}, _commit_version, concat_ws(',',
        CASE WHEN InvoiceNo IS NULL THEN 'missing_key' END,
        CASE WHEN Quantity IS NOT NULL AND {QUANTITY} IS NULL THEN 'bad_quantity' END,
        CASE WHEN InvoiceDate IS NOT NULL AND {ISO_TIMESTAMP} IS NULL THEN 'bad_date' END,
        CASE WHEN UnitPrice IS NOT NULL AND {PRICE} IS NULL THEN 'bad_price' END,
        CASE WHEN CustomerID IS NOT NULL AND {CUSTOMER} IS NULL THEN 'bad_customer' END
    ) AS reasons, InvoiceNo IS NULL AS dropped
    FROM bronze_changes WHERE {IS_UPSERT})
WHERE reasons <> ''
"""

_CANDIDATE_ROWS = f"""(
    SELECT *, max(_commit_version) OVER (PARTITION BY InvoiceNo, StockCode) AS newest
    FROM bronze_changes WHERE {IS_UPSERT} AND InvoiceNo IS NOT NULL)"""

DUPLICATE_KEYS = f"""
SELECT InvoiceNo, StockCode, count(*) AS row_count, count(DISTINCT [{LINE_COLUMNS_SQL}]) AS variants,
    min(_commit_version) AS first_version, max(_commit_version) AS last_version,
    count(DISTINCT [{LINE_COLUMNS_SQL}]) FILTER (_commit_version = newest) > 1 AS ambiguous
FROM {_CANDIDATE_ROWS} GROUP BY InvoiceNo, StockCode HAVING count(*) >= 2
"""

ROW_RECONCILIATION = f"""
WITH outcome AS (
    SELECT _commit_version, count(*) AS candidates,
        count(DISTINCT [InvoiceNo, StockCode]) FILTER (_commit_version = newest) AS kept
    FROM {_CANDIDATE_ROWS} GROUP BY ALL),
commits AS (
    SELECT _commit_version, count(*) AS feed_rows, count(*) FILTER (NOT {IS_UPSERT}) AS ignored,
        count(*) FILTER ({IS_UPSERT} AND InvoiceNo IS NULL) AS missing_key
    FROM bronze_changes GROUP BY ALL)
SELECT commits.*, coalesce(candidates - kept, 0) AS superseded, coalesce(kept, 0) AS kept
FROM commits LEFT JOIN outcome USING (_commit_version)
"""

KEYED_SHEET_ROWS = "SELECT * FROM sheet_rows WHERE InvoiceNo IS NOT NULL"

LATEST_LATE_LINES = """
SELECT * FROM late_lines
QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY arrived_at DESC,
    InvoiceDate DESC, Description DESC, Quantity DESC, UnitPrice DESC, CustomerID DESC,
    Country DESC)
"""

KEY_VARIANTS = """
SELECT *, first_value(LeadID) OVER (alike ORDER BY line_count DESC, LeadID) AS likely_lead,
    count(*) OVER alike AS spellings
FROM (SELECT InvoiceNo AS LeadID, count(*) AS line_count FROM silver_lines GROUP BY 1)
WINDOW alike AS (PARTITION BY ltrim(upper(replace(LeadID, ' ', '')), '0'))
QUALIFY LeadID <> likely_lead
"""
