"""DuckDB SQL fragments shared by the reference queries."""

LINE_COLUMNS_SQL = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
IS_UPSERT = "_change_type IN ('insert', 'update_postimage')"
STATUS = "CASE WHEN Quantity > 5 THEN 'QUALIFIED' ELSE 'NEW' END"
AGENT = "'Agent-' || CAST(CustomerID % 3 AS VARCHAR)"
MONTH = "CAST(date_trunc('month', InvoiceDate) AS DATE)"
# Cast the price via VARCHAR to get its decimal value rather than its floating-point approximation.
REVENUE = """CAST(coalesce(sum(
    CAST(Quantity AS DECIMAL(19, 0)) * TRY_CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18, 4))
), 0) AS DECIMAL(38, 4))"""


def same_line_key_sql(left: str, right: str) -> str:
    """Return the condition for joining two table aliases on the line key."""
    return (
        f"{left}.InvoiceNo = {right}.InvoiceNo"
        f" AND {left}.StockCode IS NOT DISTINCT FROM {right}.StockCode"
    )


def trim_sql(column: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from ``column``."""
    return f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_integer_sql(column: str, sql_type: str) -> str:
    """Return SQL that parses the string ``column`` as an integer of type ``sql_type``."""
    return rf"""CASE WHEN regexp_full_match({trim_sql(column)}, '[+-]?(\d+\.?\d*|\.\d+)') THEN
        TRY_CAST(regexp_replace({trim_sql(column)}, '^([+-]?)(\d*).*', '\10\2') AS {sql_type}) END"""


QUANTITY = parse_integer_sql("Quantity", "INTEGER")
CUSTOMER = parse_integer_sql("CustomerID", "BIGINT")
PRICE = rf"""CASE
    WHEN regexp_full_match({trim_sql("UnitPrice")}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({trim_sql("UnitPrice")} AS DOUBLE))
    THEN TRY_CAST({trim_sql("UnitPrice")} AS DOUBLE) END"""
_ISO_PARTS = rf"""regexp_extract({trim_sql("InvoiceDate")},
    '^(\d{{4}}-\d\d-\d\d)(?:([ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)'
        || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
    ['day', 'clock', 'sign', 'hours', 'minutes'])"""
ISO_TIMESTAMP = f"""list_transform([{_ISO_PARTS}], lambda iso:
    TRY_CAST(iso.day || iso.clock AS TIMESTAMP)
    - to_hours(CAST(iso.sign || '0' || iso.hours AS INTEGER))
    - to_minutes(CAST(iso.sign || '0' || iso.minutes AS INTEGER)))[1]"""


def coerce_types_sql(source: str, timestamp_expr: str = ISO_TIMESTAMP) -> str:
    """Return SQL that parses the numeric and timestamp columns of ``source``."""
    return f"""(SELECT * REPLACE (
        {QUANTITY} AS Quantity, {timestamp_expr} AS InvoiceDate, {PRICE} AS UnitPrice,
        {CUSTOMER} AS CustomerID
    ) FROM {source})"""


def deduplicate_lines_sql(source: str, version: str = "NULL", by: str = "") -> str:
    """Return SQL that parses the raw ``source`` and keeps the latest line per key.

    ``by`` lists extra partition columns and must start with a comma if given.
    """
    return f"""(SELECT * FROM {coerce_types_sql(source)} WHERE InvoiceNo IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode {by} ORDER BY {version} DESC,
        InvoiceDate DESC, Description DESC, Quantity DESC, UnitPrice DESC, CustomerID DESC,
        Country DESC))"""


def apply_changes_sql(changes: str) -> str:
    """Return SQL that applies the keyed change feed ``changes`` to ``silver_lines``."""
    return f"""(
    SELECT * FROM silver_lines s
    WHERE NOT EXISTS (SELECT 1 FROM {changes} c WHERE {same_line_key_sql("s", "c")})
    UNION ALL
    SELECT {LINE_COLUMNS_SQL} FROM {changes}
    QUALIFY {IS_UPSERT} AND 1 = row_number() OVER (PARTITION BY InvoiceNo, StockCode
        ORDER BY _commit_version DESC, _change_type = 'update_postimage' DESC, {IS_UPSERT} DESC))"""


LIVE_LINES = apply_changes_sql("silver_changes")


def current_leads_sql(lines: str, ties: str = "", by: str = "") -> str:
    """Return SQL that derives each lead's current state from ``lines``.

    ``ties`` lists extra tiebreakers and ``by`` lists extra partition columns. Each must start
    with a comma if given.
    """
    return f"""(
    SELECT InvoiceNo AS LeadID, {STATUS} AS CurrentStatus, {AGENT} AS CurrentAgent,
        count(*) OVER lead AS TotalCalls, count(*) OVER lead AS TotalChats,
        InvoiceDate AS LastUpdatedAt {by}
    FROM {lines}
    WINDOW lead AS (PARTITION BY InvoiceNo {by})
    QUALIFY 1 = row_number() OVER (lead ORDER BY InvoiceDate DESC, StockCode DESC {ties}))"""


def rank_by_sql(source: str, score: str = "EngagementScore") -> str:
    """Return SQL that adds rank and dense rank to ``source``, by descending ``score``."""
    return f"""(
    SELECT *, CAST(rank() OVER best AS INTEGER) AS rank,
        CAST(dense_rank() OVER best AS INTEGER) AS dense_rank
    FROM {source} WINDOW best AS (ORDER BY {score} DESC))"""


def performance(current_leads: str) -> str:
    """Return SQL that scores and ranks ``current_leads`` by engagement."""
    return rank_by_sql(
        f"(SELECT *, TotalCalls + TotalChats AS EngagementScore FROM {current_leads})"
    )


def event_intervals_sql(lines: str) -> str:
    """Return SQL that converts each line to an interval ending at its lead's next event."""
    return f"""(
    SELECT InvoiceNo AS LeadID, StockCode AS EventSeq, {STATUS} AS Status, {AGENT} AS AssignedAgent,
        InvoiceDate AS start_date,
        lead(InvoiceDate) OVER (PARTITION BY InvoiceNo
            ORDER BY InvoiceDate NULLS FIRST, StockCode NULLS FIRST) AS end_date
    FROM {lines})"""


STATUS_EVENTS = """(SELECT LeadID, StatusStartDate AS since, EventSeq AS seq, Status AS held
    FROM status_history WHERE StatusStartDate IS NOT NULL)"""
AGENT_EVENTS = """(SELECT LeadID, AssignmentStartDate AS since, EventSeq AS seq,
    AssignedAgent AS held FROM agent_history WHERE AssignmentStartDate IS NOT NULL)"""
OLDEST_FIRST = "(PARTITION BY LeadID ORDER BY since NULLS FIRST, seq NULLS FIRST, held NULLS FIRST)"
NEWEST_FIRST = "(PARTITION BY LeadID ORDER BY since DESC, seq DESC, held DESC)"


def steps(events: str) -> str:
    """Return SQL that pairs each distinct event with the next event for the same lead."""
    return f"""(
    SELECT *, lead(held) OVER w AS next_held, lead(since) OVER w AS next_since
    FROM (SELECT DISTINCT * FROM {events}) WINDOW w AS {OLDEST_FIRST}
    QUALIFY next_since IS NOT NULL)"""


def hours_between_sql(start: str, end: str) -> str:
    """Return SQL for the elapsed hours between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def days(start: str, end: str) -> str:
    """Return SQL for the number of calendar days between two timestamps."""
    return f"CAST(CAST({end} AS DATE) - CAST({start} AS DATE) AS INTEGER)"
