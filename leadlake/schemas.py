"""Explicit schemas and keys for the stored tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(38, 4)
# Timestamps are UTC and stored without a time zone, so results don't depend on the session's.
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_LINE = build_schema(
    InvoiceNo=STRING,
    StockCode=STRING,
    Description=STRING,
    Quantity=STRING,
    InvoiceDate=STRING,
    UnitPrice=STRING,
    CustomerID=STRING,
    Country=STRING,
)
LINE_COLUMNS = tuple(RAW_LINE.names)
LINE_KEY = ("InvoiceNo", "StockCode")
LINE_TYPES = {
    "Quantity": INT,
    "InvoiceDate": TIMESTAMP,
    "UnitPrice": DoubleType(),
    "CustomerID": LONG,
}
LINE = build_schema(**{name: LINE_TYPES.get(name, STRING) for name in LINE_COLUMNS})

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE = build_schema(
    **{CHANGE_TYPE: STRING, COMMIT_VERSION: LONG, COMMIT_TIMESTAMP: TIMESTAMP}
)
# Only some feeds have change IDs. The preimage and postimage of an update share the same ID.
CHANGE_ID = "_change_id"

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

WORKBOOK = build_schema(file_name=STRING, delivered_at=TIMESTAMP, content=BinaryType())
DELIVERED_LINE = build_schema(build_schema(file_name=STRING, sheet_row=INT), RAW_LINE)
REJECTED_FILE = build_schema(file_name=STRING, verdict=STRING, reason=STRING)
EXPORTED_LINE = build_schema(RAW_LINE, export_date=DateType())
MALFORMED_RECORD = "malformed_record"
MALFORMED_LINE = build_schema(EXPORTED_LINE, **{MALFORMED_RECORD: STRING})
LATE_LINE = build_schema(LINE, arrived_at=TIMESTAMP)
PAIRED_CHANGE = build_schema(LINE, CHANGE, **{CHANGE_ID: LONG})
VERSIONED_LINE = build_schema(LINE, source_version=LONG)
RAW_LINE_COUNTS = build_schema(RAW_LINE, _copies=LONG, _added_in=LONG)

LEAD_CURRENT = build_schema(
    LeadID=STRING,
    CurrentStatus=STRING,
    CurrentAgent=STRING,
    TotalCalls=LONG,
    TotalChats=LONG,
    LastUpdatedAt=TIMESTAMP,
)
STATUS_HISTORY = build_schema(
    LeadID=STRING,
    Status=STRING,
    StatusStartDate=TIMESTAMP,
    StatusEndDate=TIMESTAMP,
    IsActive=BOOLEAN,
    IsLastStatus=BOOLEAN,
    EventSeq=STRING,
)
AGENT_HISTORY = build_schema(
    LeadID=STRING,
    AssignedAgent=STRING,
    AssignmentStartDate=TIMESTAMP,
    AssignmentEndDate=TIMESTAMP,
    IsLastAssignedAgent=BOOLEAN,
    EventSeq=STRING,
)
HISTORY_ROW = build_schema(
    history=STRING,
    LeadID=STRING,
    EventSeq=STRING,
    tracked_value=STRING,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    is_last=BOOLEAN,
)
LEAD_ALIAS = build_schema(InvoiceNo=STRING, LeadID=STRING, dropped_lines=LONG)
PERFORMANCE = build_schema(LEAD_CURRENT, EngagementScore=LONG, rank=INT, dense_rank=INT)
DAILY_LEAD_METRICS = build_schema(
    export_date=DateType(),
    LeadID=STRING,
    CurrentStatus=STRING,
    EngagementScore=LONG,
    rank=INT,
    sla_breaches=LONG,
    revenue=MONEY,
)
KPI_GROUP = build_schema(
    grain=STRING, Country=STRING, month_start=DateType(), Status=STRING
)
KPI = build_schema(KPI_GROUP, line_count=LONG, leads=LONG, revenue=MONEY)
SLA_ALERT = build_schema(
    LeadID=STRING,
    EventSeq=STRING,
    AssignedAgent=STRING,
    AssignmentStartDate=TIMESTAMP,
    prev_assign_date=TIMESTAMP,
    days_since_last_assign=INT,
)
LEAD_SESSION = build_schema(
    LeadID=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, event_count=LONG
)
AGENT_ACTIVITY = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    AssignedAgent=STRING,
    event_count=LONG,
    qualified_events=LONG,
)
