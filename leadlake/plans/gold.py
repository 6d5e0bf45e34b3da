"""Gold layer transformations: each invoice is a lead and each invoice line is a lead event."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.leads import assign_agent, classify_status
from leadlake.functions.ordering import max_struct
from leadlake.operators.cleaning import deduplicate
from leadlake.operators.history import HistorySpec, build_intervals
from leadlake.operators.sequences import following, in_order, last_before
from leadlake.schemas import LINE_KEY

STATUS_SPEC = HistorySpec(
    key="LeadID",
    value="Status",
    start="StatusStartDate",
    end="StatusEndDate",
    flags=("IsActive", "IsLastStatus"),
    seq="EventSeq",
)
AGENT_SPEC = HistorySpec(
    key="LeadID",
    value="AssignedAgent",
    start="AssignmentStartDate",
    end="AssignmentEndDate",
    flags=("IsLastAssignedAgent",),
    seq="EventSeq",
)

# The only line columns that the current table and the history tables depend on.
EVENT_INPUT_COLUMNS = (*LINE_KEY, "InvoiceDate", "Quantity", "CustomerID")

# Source tag for each row in a bulk refresh. The values define the sort order within a lead.
_SOURCE = "_source"
_TOUCHED = 0
_STORED = {STATUS_SPEC: 1, AGENT_SPEC: 2}
_FRESH = 3


def build_lead_events(lines: DataFrame) -> DataFrame:
    """Map each line to an event with a status and an agent, counted as one call and one chat."""
    event_time = F.col("InvoiceDate")
    return lines.select(
        F.col("InvoiceNo").alias("LeadID"),
        *[name for name in lines.columns if name != "InvoiceNo"],
        classify_status(F.col("Quantity")).alias("Status"),
        event_time.alias("StatusChangeDate"),
        assign_agent(F.col("CustomerID")).alias("AssignedAgent"),
        event_time.alias("AssignmentDate"),
        F.lit(1).alias("Calls"),
        F.lit(1).alias("Chats"),
    )


def get_affected_leads(changes: DataFrame) -> DataFrame:
    """Return the ``LeadID`` of every change.

    Preimages are included, so a moved line affects both its old and its new lead.
    """
    return changes.select(F.col("InvoiceNo").alias("LeadID"))


def aggregate_events(
    events: DataFrame,
    by: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
    sums: Sequence[str] = ("Calls", "Chats"),
) -> DataFrame:
    """Return the latest event per lead and ``by`` group, with totals of the ``sums`` columns."""
    latest_event = max_struct(
        "InvoiceDate", "StockCode", *tiebreakers, "Status", "AssignedAgent"
    )
    totals = [F.sum(name).alias(name) for name in sums]
    aggregated = events.groupBy("LeadID", *by).agg(
        latest_event.alias("newest"), *totals
    )
    return aggregated.select("LeadID", *by, "newest.*", *sums)


def build_current_leads(
    events: DataFrame, tiebreakers: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Build the SCD Type 1 table: the latest status, agent and totals per lead and ``by`` group.

    Events are ordered by time, ``StockCode`` and ``tiebreakers``. If the latest event has no
    agent, the lead is unassigned.
    """
    return aggregate_events(events, by, tiebreakers).select(
        "LeadID",
        F.col("Status").alias("CurrentStatus"),
        F.col("AssignedAgent").alias("CurrentAgent"),
        F.col("Calls").alias("TotalCalls"),
        F.col("Chats").alias("TotalChats"),
        F.col("InvoiceDate").alias("LastUpdatedAt"),
        *by,
    )


def build_event_intervals(
    events: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add the time of the lead's next event to each event, in one sort shared by both histories.

    Events from Silver lines are unique per lead and ``StockCode``. Events read directly from a
    change feed may contain duplicates and need ``tiebreakers`` to be ordered. Without
    ``tiebreakers``, the output is range-partitioned by lead and ready to write.
    """
    seq = F.col("StockCode").alias("EventSeq")
    projected = events.select(
        "LeadID", seq, "InvoiceDate", *tiebreakers, "Status", "AssignedAgent"
    )
    order_by = ["EventSeq", *tiebreakers]
    return build_intervals(
        projected,
        "LeadID",
        "InvoiceDate",
        order_by,
        bool(tiebreakers),
        ranged=not tiebreakers,
    )


def build_lead_history(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build the SCD Type 2 history for ``spec``: one row per event, with open intervals flagged."""
    end = F.col("valid_to")
    return intervals.select(spec.layout(F.col("InvoiceDate"), end, end.isNull()))


def build_refreshed_rows(
    events: DataFrame,
    affected_leads: DataFrame,
    stored_histories: Mapping[HistorySpec, DataFrame],
) -> DataFrame:
    """Rebuild the intervals of ``affected_leads`` from ``events`` and keep all other stored rows.

    A single sort also replaces the joins with ``affected_leads``: an affected lead's marker row
    sorts before its other rows and determines which are kept. The output is range-partitioned by
    lead and ready to write.
    """
    event_columns = [
        "LeadID",
        "StockCode",
        "InvoiceDate",
        "Status",
        "AssignedAgent",
        "Calls",
        "Chats",
    ]
    rows = events.select(*event_columns, F.lit(_FRESH).alias(_SOURCE))
    rows = rows.unionByName(
        affected_leads.withColumn(_SOURCE, F.lit(_TOUCHED)), allowMissingColumns=True
    )
    for spec, history in stored_histories.items():
        stored_rows = history.withColumnsRenamed(_get_event_column_mapping(spec))
        stored_rows = stored_rows.withColumn(_SOURCE, F.lit(_STORED[spec]))
        rows = rows.unionByName(stored_rows, allowMissingColumns=True)
    ordered = in_order(
        rows, "LeadID", [_SOURCE, "InvoiceDate", "StockCode"]
    ).in_key_ranges()
    windowed = ordered.with_columns(
        _touched=last_before(F.when(F.col(_SOURCE) == _TOUCHED, True)),
        _next=following("InvoiceDate"),
    )
    is_refreshed = F.col(_SOURCE) == _FRESH
    end = F.when(is_refreshed, F.col("_next.InvoiceDate")).otherwise(F.col("valid_to"))
    retained_rows = windowed.rows().where(is_refreshed == F.isnotnull("_touched"))
    return retained_rows.withColumn("valid_to", end).select(rows.columns)


def extract_refreshed_events(refreshed_rows: DataFrame) -> DataFrame:
    """Extract the affected leads' events from the output of ``build_refreshed_rows``."""
    return refreshed_rows.where(F.col(_SOURCE) == _FRESH)


def extract_refreshed_history(
    refreshed_rows: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Extract the full history for ``spec`` from the output of ``build_refreshed_rows``.

    Stored rows keep their existing end dates and flags.
    """
    is_refreshed = F.col(_SOURCE) == _FRESH
    is_open = F.when(is_refreshed, F.isnull("valid_to"))
    history_rows = refreshed_rows.where(
        is_refreshed | (F.col(_SOURCE) == _STORED[spec])
    )
    return history_rows.select(
        spec.key,
        spec.value,
        *[
            F.col(event_col).alias(history_col)
            for history_col, event_col in _get_event_column_mapping(spec).items()
        ],
        *[is_open.otherwise(F.col(flag)).alias(flag) for flag in spec.flags],
    )


def _get_event_column_mapping(spec: HistorySpec) -> dict[str, str]:
    return {spec.seq: "StockCode", spec.start: "InvoiceDate", spec.end: "valid_to"}


def combine_histories(status_history: DataFrame, agent_history: DataFrame) -> DataFrame:
    """Full outer join both histories on interval. Unmatched rows have a null status or agent."""

    def key_by_interval(history: DataFrame, spec: HistorySpec) -> DataFrame:
        dates = F.col(spec.start).alias("start_date"), F.col(spec.end).alias("end_date")
        return history.select(
            F.struct(spec.key, spec.seq, *dates).alias("interval"), spec.value
        )

    statuses = key_by_interval(status_history, STATUS_SPEC)
    agents = key_by_interval(agent_history, AGENT_SPEC)
    joined = statuses.join(agents, "interval", "full")
    return joined.select("*", "interval.*").select(
        "LeadID", "EventSeq", "Status", "AssignedAgent", "start_date", "end_date"
    )


def last_deliveries(late_lines: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate late-arriving lines for the ``spec`` history, keeping the latest delivery."""
    value_source_col = "Quantity" if spec == STATUS_SPEC else "CustomerID"
    deliveries = late_lines.select(*EVENT_INPUT_COLUMNS, "arrived_at")
    return deduplicate(
        deliveries, LINE_KEY, ["arrived_at", "InvoiceDate", value_source_col]
    )


def to_history_events(lines: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert lines to events with the key, sequence, start and value columns of ``spec``."""
    start = F.col("InvoiceDate").alias(spec.start)
    seq = F.col("StockCode").alias(spec.seq)
    return build_lead_events(lines).select(spec.key, seq, start, spec.value)
