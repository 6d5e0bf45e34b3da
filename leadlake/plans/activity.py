"""Event-time lead activity: sessions per lead and sliding windows per agent."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day
from leadlake.functions.leads import is_qualified
from leadlake.operators.cleaning import drop_null_keys
from leadlake.plans.gold import build_lead_events
from leadlake.schemas import CHANGE_TYPE, INSERT

SESSION_GAP = timedelta(hours=48)


def filter_dated_inserts(feed: DataFrame) -> DataFrame:
    """Return the changes that count as activity: inserts with a non-null ``InvoiceDate``."""
    return drop_null_keys(feed.where(F.col(CHANGE_TYPE) == INSERT), "InvoiceDate")


def update_sessions(
    sessions: DataFrame, lines: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge the events in ``lines``, which must all be new, into ``sessions``.

    Inactivity longer than ``gap`` starts a new session, and a late event can merge two sessions.
    Events in a tumbling window of length ``gap`` always share a session and are pre-aggregated,
    so sessionization sees at most two rows per lead and tumbling window at any event volume.
    """
    tumbling_window = F.window("InvoiceDate", f"{int(gap.total_seconds())} seconds")
    partial_sessions = lines.groupBy(
        F.col("InvoiceNo").alias("LeadID"), tumbling_window
    ).agg(
        F.min("InvoiceDate").alias("session_start"),
        F.max("InvoiceDate").alias("session_end"),
        F.count("*").alias("event_count"),
    )
    lead_window = Window.partitionBy("LeadID").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.unionByName(partial_sessions.drop("window"))
        .withColumn(
            "follows_silence", F.col("session_start") > previous_end + F.lit(gap)
        )
        .withColumn("session_no", F.count_if("follows_silence").over(lead_window))
        .groupBy("LeadID", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("session_no")
    )


def update_window_counts(
    windows: DataFrame, lines: DataFrame, days: int = 7
) -> DataFrame:
    """Add the events in ``lines`` to the per-agent sliding window counts in ``windows``.

    A window starts every midnight and lasts ``days`` days. Events are pre-aggregated by day, so
    only the daily totals are replicated across overlapping windows.
    """
    day_start = calendar_day("InvoiceDate").cast("timestamp_ntz").alias("midnight")
    events = build_lead_events(lines)
    daily = events.groupBy(day_start, "AssignedAgent").agg(
        F.count("*").alias("event_count"),
        F.count_if(is_qualified()).alias("qualified_events"),
    )
    windowed = daily.withColumn(
        "span", F.window("midnight", f"{days} days", "1 day")
    ).withColumns(
        {"window_start": F.col("span.start"), "window_end": F.col("span.end")}
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("event_count", "qualified_events")
    ]
    combined = windows.unionByName(windowed.select(windows.columns))
    return combined.groupBy("window_start", "window_end", "AssignedAgent").agg(
        *agg_exprs
    )
