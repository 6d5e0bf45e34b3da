"""Streams that track activity in event time, deduplicating events in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.lakehouse import Lakehouse
from leadlake.operators.merge import measured
from leadlake.plans import activity
from leadlake.plans.gold import EVENT_INPUT_COLUMNS, get_affected_leads
from leadlake.schemas import LINE_KEY, COMMIT_VERSION
from leadlake.streaming.runner import is_batch_pending, for_each_new_key


def follow_agent_activity(
    lake: Lakehouse, silver_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per agent over sliding seven-day windows.

    Each inserted line is one event per commit, so lines resent in a later commit are counted again.
    """
    table = lake.agent_activity

    def update_counts(events: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table.position(), batch_id):
            table.write(
                activity.update_window_counts(table.read(), events),
                position=batch_id + 1,
            )

    inserts = activity.filter_dated_inserts(silver_feed).select(
        *EVENT_INPUT_COLUMNS, COMMIT_VERSION
    )
    folder = lake.stream_folder("agent_activity")
    return for_each_new_key(inserts, inserts.columns, update_counts, folder, every)


def follow_sessions(
    lake: Lakehouse, silver_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each lead's sessions. A late event can extend a session or merge two."""
    table = lake.lead_sessions

    def upsert_sessions(events: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table.position(), batch_id):
            with measured(get_affected_leads(events)) as affected_leads:
                sessions = activity.update_sessions(
                    table.read(touched=affected_leads), events
                )
                table.upsert(sessions, position=batch_id + 1)

    inserts = activity.filter_dated_inserts(silver_feed).select(
        *LINE_KEY, "InvoiceDate"
    )
    folder = lake.stream_folder("lead_sessions")
    return for_each_new_key(inserts, inserts.columns, upsert_sessions, folder, every)
