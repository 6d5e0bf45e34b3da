"""Streams that update the Gold tables from Silver's change feed and from late-arriving lines.

``initial_lines`` is the Silver snapshot before the feed's first commit; it is empty if the feed
covers the table's full history. A lead's lines are kept in a table rather than in per-lead
streaming state, where one large lead would have to fit in a single task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.jobs.repairs import restitch_history
from leadlake.lakehouse import Lakehouse
from leadlake.operators.history import HistorySpec
from leadlake.operators.merge import Touched, measured
from leadlake.plans import gold
from leadlake.plans.engagement import adjust_workload, agent_workload
from leadlake.plans.revenue import (
    REVENUE_INPUT_COLUMNS,
    adjust_daily_revenue,
    daily_revenue,
)
from leadlake.plans.sla import sla_alerts
from leadlake.schemas import LEAD_CURRENT, LINE_KEY
from leadlake.sources.scratch import cached
from leadlake.sources.tables import Table
from leadlake.streaming.replica import Replica
from leadlake.streaming.runner import is_batch_pending, for_each_batch


def _stream_lead_changes(
    folder: str,
    initial_lines: DataFrame,
    silver_feed: DataFrame,
    recompute: Callable[[Touched, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``recompute`` with each batch's affected leads, all their lines and the batch ID."""
    replica = Replica(
        f"{folder}/lines", initial_lines.select(*gold.EVENT_INPUT_COLUMNS), LINE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replica.record(batch_df)
        with measured(batch_df.select("InvoiceNo")) as affected_invoices:
            recompute(
                affected_invoices.named("LeadID"),
                replica.rows(affected_invoices),
                batch_id,
            )

    return for_each_batch(replica.narrow(silver_feed), process_batch, folder, every)


def _build_current_leads(lines: DataFrame) -> DataFrame:
    return gold.build_current_leads(gold.build_lead_events(lines))


def follow_current(
    lake: Lakehouse,
    initial_lines: DataFrame,
    silver_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the current lead table, writing only the leads affected by each batch."""
    if not lake.lead_current.exists():
        lake.lead_current.write(_build_current_leads(initial_lines))

    def merge_leads(affected_leads: Touched, lines: DataFrame, _: int) -> None:
        lake.lead_current.replace(affected_leads.keys, _build_current_leads(lines))

    folder = lake.stream_folder("lead_current")
    return _stream_lead_changes(folder, initial_lines, silver_feed, merge_leads, every)


def follow_workload(
    lake: Lakehouse,
    initial_lines: DataFrame,
    silver_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain lead, call and chat counts per current agent and status.

    Each affected lead's previous contribution is retracted and its new one added. The totals are
    written first because they depend on the previous lead state.
    """
    folder = lake.stream_folder("agent_workload")
    table = lake.agent_workload
    state = Table(lake.spark, f"{folder}/lead_current", LEAD_CURRENT, ["LeadID"])
    if not state.exists():
        state.write(_build_current_leads(initial_lines))
    if not table.exists():
        table.write(agent_workload(state.read()))

    def update_workload(
        affected_leads: Touched, lines: DataFrame, batch_id: int
    ) -> None:
        with cached(_build_current_leads(lines)) as updates:
            if is_batch_pending(table.position(), batch_id):
                totals = adjust_workload(
                    table.read(), state.read(touched=affected_leads), updates
                )
                table.write(totals, position=batch_id + 1)
            state.replace(affected_leads.keys, updates)

    return _stream_lead_changes(
        folder, initial_lines, silver_feed, update_workload, every
    )


def follow_sla_alerts(
    lake: Lakehouse,
    initial_lines: DataFrame,
    silver_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the active SLA alerts.

    The table's change feed is the alert log, with one commit per batch: an insert raises an alert,
    a delete clears one, and a preimage/postimage pair updates one.
    """
    if not lake.sla_alerts.exists():
        lake.sla_alerts.overwrite(sla_alerts(initial_lines))

    def update_alerts(affected_leads: Touched, lines: DataFrame, _: int) -> None:
        lake.sla_alerts.replace(affected_leads, sla_alerts(lines))

    folder = lake.stream_folder("sla_alerts")
    return _stream_lead_changes(
        folder, initial_lines, silver_feed, update_alerts, every
    )


def follow_revenue(
    lake: Lakehouse,
    initial_lines: DataFrame,
    silver_feed: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily revenue per country, retracting updated and deleted lines.

    Retractions use the line as it was last aggregated, not the feed's preimage, which may be
    missing or stale. The totals are written first because they depend on the previous line state.
    """
    folder = lake.stream_folder("daily_revenue")
    table = lake.daily_revenue
    replica = Replica(
        f"{folder}/lines",
        initial_lines.select(*LINE_KEY, *REVENUE_INPUT_COLUMNS),
        LINE_KEY,
    )
    if not table.exists():
        table.write(daily_revenue(initial_lines))

    def update_revenue(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table.position(), batch_id):
            with measured(batch_df.select(*LINE_KEY)) as affected_keys:
                totals = adjust_daily_revenue(
                    table.read(), *replica.effect(batch_df, affected_keys)
                )
                table.write(totals, position=batch_id + 1)
        replica.record(batch_df)

    return for_each_batch(replica.narrow(silver_feed), update_revenue, folder, every)


def follow_late_lines(
    lake: Lakehouse, late_lines: DataFrame, spec: HistorySpec, every: str | None = None
) -> StreamingQuery:
    """Repair a history table as late and corrected lines arrive, in any order.

    Deliveries are persisted so that an older one processed out of order cannot undo a correction.
    """
    folder = lake.stream_folder(f"late_{spec.value}")
    deliveries = late_lines.select(*gold.EVENT_INPUT_COLUMNS, "arrived_at")
    delivery_log = Table(
        lake.spark, f"{folder}/deliveries", deliveries.schema, LINE_KEY
    )
    keep_latest = partial(gold.last_deliveries, spec=spec)

    def repair_history(batch_df: DataFrame, _: int) -> None:
        delivery_log.append(keep_latest(batch_df), compact=keep_latest)
        with measured(batch_df.select(*LINE_KEY)) as affected_keys:
            restitch_history(lake, delivery_log.read(touched=affected_keys), spec)

    return for_each_batch(deliveries, repair_history, folder, every)
