"""Publish report tables that are fully recomputed from a stored layer.

Daily reports record the Gold marker as their position, which is used to detect stale reports.
"""

from pyspark.sql import DataFrame

from leadlake.lakehouse import Lakehouse
from leadlake.plans.engagement import rank_leads_by_engagement, status_summary
from leadlake.plans.estimates import build_daily_lead_sketches
from leadlake.plans.quality import find_quarantined_rows
from leadlake.plans.revenue import build_revenue_rollup
from leadlake.plans.sla import flag_sla_breaches
from leadlake.session import run_concurrently


def publish_daily_reports(lake: Lakehouse) -> None:
    """Republish any performance, SLA, revenue or status summary report that lags behind Gold."""
    publishers = {
        lake.performance: lambda: publish_performance(lake),
        lake.sla: lambda: publish_sla(lake),
        lake.revenue: lambda: publish_revenue(lake, lake.silver.read()),
        lake.status_summary: lambda: publish_status_summary(lake),
    }
    gold_position = lake.gold_marker.value()
    pending = [
        publish
        for table, publish in publishers.items()
        if table.is_behind(gold_position)
    ]
    if pending and lake.silver.exists():
        run_concurrently(lake.spark, *pending)


def publish_performance(lake: Lakehouse, position: int | None = None) -> None:
    """Publish current leads ranked by engagement. A refresh passes its new marker ``position``."""
    ranked = rank_leads_by_engagement(lake.lead_current.read())
    lake.performance.write(ranked, position or lake.gold_marker.value())


def publish_sla(lake: Lakehouse) -> None:
    """Publish the agent history with SLA breaches flagged."""
    lake.sla.write(
        flag_sla_breaches(lake.agent_history.read()), lake.gold_marker.value()
    )


def publish_status_summary(lake: Lakehouse) -> None:
    """Publish the current lead table aggregated by status."""
    lake.status_summary.write(
        status_summary(lake.lead_current.read()), lake.gold_marker.value()
    )


def publish_revenue(lake: Lakehouse, lines: DataFrame) -> None:
    """Publish a rollup of Silver revenue by country, month and status."""
    lake.revenue.write(build_revenue_rollup(lines), lake.gold_marker.value())


def publish_daily_sketches(lake: Lakehouse, lines: DataFrame) -> None:
    """Publish one sketch of the active leads per day from Silver ``lines``."""
    lake.daily_sketches.write(build_daily_lead_sketches(lines))


def publish_quarantine(lake: Lakehouse, bronze_feed: DataFrame) -> None:
    """Quarantine the raw rows that are dropped or have values set to null in Silver."""
    lake.quarantine.write(find_quarantined_rows(bronze_feed))
