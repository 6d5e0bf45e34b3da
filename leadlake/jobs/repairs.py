"""Repair the history tables after events arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame

from leadlake.jobs.reports import publish_performance
from leadlake.lakehouse import Lakehouse
from leadlake.operators.history import HistorySpec
from leadlake.plans.gold import (
    AGENT_SPEC,
    STATUS_SPEC,
    to_history_events,
    last_deliveries,
)
from leadlake.session import run_concurrently
from leadlake.sources.scratch import cached


def flag_late_arrivals(lake: Lakehouse) -> None:
    """Move each history table's last-row flag to the lead's latest row. Nothing else changes."""
    repairs = [
        partial(lake.history(spec).reflag, [spec.last_flag])
        for spec in (STATUS_SPEC, AGENT_SPEC)
    ]
    run_concurrently(lake.spark, *repairs)


def refine_gold(lake: Lakehouse) -> None:
    """Set each current-row flag on exactly one row per lead and publish the performance table."""
    lake.gold_marker.advance(0)
    repairs = [
        partial(lake.history(spec).reflag, spec.flags)
        for spec in (STATUS_SPEC, AGENT_SPEC)
    ]
    run_concurrently(lake.spark, *repairs, partial(publish_performance, lake))


def restitch_history(lake: Lakehouse, late_lines: DataFrame, spec: HistorySpec) -> None:
    """Merge late and corrected lines into one history table, recomputing end times and flags."""
    with cached(to_history_events(last_deliveries(late_lines, spec), spec)) as events:
        lake.history(spec).absorb(events)


def merge_late_lines(lake: Lakehouse, late_lines: DataFrame) -> None:
    """Merge late and corrected lines into both history tables and repair the affected leads."""
    repairs = [
        partial(restitch_history, lake, late_lines, spec)
        for spec in (STATUS_SPEC, AGENT_SPEC)
    ]
    run_concurrently(lake.spark, *repairs)
