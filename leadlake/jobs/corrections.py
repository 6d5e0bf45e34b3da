"""Data correction jobs. Each writes a report and updates Silver in a single new commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.jobs.gold import both_histories, refresh_gold_from_silver
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import (
    to_signed_counts,
    capture_changes,
    compute_repair_changes,
    net_copies,
)
from leadlake.operators.merge import measured
from leadlake.plans import corrections as plans
from leadlake.plans.gold import build_current_leads, build_lead_events
from leadlake.plans.silver import build_silver_from_net_counts
from leadlake.schemas import LINE_KEY
from leadlake.sources.scratch import cached, materialize


def merge_split_leads(lake: Lakehouse) -> None:
    """Reassign lines from lead aliases to the canonical lead and propagate the changes to Gold."""
    with (
        cached(plans.find_lead_aliases(lake.silver.read())) as alias_mapping,
        measured(alias_mapping.select("InvoiceNo")) as affected_keys,
        cached(lake.silver.read(touched=affected_keys)) as lines,
    ):
        if not alias_mapping.isEmpty():
            merged, aliases = plans.merge_lines(lines, alias_mapping)
            lake.lead_aliases.upsert(aliases)
            lake.silver.replace(affected_keys, merged)
    refresh_gold_from_silver(lake, rerank=False)


def revert_commit(lake: Lakehouse, version: int) -> None:
    """Revert a Silver commit. Lines changed since are skipped and reported as conflicts."""
    silver = lake.silver
    with measured(
        silver.feed.read(version, version).select(*LINE_KEY)
    ) as affected_keys:
        snapshots = [
            silver.read(as_of, affected_keys) for as_of in (version - 1, version, None)
        ]
        plan = materialize(plans.plan_revert(*snapshots), "revert")
    outcomes = plans.get_revert_outcomes(plan)
    lake.reverted_lines.write(outcomes)
    lake.revert_conflicts.write(outcomes.where(F.col("action") == plans.CONFLICT))
    if not (changes := plans.build_revert_changes(plan)).isEmpty():
        silver.commit(changes)


def repair_drift(lake: Lakehouse, bronze_feed: DataFrame) -> None:
    """Report leads that differ from a rebuild of the current Bronze rows, and repair every layer.

    The current lead table is updated last, so a retry after a partial run writes the same report.
    """
    net_counts = net_copies(to_signed_counts(bronze_feed))
    lines = materialize(
        build_silver_from_net_counts(net_counts, lake.date_formats), "rebuilt-lines"
    )
    events = build_lead_events(lines)
    lake.drifted_leads.write(
        plans.drifted_leads(lake.lead_current.read(), build_current_leads(events))
    )
    with cached(capture_changes(lake.silver.read(), lines, LINE_KEY)) as changes:
        if changes.count():
            lake.silver.commit(changes)
    with both_histories(lake, events) as histories:
        for table, rows in {
            **histories,
            lake.lead_current: build_current_leads(events),
        }.items():
            with cached(
                compute_repair_changes(table.read(), rows, table.keys)
            ) as changes:
                if changes.count():
                    table.patch(changes)
    lake.gold_marker.advance(lake.silver.feed.next_version())
