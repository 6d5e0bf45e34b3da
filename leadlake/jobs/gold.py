"""Build and refresh the current lead table and both history tables.

Tables are written separately and the marker is advanced last. Each write recomputes whole leads
from Silver alone, so an interrupted run is safe to retry. A refresh reads only the files that can
contain the changed leads and writes only the changed rows. For a large change set, it is cheaper
to rewrite a history table in full, copying the rows of unaffected leads.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from leadlake.jobs.progress import pending_commits
from leadlake.jobs.reports import publish_performance
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import filter_upserts
from leadlake.operators.merge import Touched, measured
from leadlake.plans import gold
from leadlake.schemas import CHANGE_TYPE, COMMIT_VERSION
from leadlake.session import run_concurrently
from leadlake.sources.histories import HistoryTable
from leadlake.sources.scratch import cached
from leadlake.sources.tables import Table


@contextmanager
def both_histories(
    lake: Lakehouse, events: DataFrame, ties: Sequence[str] = ()
) -> Iterator[dict[HistoryTable, DataFrame]]:
    """Yield the status and agent histories built only from ``events``, sharing a single sort."""
    with cached(gold.build_event_intervals(events, ties)) as intervals:
        specs = gold.STATUS_SPEC, gold.AGENT_SPEC
        yield {
            lake.history(spec): gold.build_lead_history(intervals, spec)
            for spec in specs
        }


def build_gold(lake: Lakehouse, lines: DataFrame) -> None:
    """Rebuild the current lead table and both history tables from all Silver ``lines``."""
    events = gold.build_lead_events(lines)
    with both_histories(lake, events) as histories:
        writes = [
            partial(table.rebuild, rows, ranged=True)
            for table, rows in histories.items()
        ]
        writes.append(
            partial(lake.lead_current.write, gold.build_current_leads(events))
        )
        run_concurrently(lake.spark, *writes)


def refresh_leads(
    tables: Sequence[Table],
    read_lines: Callable[[Touched], DataFrame],
    changes: DataFrame,
) -> None:
    """Recompute the leads affected by ``changes`` from their lines and update ``tables``."""
    count = changes.count()
    needs_rewrite = any(
        isinstance(table, HistoryTable) and table.is_bulky(count) for table in tables
    )
    with measured(changes.select("InvoiceNo")) as invoices:
        key_filter = invoices.loosely() if needs_rewrite else invoices
        with cached(read_lines(key_filter).select(*gold.EVENT_INPUT_COLUMNS)) as lines:
            refresh = _rewrite_tables if needs_rewrite else _refresh_tables
            refresh(tables, invoices.named("LeadID"), lines)


def _rewrite_tables(tables: Sequence[Table], leads: Touched, lines: DataFrame) -> None:
    """Apply a large change set with a single sort. Unaffected leads in ``lines`` are ignored."""
    existing = {
        table.spec: table.read() for table in tables if isinstance(table, HistoryTable)
    }
    with cached(
        gold.build_refreshed_rows(gold.build_lead_events(lines), leads.keys, existing)
    ) as rows:
        writes = [partial(_rewrite_table, table, leads, rows) for table in tables]
        run_concurrently(lines.sparkSession, *writes)


def _rewrite_table(table: Table, leads: Touched, rows: DataFrame) -> None:
    if isinstance(table, HistoryTable):
        table.restate(leads, gold.extract_refreshed_history(rows, table.spec))
    else:
        table.replace(
            leads.keys,
            gold.build_current_leads(gold.extract_refreshed_events(rows)),
            size=leads.size,
        )


def _refresh_tables(tables: Sequence[Table], leads: Touched, lines: DataFrame) -> None:
    writes = [partial(_refresh_table, table, leads, lines) for table in tables]
    run_concurrently(lines.sparkSession, *writes)


def _refresh_table(table: Table, leads: Touched, lines: DataFrame) -> None:
    if isinstance(table, HistoryTable):
        table.refresh(leads, gold.to_history_events(lines, table.spec))
    else:
        table.replace(
            leads.keys,
            gold.build_current_leads(gold.build_lead_events(lines)),
            size=leads.size,
        )


def refresh_gold(
    lake: Lakehouse,
    lines: DataFrame,
    silver_feed: DataFrame,
    rerank: bool = True,
    read_lines: Callable[[Touched], DataFrame] | None = None,
) -> None:
    """Recompute the leads that changed since the marker. The result matches a full rebuild.

    ``lines`` is Silver as of the last commit in ``silver_feed``. ``read_lines`` is an optional,
    cheaper way to read the lines of specific invoices. Leads with no remaining lines are deleted.
    Ranks are global, so with ``rerank`` the performance table is rewritten whenever it is stale.
    """
    position = lake.gold_marker.value()
    if pending := pending_commits(silver_feed, position):
        position = pending.next_version
        tables = lake.lead_current, lake.status_history, lake.agent_history
        if all(table.exists() for table in tables):
            refresh_leads(
                tables,
                read_lines or (lambda keys: keys.rows_of(lines)),
                pending.changes,
            )
        else:
            build_gold(lake, lines)
    if rerank and lake.performance.position() < position:
        publish_performance(lake, position)
    if pending:
        lake.gold_marker.advance(position)


def refresh_gold_from_silver(lake: Lakehouse, rerank: bool = True) -> None:
    """Run ``refresh_gold`` on the stored Silver table, pinning all reads to the same version."""
    silver = lake.silver
    version = lake.silver.feed.next_version() - 1
    feed = silver.feed.read(lake.gold_marker.value(), version)
    refresh_gold(
        lake, silver.read(version), feed, rerank, partial(silver.read, version)
    )


def next_merge_version(lake: Lakehouse) -> int:
    """Return the first Silver version not yet processed by either a merge or a refresh."""
    return max(lake.merge_marker.value(), lake.gold_marker.value())


def merge_gold(lake: Lakehouse, silver_feed: DataFrame) -> None:
    """Merge new inserts and updates into Gold without reading the Silver table.

    Each affected lead's totals and histories are rebuilt from its new events only, and deletes are
    ignored. This is correct for a single commit that resends whole leads, as ``build_silver``
    produces. The merge uses a separate marker, so for any other feed ``refresh_gold`` still sees
    these commits as pending and corrects the affected leads.
    """
    pending = pending_commits(silver_feed, next_merge_version(lake))
    if pending is None:
        return
    events = gold.build_lead_events(filter_upserts(pending.changes))
    ties = [COMMIT_VERSION, CHANGE_TYPE]
    with measured(events.select("LeadID")) as leads, both_histories(
        lake, events, ties
    ) as histories:
        writes = [
            partial(lake.lead_current.upsert, gold.build_current_leads(events, ties))
        ]
        for table, rows in histories.items():
            writes.append(partial(table.replace, table.read(touched=leads), rows))
        run_concurrently(lake.spark, *writes)
    lake.merge_marker.advance(pending.next_version)
