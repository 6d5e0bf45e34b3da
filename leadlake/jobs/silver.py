"""Jobs that build and refresh Silver. Every write is recorded in the Silver change feed."""

from pyspark.sql import DataFrame

from leadlake.jobs.progress import pending_commits
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import (
    to_signed_counts,
    net_copies,
    read_changes,
    validate_no_conflicting_changes,
    get_latest_changes,
)
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.merge import measured
from leadlake.plans.silver import (
    build_silver_from_net_counts,
    build_silver_from_feed,
    build_silver_from_snapshot,
)
from leadlake.schemas import LINE_KEY
from leadlake.sources.tables import Table


def build_silver(lake: Lakehouse, bronze_feed: DataFrame) -> None:
    """Rebuild Silver from every row ever added to Bronze, ignoring deletes.

    The commit re-emits every line, changed or not, which ``merge_gold`` relies on.
    """
    lake.silver.reload(
        build_silver_from_feed(read_changes(bronze_feed, 0), lake.date_formats)
    )


def refresh_silver(lake: Lakehouse, bronze_feed: DataFrame) -> None:
    """Apply new Bronze commits to Silver, including deletes, keeping the last row added per key.

    Earlier commits are not reread. Their net row counts are stored in a balance table whose
    position tracks how much of the feed has been applied, so a rerun never double-counts.
    """
    pending = pending_commits(bronze_feed, lake.silver_marker.value())
    if pending is None:
        return
    balance_table = lake.bronze_balance
    if balance_table.position() < pending.next_version:
        unapplied_df = read_changes(
            bronze_feed, balance_table.position(), pending.next_version - 1
        )
        apply_changes_to_balance(balance_table, unapplied_df, pending.next_version)
    reselect_lines(lake, balance_table, pending.changes)
    lake.silver_marker.advance(pending.next_version)


def apply_changes_to_balance(
    balance_table: Table, changes_df: DataFrame, position: int
) -> None:
    """Append the net row counts of Bronze changes to the balance table."""
    valid_df = drop_null_keys(changes_df, "InvoiceNo")
    balance_table.append(
        net_copies(to_signed_counts(valid_df)), position, compact=net_copies
    )


def reselect_lines(
    lake: Lakehouse, balance_table: Table, changes_df: DataFrame
) -> None:
    """Recompute the Silver line for each key in ``changes_df`` from the balance table."""
    if not lake.silver.exists():
        lake.silver.overwrite(
            build_silver_from_net_counts(
                net_copies(balance_table.read()), lake.date_formats
            )
        )
        return
    with measured(changes_df.select(*LINE_KEY)) as changed_keys:
        candidates_df = net_copies(
            balance_table.read(touched=changed_keys), joined_on=LINE_KEY
        )
        lines_df = build_silver_from_net_counts(
            candidates_df, lake.date_formats, joined_on=LINE_KEY
        )
        lake.silver.replace(changed_keys, lines_df)


def sync_silver(lake: Lakehouse) -> None:
    """Sync Silver with the current Bronze snapshot, recomputing only the keys that changed.

    The result depends only on the current Bronze rows, not on their arrival order.
    """
    start_version = lake.silver_marker.value()
    bronze_df, bronze_feed = lake.bronze.with_feed(start_version)
    pending = pending_commits(bronze_feed, start_version)
    if pending is None:
        return
    if start_version == 0:
        lake.silver.overwrite(build_silver_from_snapshot(bronze_df, lake.date_formats))
    else:
        with measured(pending.changes.select(*LINE_KEY)) as changed_keys:
            lines_df = build_silver_from_snapshot(
                changed_keys.rows_of(bronze_df), lake.date_formats
            )
            lake.silver.replace(changed_keys, lines_df)
    lake.silver_marker.advance(pending.next_version)


def mirror_silver(lake: Lakehouse, silver_feed: DataFrame) -> None:
    """Merge new Silver commits into a downstream replica, creating it if it does not exist.

    Rejects a feed that has conflicting rows for the same key, version and change type.
    """
    mirror = lake.silver_mirror
    if pending := pending_commits(silver_feed, mirror.position()):
        validate_no_conflicting_changes(pending.changes, LINE_KEY)
        mirror.patch(
            get_latest_changes(pending.changes, LINE_KEY), pending.next_version
        )
