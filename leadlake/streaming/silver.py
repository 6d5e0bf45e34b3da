"""Streams from Bronze's change feed to Silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.jobs.silver import apply_changes_to_balance, reselect_lines
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import filter_upserts
from leadlake.operators.cleaning import deduplicate
from leadlake.operators.merge import measured
from leadlake.plans.silver import parse_raw_lines
from leadlake.schemas import LINE_KEY, COMMIT_VERSION
from leadlake.sources.tables import Table
from leadlake.streaming.runner import is_batch_pending, for_each_batch


def follow_upserts(
    lake: Lakehouse, bronze_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert Bronze's inserts and updates into ``versioned_silver``, ignoring deletes.

    Each line stores its ``source_version``, so a stale row arriving late cannot replace a newer one.
    """
    table = lake.versioned_silver

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_raw_lines(
            batch_df, COMMIT_VERSION, date_formats=lake.date_formats
        )
        updates = parsed_df.withColumnRenamed(COMMIT_VERSION, "source_version")
        with measured(batch_df.select(*LINE_KEY)) as affected_keys:
            candidates = table.read(touched=affected_keys).unionByName(updates)
            table.replace(
                affected_keys,
                deduplicate(candidates, LINE_KEY, ["source_version", "InvoiceDate"]),
            )

    folder = lake.stream_folder("versioned_silver")
    return for_each_batch(filter_upserts(bronze_feed), merge_batch, folder, every)


def follow_bronze(
    lake: Lakehouse, bronze_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain Silver and its change feed from all Bronze changes, including deletes."""
    folder = lake.stream_folder("silver")
    balance = Table(
        lake.spark, f"{folder}/bronze_balance", lake.bronze_balance.schema, LINE_KEY
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(balance.position(), batch_id):
            apply_changes_to_balance(balance, batch_df, position=batch_id + 1)
        reselect_lines(lake, balance, batch_df)

    return for_each_batch(bronze_feed, merge_batch, folder, every)
