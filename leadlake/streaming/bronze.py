"""Streaming ingestion into the Bronze layer."""

import time
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import as_inserts
from leadlake.schemas import LINE_COLUMNS
from leadlake.sources.scratch import cached
from leadlake.sources.workbooks import (
    extract_data_rows,
    write_skipped_file_markers,
    rejected_files,
    scan_sheets,
    stream_workbooks,
)
from leadlake.streaming.runner import is_batch_pending, for_each_batch, for_each_new_key

# How often a running stream polls for files that Spark's own listing skips.
NOTICE_SECONDS = 60


def append_workbooks(
    lake: Lakehouse,
    input_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the rows of each new workbook to ``delivered_lines`` and record rejected files.

    The batch ID is used as the commit version, so replayed batches are skipped and the Silver
    streams can consume the table as a change feed.
    """
    rejections = lake.rejected_deliveries
    folder = lake.stream_folder("workbooks")
    marker_path = f"{folder}/notices"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(rejections.position(), batch_id):
            return
        with cached(scan_sheets(batch_df)) as scanned_df:
            lake.delivered_lines.commit(
                as_inserts(extract_data_rows(scanned_df)), version=batch_id
            )
            rejections.append(
                rejected_files(scanned_df).hint("rebalance"), position=batch_id + 1
            )

    def poll_skipped_files() -> None:
        while query.isActive:
            write_skipped_file_markers(lake.spark, input_path, marker_path)
            time.sleep(NOTICE_SECONDS)

    files = stream_workbooks(lake.spark, input_path, marker_path, files_per_batch)
    query = for_each_batch(files, append_batch, folder, every)
    if every:
        Thread(target=poll_skipped_files, daemon=True).start()
    return query


def deduplicate_lines(
    lake: Lakehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each line to ``distinct_lines`` once, no matter how late a duplicate arrives.

    A line that differs in any column is treated as a correction and kept.
    """

    def append_batch(new_lines: DataFrame, batch_id: int) -> None:
        if is_batch_pending(lake.distinct_lines.next_version(), batch_id):
            lake.distinct_lines.commit(as_inserts(new_lines), version=batch_id)

    folder = lake.stream_folder("distinct_lines")
    return for_each_new_key(lines, LINE_COLUMNS, append_batch, folder, every)
