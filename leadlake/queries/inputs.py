"""Read the query input tables and feed them to jobs in incremental batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake import schemas
from leadlake.functions.dates import calendar_day
from leadlake.lakehouse import Lakehouse
from leadlake.operators.changes import drop_change_metadata
from leadlake.sources.feeds import ChangeFeed
from leadlake.sources.scratch import create_scratch_folder
from leadlake.sources.streams import stream_files
from leadlake.sources.workbooks import unpack_workbooks

# Each table is stored at <data_dir>/<name>.parquet, as either a file or a directory.
TABLE_SCHEMAS = {
    "workbooks": schemas.WORKBOOK,
    "sheet_rows": schemas.EXPORTED_LINE,
    "bronze_changes": schemas.build_schema(schemas.RAW_LINE, schemas.CHANGE),
    "silver_lines": schemas.LINE,
    "silver_changes": schemas.build_schema(schemas.LINE, schemas.CHANGE),
    "lead_current": schemas.LEAD_CURRENT,
    "status_history": schemas.STATUS_HISTORY,
    "agent_history": schemas.AGENT_HISTORY,
    "late_lines": schemas.LATE_LINE,
    "paired_changes": schemas.PAIRED_CHANGE,
}

# Input to incremental and streaming jobs is split into at most this many consecutive batches.
NUM_BATCHES = 3


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_scratch_lakehouse(
    spark: SparkSession, data_dir: str = "", *seed_tables: str
) -> Lakehouse:
    """Create a scratch lakehouse initialized with the input tables named in ``seed_tables``."""
    lake = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    for name in seed_tables:
        lake.stores()[name].adopt(table_path(data_dir, name))
    return lake


def stage_workbooks(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Unpack the ``workbooks`` table into a scratch folder and return its path and file count."""
    folder = create_scratch_folder(spark, "deliveries")
    return folder, unpack_workbooks(read_table(spark, data_dir, "workbooks"), folder)


def _get_batch_ranges(df: DataFrame, batch_col: Column) -> list[tuple]:
    """Return the inclusive ``batch_col`` bounds of each batch.

    The column holds commit versions or dates, so there are few distinct values to collect.
    """
    (values,) = df.agg(F.sort_array(F.collect_set(batch_col))).first()
    offsets = sorted({len(values) * i // NUM_BATCHES for i in range(NUM_BATCHES + 1)})
    return [
        (values[start], values[end - 1]) for start, end in zip(offsets, offsets[1:])
    ]


def iter_cumulative_feeds(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield cumulative snapshots of ``feed`` for successive runs, ending with the full feed."""
    version = F.col(schemas.COMMIT_VERSION)
    for _, end_version in _get_batch_ranges(feed, version):
        yield feed.where(version <= end_version)


def publish_commits(feed: DataFrame) -> Iterator[DataFrame]:
    """Publish ``feed`` in commit version order, yielding a stream after each batch."""
    spark = feed.sparkSession
    version = F.col(schemas.COMMIT_VERSION)
    target_feed = ChangeFeed(
        spark, create_scratch_folder(spark, "feed"), drop_change_metadata(feed).schema
    )
    batches = [
        feed.where(version.between(*bounds))
        for bounds in _get_batch_ranges(feed, version)
    ]
    for batch in batches or [feed]:
        target_feed.append(batch)
        yield target_feed.read_stream()


def publish_arrivals(late_lines: DataFrame) -> Iterator[DataFrame]:
    """Publish ``late_lines`` in arrival date order, yielding a stream after each batch."""
    spark = late_lines.sparkSession
    arrival_date = calendar_day("arrived_at")
    landing_dir = create_scratch_folder(spark, "arrivals")
    batches = [
        late_lines.where(arrival_date.between(*bounds))
        for bounds in _get_batch_ranges(late_lines, arrival_date)
    ]
    for batch in batches or [late_lines]:
        batch.write.mode("append").parquet(landing_dir)
        yield stream_files(spark, landing_dir, late_lines.schema)
