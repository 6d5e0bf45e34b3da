"""File layout helpers that cluster rows by key so that key lookups can skip unrelated data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.sources.folders import Folder

# Config key for the size below which range partitioning, pruning and compaction don't pay off.
SMALL_BYTES_SETTING = "spark.leadlake.table.smallBytes"
_SMALL_BYTES = 32 << 20
# Compact a table when its deltas exceed this fraction of the base size, or at this many folders.
COMPACTION_RATIO = 0.5
COMPACT_AFTER = 128
# Appends need no join at read time, so they can grow much larger than patches before compaction.
APPEND_COMPACTION_RATIO = 4
# Parquet skips whole pages using min/max key statistics, so this is the smallest unit read.
_PAGE_ROWS = 2000
# Approximate rows per sort task: few enough to sort in memory, but enough to justify a task.
TASK_ROWS = 500_000
_MIN_ROWS_PER_TASK = 10_000


def get_sort_partitions(spark: SparkSession, size: int) -> int:
    """Return the partition count for sorting ``size`` rows. Spark would use compressed bytes."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_TASK)
    return max(size // TASK_ROWS + 1, parallelism)


def in_key_ranges(
    rows: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Range-partition a large table by ``keys``. Small tables are returned unchanged.

    The driver collects a key sample for every range. If ``size`` (the estimated row count) is
    given, it determines the number of ranges instead of the shuffle partition setting.
    """
    if not is_large(rows):
        return rows
    partition_args = (
        [] if size is None else [get_sort_partitions(rows.sparkSession, size)]
    )
    # The partition ID acts as a salt, so even a single skewed key can span many files.
    return rows.repartitionByRange(*partition_args, *keys, F.spark_partition_id())


def write_in_key_order(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    ranged: bool = False,
    size: int | None = None,
) -> None:
    """Write a new Parquet folder, range-partitioned and sorted by ``keys`` if there are any.

    Set ``ranged`` if the rows are already range-partitioned and only need sorting within
    partitions. See ``in_key_ranges`` for ``size``.
    """
    if not keys:
        rows.write.parquet(path)
        return
    sorted_df = (
        rows if ranged else in_key_ranges(rows, keys, size)
    ).sortWithinPartitions(*keys)
    sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


def is_large(rows: DataFrame) -> bool:
    """Return whether any source table of ``rows`` exceeds the small-table threshold."""
    return _get_max_input_bytes(rows) > _get_small_table_threshold(rows.sparkSession)


def needs_compaction(
    spark: SparkSession, pieces: Sequence[str], appended: bool = False
) -> bool:
    """Return whether ``pieces``, a base folder followed by its deltas, should be compacted."""
    if not 1 < len(pieces) < COMPACT_AFTER:
        return len(pieces) >= COMPACT_AFTER
    base, *deltas = (Folder(spark, path) for path in pieces)
    delta_bytes = sum(delta.size() for delta in deltas)
    ratio = APPEND_COMPACTION_RATIO if appended else COMPACTION_RATIO
    return (
        delta_bytes > _get_small_table_threshold(spark)
        and delta_bytes > ratio * base.size()
    )


def _get_small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(_SMALL_BYTES)))


def _get_max_input_bytes(rows: DataFrame) -> int:
    """Return the size of the plan's largest source, as Spark's join estimates are unreliable."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
