"""Convert between tables with duplicate rows and distinct rows with counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.session import get_shuffle_partitions

COPY_COUNT = "_copies"
COPY_NO = "_copy_no"


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their number of occurrences in ``COPY_COUNT``."""
    return df.groupBy(df.columns).agg(F.count("*").alias(COPY_COUNT))


def expand_copies(counts_df: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``COPY_COUNT`` times, numbering the copies from 1 in ``COPY_NO``.

    Rows with a count below 1 are dropped. The first ``chunk`` copies are generated without a
    shuffle. Rows with a higher count are shuffled once per additional chunk, so that no single
    task has to write all copies of a heavily duplicated row.
    """
    copy_count = F.col(COPY_COUNT)
    chunk_start = F.col("_first_copy")
    first_chunks = counts_df.where(copy_count > 0).withColumn(
        "_first_copy", F.lit(1).cast("long")
    )
    extra_starts = F.sequence(F.lit(chunk + 1), copy_count, F.lit(chunk))
    extra_chunks = counts_df.where(copy_count > chunk).withColumn(
        "_first_copy", F.explode(extra_starts)
    )
    # Set the partition count explicitly, or AQE would coalesce these few rows into one partition.
    repartitioned = extra_chunks.repartition(
        get_shuffle_partitions(counts_df.sparkSession), *extra_chunks.columns
    )
    chunks = first_chunks.unionByName(repartitioned)
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (chunk - 1), copy_count)
    )
    return chunks.withColumn(COPY_NO, F.explode(copy_numbers)).drop("_first_copy")


def restore_copies(counts_df: DataFrame) -> DataFrame:
    """Expand counts back into duplicate rows. This is the inverse of ``count_copies``."""
    return expand_copies(counts_df).drop(COPY_COUNT, COPY_NO)
