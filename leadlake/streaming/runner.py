"""Helpers for starting streaming queries and ensuring exactly-once writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.ordering import min_struct
from leadlake.session import default_settings, get_shuffle_partitions
from leadlake.sources.scratch import cached

BatchHandler = Callable[[DataFrame, int], None]

# Without a watermark, state is never evicted, so keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, interval: str | None
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch. The last batch may be replayed after a restart."""
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(handler).trigger(**trigger)
    )
    # Cap listing parallelism, or Spark starts one task per new file just to look up its size.
    listing_conf = {
        _LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    # A query copies the session's settings when it starts, so they can be restored afterwards.
    with default_settings(spark, _STATE_DEFAULTS | listing_conf):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def for_each_new_key(
    stream: DataFrame,
    keys: Sequence[str],
    handler: BatchHandler,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate by ``keys`` across micro-batches and call ``handler`` with one row per new key.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them before the shuffle. Each batch gets one random tag, and the state
    keeps the minimum and maximum tag per key. A key is new as long as the two are equal.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    # A subquery runs once per batch. Unlike ``uuid``, this call has no seed that could repeat.
    random_id = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    batch_tag = (
        stream.sparkSession.range(1, numPartitions=1)
        .select(F.xxhash64(random_id))
        .scalar()
    )
    tag_bounds = (
        stream.withColumn("_tag", batch_tag)
        .groupBy(*keys)
        .agg(
            min_struct("_tag", *value_columns).alias("_least"),
            F.max("_tag").alias("_greatest"),
        )
        .select("*", "_least.*")
    )
    new_rows = tag_bounds.where(F.col("_tag") == F.col("_greatest")).select(
        stream.columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot cache a micro-batch that has a sort order; coalescing drops the order.
        with cached(
            batch_df.coalesce(get_shuffle_partitions(batch_df.sparkSession))
        ) as cached_df:
            # The state store commits only after a batch is fully consumed, even on a replay.
            cached_df.count()
            handler(cached_df, batch_id)

    return for_each_batch(new_rows, process_batch, folder, interval)


def is_batch_pending(position: int, batch_id: int) -> bool:
    """Return whether a table that has applied ``position`` batches still needs this one."""
    if position not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"the table has counted {position} batches, but the checkpoint is at batch {batch_id}"
        )
    return position == batch_id
