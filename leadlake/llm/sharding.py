"""Assign rows to key-ordered shards of near-equal size using histogram sort.

Based on Kalé and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Splitters come
from exact counts rather than sampling. Each pass counts the bytes and rows between candidate
boundaries (probes), and the next pass refines only the ranges that are still too coarse. The passes
read a narrow key table; the full rows are shuffled once, after the splitters are final.

The same counts divide each shard into partitions and determine each partition's first slot, so
sorting and row numbering run in parallel even when there are few shards.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.frames import temp_column_name, store
from leadlake.session import get_shuffle_partitions

# Keys are compared as hex strings. Two more digits split a range into up to 256 subranges.
_PROBE_DIGITS = 2
# Together with the shard count, this bounds the histogram size regardless of table size.
_MAX_PIECES = 32_768


@dataclass(frozen=True, order=True)
class _KeyRange:
    """The min key, max key, row count and total size between two adjacent probes."""

    low: str
    high: str
    rows: int
    size: int


@dataclass(frozen=True)
class _ShardPartition:
    """A contiguous range of rows within a shard, sorted by a single task."""

    low: str
    shard: int
    first_slot: int


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus one byte for its separator."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def shuffled_key(*columns: Column | str) -> Column:
    """Build a pseudo-random binary sort key that keeps rows with the same first column adjacent."""
    return F.concat(
        *[F.unhex(F.lpad(F.hex(F.xxhash64(column)), 16, "0")) for column in columns]
    )


def assign_shards(
    docs_df: DataFrame,
    shards: int = 16,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, both ordered by ``key``.

    ``key`` is a string or binary column; the default orders documents pseudo-randomly, with
    identical texts adjacent. ``size`` defaults to the text's stored size. Each boundary is within
    ``tolerance`` times the shard size of its ideal position, or as close as possible without
    splitting a key.

    All rows are preserved. A null key is treated as empty and a null size as 0. Rows with equal
    keys, such as duplicates, get consecutive slots in one shard. Small inputs may leave some shards
    empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = shuffled_key("text", "doc_id") if key is None else key
    key = F.coalesce(F.hex(key.cast("binary")), F.lit(""))
    size = stored_size("text") if size is None else F.zeroifnull(size)
    keys_df = store(docs_df.select(key.alias("key"), size.alias("size")), "shard-keys")
    num_tasks = min(get_shuffle_partitions(docs_df.sparkSession), _MAX_PIECES)
    partitions = _assign_ranges_to_shards(
        _build_histogram(keys_df, shards, num_tasks, tolerance), shards, num_tasks
    )

    sort_col = temp_column_name(docs_df)
    keyed_df = docs_df.withColumn(sort_col, key)
    partition_col = temp_column_name(keyed_df)
    assigned_df = keyed_df.withColumn(
        partition_col,
        _binary_search_floor([p.low for p in partitions], F.col(sort_col)),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
    )
    shard_columns = {
        "shard": _lookup_by_index(
            [p.shard for p in partitions], F.col(partition_col)
        ).cast("int"),
        "slot": _lookup_by_index(
            [p.first_slot for p in partitions], F.col(partition_col)
        )
        + row_index,
    }
    return (
        assigned_df.repartitionById(len(partitions), partition_col)
        .withColumns(shard_columns)
        .drop(sort_col, partition_col)
    )


def _build_histogram(
    keys_df: DataFrame, shards: int, num_tasks: int, tolerance: float
) -> list[_KeyRange]:
    """Build ranges covering all keys, refined until splitters are in tolerance and each fits a task."""
    ranges = _count_between_probes(keys_df, F.lit(_PROBE_DIGITS))
    while to_refine := _find_ranges_to_refine(ranges, shards, num_tasks, tolerance):
        # A range's common prefix cannot distinguish its keys, so probe the digits after it.
        prefix_lengths = [
            (
                len(commonprefix([r.low, r.high])) + _PROBE_DIGITS
                if index in to_refine
                else 0
            )
            for index, r in enumerate(ranges)
        ]
        prefix_length = _lookup_by_index(
            prefix_lengths, _binary_search_floor([r.low for r in ranges], F.col("key"))
        )
        refined = _count_between_probes(keys_df.where(prefix_length > 0), prefix_length)
        ranges = sorted(
            refined + [r for index, r in enumerate(ranges) if index not in to_refine]
        )
    return ranges


def _count_between_probes(keys_df: DataFrame, prefix_length: Column) -> list[_KeyRange]:
    counts_df = keys_df.groupBy(F.left("key", prefix_length).alias("probe")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(_KeyRange(*row) for row in counts_df.drop("probe").collect())


def _find_ranges_to_refine(
    ranges: list[_KeyRange], shards: int, num_tasks: int, tolerance: float
) -> set[int]:
    """Return indices of splittable ranges too coarse to place a splitter or too large for a task."""
    cumulative_sizes = list(accumulate((r.size for r in ranges), initial=0))
    total_size = cumulative_sizes[-1]
    if not total_size:
        return set()
    to_refine = {
        index for index, r in enumerate(ranges) if r.size * num_tasks > total_size
    }
    for shard in range(1, shards):
        target = total_size * shard / shards
        index = bisect_right(cumulative_sizes, target) - 1
        if (
            min(target - cumulative_sizes[index], cumulative_sizes[index + 1] - target)
            > tolerance * total_size / shards
        ):
            to_refine.add(index)
    return {index for index in to_refine if ranges[index].low < ranges[index].high}


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], shards: int, num_tasks: int
) -> list[_ShardPartition]:
    """Assign each range to the shard and partition that contain its midpoint."""
    total_size = sum(r.size for r in ranges)
    partitions_per_shard = -(-num_tasks // shards)
    num_partitions = shards * partitions_per_shard
    partitions = {}
    next_slots = [0] * shards
    cumulative_size = 0
    for key_range in ranges:
        partition_id = min(
            (2 * cumulative_size + key_range.size)
            * num_partitions
            // max(2 * total_size, 1),
            num_partitions - 1,
        )
        shard = partition_id // partitions_per_shard
        partitions.setdefault(
            partition_id, _ShardPartition(key_range.low, shard, next_slots[shard])
        )
        next_slots[shard] += key_range.rows
        cumulative_size += key_range.size
    return list(partitions.values()) or [_ShardPartition("", 0, 0)]


def _array_literal(values: list) -> Column:
    """Build a string array that is a single literal in the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _lookup_by_index(values: list[int], index: Column) -> Column:
    return _array_literal(values).cast("array<bigint>")[index]


def _binary_search_floor(lower_bounds: list[str], key: Column) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last value <= ``key``."""
    strides = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(_array_literal(lower_bounds), index + stride) <= key
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
