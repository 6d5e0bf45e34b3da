"""Key-based merge operators: filter, replace and upsert rows by key.

These joins have no broadcast hint, because a batch of changes can be any size. Spark broadcasts
the keys when they are below the broadcast threshold, so the target table is scanned and written
without a shuffle. Above the threshold, adaptive query execution splits skewed partitions.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.ordering import min_struct
from leadlake.sources.layout import is_large
from leadlake.sources.scratch import cached

# Larger key sets are likely to span all of a small table, so range pruning is skipped.
_SMALL_KEY_SET_THRESHOLD = 1024
_MAX_RANGES = 32
# Ranges are built from at most _MAX_GROUPS prefix groups. Each iteration groups the keys by a
# prefix _PREFIX_STEP characters longer than the shortest common prefix within a group.
_MAX_GROUPS = 8192
_PREFIX_STEP = 2

_KeyRange = tuple[str, str]


@dataclass(frozen=True)
class Touched:
    """Distinct changed keys, with ranges covering the non-null values of the first key column.

    A join alone does not prune the scan. The ranges are pushed down as predicates, which enables
    data skipping on tables sorted by key. They are computed lazily.
    """

    keys: DataFrame
    ranges: Callable[[], Sequence[_KeyRange]] | None = None
    size: int | None = None
    is_exact: bool = True

    @property
    def are_few(self) -> bool:
        """Whether the key count is unknown or low enough to justify pruning even a small table."""
        return self.size is None or self.size <= _SMALL_KEY_SET_THRESHOLD

    def named(self, *columns: str) -> "Touched":
        """Return a copy with the key columns renamed to ``columns``."""
        return replace(self, keys=self.keys.toDF(*columns))

    def loosely(self) -> "Touched":
        """Return a copy whose ``rows_of`` skips the join, for callers that filter out extra keys."""
        return replace(self, is_exact=False)

    def near(self, df: DataFrame) -> DataFrame:
        """Prune ``df`` by key range when worthwhile. Rows with other keys may remain."""
        if self.ranges is None or not (self.are_few or is_large(df)):
            return df
        leading_key = F.col(self.keys.columns[0])
        range_filters = [leading_key.between(*bounds) for bounds in self.ranges()]
        return df.where(reduce(operator.or_, range_filters, leading_key.isNull()))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Prune ``df`` by key range, then semi-join it to the keys if ``is_exact`` is set."""
        pruned = self.near(df)
        return (
            _join_on_keys(pruned, self.keys, "left_semi") if self.is_exact else pruned
        )

    def joined(self, df: DataFrame) -> DataFrame:
        """Filter like ``rows_of`` using an inner join, which Spark does not push through a union."""
        return _join_on_keys(self.near(df), self.keys, "inner").select(df.columns)

    def others_of(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        return _join_on_keys(df, self.keys, "left_anti")


@contextmanager
def measured(touched: DataFrame) -> Iterator[Touched]:
    """Cache and count the distinct keys, so joins in the block are planned with accurate statistics.

    Spark would otherwise estimate a few commits filtered from a feed at the size of the whole feed.
    The first column of ``touched`` must be a string column.
    """
    with cached(touched.distinct()) as keys_df:
        get_ranges = cache(lambda: _merge_key_ranges(_collect_prefix_bounds(keys_df)))
        yield Touched(keys_df, get_ranges, keys_df.count())


def _collect_prefix_bounds(keys_df: DataFrame) -> list[_KeyRange]:
    """Collect the min and max key per prefix, lengthening the prefix to find gaps between keys."""
    key, bounds, prefix_length = F.col(keys_df.columns[0]), [], 0
    while len(bounds) <= _MAX_RANGES:
        by_prefix = keys_df.where(key.isNotNull()).groupBy(
            F.substring(key, 1, prefix_length)
        )
        prefix_stats = by_prefix.agg(F.min(key), F.max(key)).take(_MAX_GROUPS + 1)
        if len(prefix_stats) > _MAX_GROUPS:
            break
        bounds = sorted((low, high) for _, low, high in prefix_stats)
        common_lengths = [
            len(commonprefix([low, high])) for low, high in bounds if low != high
        ]
        if not common_lengths:
            break
        prefix_length = min(common_lengths) + _PREFIX_STEP
    return bounds


def _merge_key_ranges(ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Merge sorted ``ranges`` into at most ``_MAX_RANGES`` ranges.

    Splits are kept between the adjacent ranges with the shortest common prefixes.
    """
    if len(ranges) <= _MAX_RANGES:
        return list(ranges)
    common_lengths = [
        len(commonprefix([left[1], right[0]])) for left, right in pairwise(ranges)
    ]
    split_points = sorted(range(1, len(ranges)), key=lambda i: common_lengths[i - 1])
    boundaries = [0, *sorted(split_points[: _MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def null_safe_partition_exprs(keys: Sequence[str]) -> list[Column]:
    """Return the partitioning expressions Spark uses for a null-safe join on string ``keys``.

    Adding them to a ``groupBy`` on those keys does not change the groups, but lets the aggregation
    and the next join on the keys reuse the join's partitioning without a shuffle.
    """
    string_cols = [F.col(key).cast("string") for key in keys]
    return [
        expr
        for col in string_cols
        for expr in (F.coalesce(col, F.lit("")), col.isNull())
    ]


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys_df.toDF(*[f"_wanted_{name}" for name in keys_df.columns])
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return df.join(aliased_keys, join_condition, how)


def filter_by_keys(df: DataFrame, touched: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi-join on all columns of ``touched``."""
    return _join_on_keys(df, touched.distinct(), "left_semi")


def replace_keys(target: DataFrame, touched: DataFrame, source: DataFrame) -> DataFrame:
    """Remove the ``touched`` keys from ``target`` and append the rows of ``source``."""
    return _join_on_keys(target, touched.distinct(), "left_anti").unionByName(source)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an SCD Type 1 merge: overwrite matched target rows and insert unmatched source rows.

    As in SQL, null keys never match. An empty target makes this an initial load. Keys in ``source``
    must be unique; use ``validate_unique_keys`` if that is not guaranteed.
    """
    unmatched = target.join(source.select(*keys), list(keys), "left_anti")
    return unmatched.select(target.columns).unionByName(source)


def adjust_totals(
    totals: DataFrame, retractions: DataFrame, additions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update ``totals`` per key by subtracting ``retractions`` and adding ``additions``.

    The first non-key column must be a count. A group is dropped when its count reaches 0.
    """
    measures = [field for field in totals.schema if field.name not in keys]
    negated = retractions.withColumns(
        {field.name: -F.col(field.name) for field in measures}
    )
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    adjusted = (
        totals.unionByName(negated)
        .unionByName(additions)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return adjusted.where(F.col(measures[0].name) > 0)


def validate_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``source`` contains duplicate keys."""
    key_counts = source.groupBy(*keys).agg(F.count("*").alias("_rows"))
    (duplicate_key,) = (
        key_counts.where(F.col("_rows") > 1).agg(min_struct(*keys)).first()
    )
    if duplicate_key is not None:
        raise ValueError(f"several source rows compete for {duplicate_key.asDict()}")
