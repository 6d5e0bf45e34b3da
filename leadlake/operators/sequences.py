"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module splits hot keys into
slices along the sort order and runs the window per slice. Values needed from other slices come
from a summary with one row per slice::

    in_order(events, "LeadID", ["at", "seq"]).with_columns(after=following("at")).rows()

Slice boundaries are sampled, but they only affect how the work is distributed: the result always
matches a regular window. The table is shuffled once, and the summary reads only the hot keys.
Rows with the same key and sort values cannot be split, so collapse duplicate rows first
(see ``copies``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadlake.session import get_shuffle_partitions
from leadlake.sources.layout import is_large, get_sort_partitions
from leadlake.sources.scratch import materialize

# Session config: tables at or below this row count fit in a single task and are not sampled.
SPLIT_THRESHOLD_CONF = "spark.leadlake.window.uncutRows"
_DEFAULT_SPLIT_THRESHOLD = 100_000
_SLICES_PER_PARTITION = 16
# These two limits cap the sample, the boundary list and the broadcast summary at any table size.
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
# Boundaries are serialized as JSON, which preserves their types and becomes a literal in the plan.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowLookup:
    """A value computed from other rows with the same key."""

    value: Column
    # The window function, applied both within each slice and across the slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates (value, position) into one summary value per slice.
    summarize: Callable[[Column, Column], Column]
    # Merges the within-slice result with the contribution from other slices.
    combine: Callable[[Column, Column], Column] = F.coalesce


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: Column | str) -> WindowLookup:
    """Look up a struct of ``columns`` from the previous row; null for a key's first row."""
    return WindowLookup(
        F.struct(*columns), lambda row, window: F.lag(row).over(window), F.max_by
    )


def following(*columns: Column | str) -> WindowLookup:
    """Look up a struct of ``columns`` from the next row; null for a key's last row."""
    return WindowLookup(
        F.struct(*columns), lambda row, window: F.lead(row).over(window), F.min_by
    )


def last_before(value: Column) -> WindowLookup:
    """Look up the last non-null ``value`` in the preceding rows."""
    return WindowLookup(
        value,
        over=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda col, position: F.max_by(
            col, F.when(col.isNotNull(), position)
        ),
    )


def sum_before(value: Column) -> WindowLookup:
    """Sum ``value`` over the preceding rows; 0 for a key's first row."""
    return WindowLookup(
        value,
        over=lambda col, window: F.zeroifnull(
            F.sum(col).over(_preceding_rows_frame(window))
        ),
        summarize=lambda col, _: F.sum(col),
        combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with its sort order and slices. Steps can be chained without another shuffle."""

    sliced: DataFrame
    key: Column
    order: Sequence[Column]
    # The rows of ``sliced`` that belong to hot keys; None if no key was split.
    cut: DataFrame | None = None
    stores_summaries: bool = False
    # The row count computed by ``in_order``.
    size: int | None = None

    def with_columns(self, **columns: WindowLookup | Column) -> "OrderedRows":
        """Add window lookups, then regular column expressions, which may reference the lookups."""
        lookups = {
            name: spec
            for name, spec in columns.items()
            if isinstance(spec, WindowLookup)
        }
        row_exprs = {
            name: spec for name, spec in columns.items() if name not in lookups
        }
        window = Window.partitionBy(self.key, _SLICE).orderBy(*self.order)
        window_exprs = {
            name: lookup.over(lookup.value, window) for name, lookup in lookups.items()
        }
        summaries = None if self.cut is None else self._edges(lookups)

        def add_columns(rows: DataFrame) -> DataFrame:
            rows = rows.withColumns(window_exprs)
            if summaries is not None:
                rows = self._add_other_slices(rows, summaries, lookups)
            return rows.withColumns(row_exprs)

        return self._after(add_columns)

    def in_key_ranges(self) -> "OrderedRows":
        """Range-partition a large table by key, so that writing it needs no further shuffle."""
        if not is_large(self.sliced):
            return self
        keys = [self.key] if self.cut is None else [self.key, _SLICE]
        partitions = (
            []
            if self.size is None
            else [get_sort_partitions(self.sliced.sparkSession, self.size)]
        )
        return replace(self, sliced=self.sliced.repartitionByRange(*partitions, *keys))

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Subsequent lookups see only the matching rows."""
        return self._after(lambda rows: rows.where(condition))

    def spread(self, num_partitions: int) -> "OrderedRows":
        """Repartition into ``num_partitions`` regardless of compressed size. Call before any lookup."""
        keys = [self.key] if self.cut is None else [self.key, _SLICE]
        return replace(self, sliced=self.sliced.repartition(num_partitions, *keys))

    def rows(self) -> DataFrame:
        """Return the result as a regular DataFrame."""
        return self.sliced.drop(_SLICE)

    def _after(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedRows":
        hot_rows = None if self.cut is None else transform(self.cut)
        return replace(self, sliced=transform(self.sliced), cut=hot_rows)

    def _edges(self, lookups: dict[str, WindowLookup]) -> DataFrame:
        """For each slice of a hot key, compute the other slices' contribution to each lookup."""
        position = _build_sort_key(self.order)
        slice_window = Window.partitionBy("_cut_key").orderBy("_cut_slice")
        agg_exprs, window_exprs = [], {}
        for name, lookup in lookups.items():
            summary_col = f"_outside_{name}"
            agg_exprs.append(
                lookup.summarize(lookup.value, position).alias(summary_col)
            )
            window_exprs[summary_col] = lookup.over(F.col(summary_col), slice_window)
        slices = self.cut.groupBy(
            F.col(_SLICE).alias("_cut_slice"), self.key.alias("_cut_key")
        )
        summaries = slices.agg(*agg_exprs).withColumns(window_exprs)
        return (
            materialize(summaries, "slice-edges")
            if self.stores_summaries
            else summaries
        )

    def _add_other_slices(
        self, rows: DataFrame, summaries: DataFrame, lookups: dict[str, WindowLookup]
    ) -> DataFrame:
        combined = {
            name: lookup.combine(F.col(name), F.col(f"_outside_{name}"))
            for name, lookup in lookups.items()
        }
        join_condition = [
            F.col(_SLICE) == F.col("_cut_slice"),
            self.key.eqNullSafe(F.col("_cut_key")),
        ]
        # Safe to broadcast: at most two slices per boundary, and at most _MAX_SLICES boundaries.
        joined = rows.join(F.broadcast(summaries), join_condition, "left")
        return joined.withColumns(combined).select(rows.columns)


def in_order(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    like: DataFrame | None = None,
    chained: bool = False,
) -> OrderedRows:
    """Order the rows within each ``key`` by ``order``, ascending with nulls first.

    Finding slice boundaries counts and samples the rows. If they are expensive to compute, pass
    their stored source table as ``like``; it must have the same key and order columns.

    Set ``chained`` if more than one step will follow. The hot-key rows and each step's summary are
    then materialized, so that no step recomputes its input or an earlier summary.
    """
    key_col = F.col(key)
    order = [F.col(col) if isinstance(col, str) else col for col in order]
    sort_key = F.struct(key_col.alias("key"), _build_sort_key(order).alias("position"))
    sort_keys = (rows if like is None else like).select(sort_key.alias("place"))
    row_count = sort_keys.count()
    bounds, hot_keys = _sample_slice_boundaries(sort_keys, row_count)
    if not bounds:
        return replace(order_without_splitting(rows, key, order), size=row_count)
    is_hot_key = key_col.isin([value for value in hot_keys if value is not None])
    if None in hot_keys:
        is_hot_key |= key_col.isNull()

    # A row's slice ID is the number of boundaries at or before it. Each binary search step is a
    # separate projection so that it uses codegen, which a higher-order function would not.
    bounds_type = ArrayType(sort_keys.schema["place"].dataType)
    slice_id = F.col(_SLICE)
    sliced = rows.withColumn(_SLICE, F.when(is_hot_key, 0))
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"),
            bounds_type,
            _JSON_OPTIONS,
        )
        next_bit = F.when(F.get(pivots, slice_id) <= sort_key, 1).otherwise(0)
        sliced = sliced.withColumn(_SLICE, 2 * slice_id + next_bit)
    sliced = sliced.withColumn(_SLICE, F.zeroifnull(slice_id))
    if not chained:
        return OrderedRows(
            sliced, key_col, order, sliced.where(is_hot_key), size=row_count
        )
    hot_rows = materialize(sliced.where(is_hot_key), "cut-keys")
    other_rows = rows.where(~is_hot_key.eqNullSafe(True)).withColumn(_SLICE, F.lit(0))
    return OrderedRows(
        other_rows.unionByName(hot_rows), key_col, order, hot_rows, chained, row_count
    )


def order_without_splitting(
    rows: DataFrame, key: str, order: Sequence[Column]
) -> OrderedRows:
    """Like ``in_order``, but skip counting and sampling. Use when every key fits in one task."""
    return OrderedRows(rows.withColumn(_SLICE, F.lit(0)), F.col(key), order)


def get_split_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a regular sort is cheaper than splitting keys."""
    return int(spark.conf.get(SPLIT_THRESHOLD_CONF, str(_DEFAULT_SPLIT_THRESHOLD)))


def _build_sort_key(order: Sequence[Column]) -> Column:
    return F.struct(*[col.alias(f"term_{index}") for index, col in enumerate(order)])


def _sample_slice_boundaries(
    sort_keys: DataFrame, row_count: int
) -> tuple[list[str], list]:
    """Return sorted, evenly spaced boundaries for keys larger than one slice, and those keys."""
    spark = sort_keys.sparkSession
    if row_count <= get_split_threshold(spark):
        return [], []
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    sample = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_sample = F.col("ordered")
    stride = F.ceil(F.size(sorted_sample) / num_slices).cast("int")

    def is_slice_boundary(sort_key: Column, index: Column) -> Column:
        same_key = sort_key["key"].eqNullSafe(
            F.get(sorted_sample, index - stride)["key"]
        )
        return (index > 0) & (index % stride == 0) & same_key

    bounds = (
        sample.agg(F.sort_array(F.collect_list("place")).alias("ordered"))
        .select(F.explode(F.filter(sorted_sample, is_slice_boundary)).alias("cut"))
        .select(F.to_json("cut", _JSON_OPTIONS).alias("text"), "cut.key")
        .collect()
    )
    return [bound.text for bound in bounds], list(
        dict.fromkeys(bound.key for bound in bounds)
    )
