"""Incrementally reconcile a stored history table with the events of its keys.

One new event should not trigger a full re-sort of a key with a long history. Events and stored rows
are first aggregated into daily checksums, which reduces the data before any shuffle. Only days with
mismatched checksums are sorted, and only changed rows are returned, as a patch for the stored table.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day
from leadlake.operators.changes import compute_repair_changes
from leadlake.operators.cleaning import deduplicate
from leadlake.operators.history import HistorySpec
from leadlake.operators.merge import replace_keys
from leadlake.operators.sequences import (
    OrderedRows,
    following,
    in_order,
    order_without_splitting,
    get_split_threshold,
)
from leadlake.sources.scratch import cached

# Flags the stored rows of keys that may contain duplicate or out-of-order events.
NEEDS_RESTITCH = "_doubted"


@contextmanager
def restitch(
    stored: DataFrame,
    events: DataFrame,
    spec: HistorySpec,
    flag_last_only: bool = False,
    like: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the patch that updates ``stored`` to match the intervals built from ``events``.

    ``events`` must contain all events of the affected keys. Every open-ended row is flagged as
    current, or only each key's last row if ``flag_last_only`` is set. Checksums cannot detect the
    order of tied events, so ``NEEDS_RESTITCH`` rows are always sorted. See ``in_order`` for ``like``.
    """
    like = events if like is None else like
    order = [F.col(spec.start), F.col(spec.seq)]

    def build_patch(stored: DataFrame, ordered: OrderedRows, end: Column) -> DataFrame:
        with_next = ordered.with_columns(_next=following(spec.start)).rows()
        is_current = end.isNull() & (F.isnull("_next") | (not flag_last_only))
        intervals = with_next.select(spec.layout(F.col(spec.start), end, is_current))
        return compute_repair_changes(stored, intervals, spec.identity)

    next_start = F.col("_next")[spec.start]
    if like.count() <= get_split_threshold(events.sparkSession):
        yield build_patch(
            stored, order_without_splitting(events, spec.key, order), next_start
        )
        return
    day = calendar_day(spec.start)
    join_condition = [
        F.col(spec.key).eqNullSafe(F.col("_key")),
        day.eqNullSafe(F.col("_day")),
    ]
    next_is_same_day = F.isnotnull("_next") & calendar_day(
        f"_next.{spec.start}"
    ).eqNullSafe(day)
    end = F.when(next_is_same_day, next_start).otherwise(F.col("_next_day_start"))
    with cached(_find_inconsistent_days(stored, events, spec)) as days:
        days.count()
        stored, events, like = (
            df.join(days, join_condition) for df in (stored, events, like)
        )
        yield build_patch(stored, in_order(events, spec.key, order, like), end)


def build_late_event_patch(
    stored: DataFrame, spec: HistorySpec, late: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Build the patch that upserts late or corrected events into the ``stored`` history.

    ``late`` has one row per event with its key, seq, start and value. Each row replaces the stored
    event with the same key and seq, or is inserted. ``NEEDS_RESTITCH`` keys are fully rebuilt.
    """
    columns = [spec.key, *spec.event_order]
    needs_restitch = F.col(NEEDS_RESTITCH)
    deduplicated = _deduplicate_events(stored.where(needs_restitch), spec, late)
    trusted = stored.where(~needs_restitch).select(columns)
    events = replace_keys(trusted, late.select(*spec.identity), deduplicated)
    like = stored.select(columns).unionByName(late.select(columns))
    return restitch(stored, events, spec, flag_last_only=True, like=like)


@contextmanager
def intervals_with_late(
    stored: DataFrame, spec: HistorySpec, late: DataFrame
) -> Iterator[DataFrame]:
    """Yield the full result of applying ``build_late_event_patch``, range-partitioned if large.

    When late events affect most days, a single full sort is cheaper than computing a patch.
    """
    with cached(_deduplicate_events(stored, spec, late)) as events:
        ordered = in_order(events, spec.key, [spec.start, spec.seq]).in_key_ranges()
        with_next = ordered.with_columns(_next=following(spec.start)).rows()
        end = F.col("_next")[spec.start]
        yield with_next.select(spec.layout(F.col(spec.start), end, F.isnull("_next")))


def _deduplicate_events(
    stored: DataFrame, spec: HistorySpec, late: DataFrame
) -> DataFrame:
    """Keep one row per event, preferring ``late`` rows, then the greatest start and value."""
    columns = [spec.key, *spec.event_order]
    candidates = stored.select(*columns, F.lit(False).alias("_is_late"))
    candidates = candidates.unionByName(
        late.select(*columns, F.lit(True).alias("_is_late"))
    )
    return deduplicate(
        candidates, spec.identity, ["_is_late", spec.start, spec.value]
    ).select(columns)


def _checksum(*columns: Column | str) -> Column:
    """Return a null-aware hash, cast to decimal so that it can be summed without overflow."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")


def _find_inconsistent_days(
    stored: DataFrame, events: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return ``_key``, ``_day`` and ``_next_day_start`` where ``stored`` may not match ``events``.

    A day is consistent if it stores exactly its events, its end times and flags are valid, and its
    end times equal its start times, excluding the first and including the next day's first.
    """
    event_hash = _checksum(*spec.event_order)
    start = F.col(spec.start)
    end = F.col(spec.end)
    is_invalid = F.col(NEEDS_RESTITCH) | start.isNull() | (end < start)
    for flag in spec.flags:
        is_invalid |= ~F.col(flag).eqNullSafe(end.isNull())
    keys = F.col(spec.key).alias("_key"), calendar_day(spec.start).alias("_day")
    expected = events.select(
        *keys,
        event_hash.alias("events"),
        _checksum(start).alias("ends"),
        start.alias("first"),
    )
    actual = stored.select(
        *keys,
        (-event_hash).alias("events"),
        (-_checksum(end)).alias("ends"),
        is_invalid.alias("bad"),
    )
    later_days = Window.partitionBy("_key").orderBy(F.desc("_day"))
    next_start = F.min("first").over(
        later_days.rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_differ = F.col("ends") - _checksum("first") + _checksum("_next_day_start") != 0
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("_key", "_day")
        .agg(
            ((F.sum("events") != 0) | (F.count_if("bad") > 0)).alias("differs"),
            F.sum("ends").alias("ends"),
            F.min("first").alias("first"),
        )
        .withColumn("_next_day_start", next_start)
        .where(F.col("differs") | ends_differ)
        .select("_key", "_day", "_next_day_start")
    )
