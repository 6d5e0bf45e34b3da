"""SCD Type 2 history tables: half-open validity intervals for one tracked value per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.ordering import max_struct, nulls_last
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.copies import COPY_COUNT, COPY_NO, count_copies, expand_copies
from leadlake.operators.sequences import (
    following,
    in_order,
    last_before,
    previous_row,
    sum_before,
)


@dataclass(frozen=True)
class HistorySpec:
    """Column names of a history table. ``seq`` identifies an event and breaks timestamp ties."""

    key: str
    value: str
    start: str
    end: str
    flags: tuple[str, ...]
    seq: str

    @property
    def last_flag(self) -> str:
        """The flag column that marks a key's latest row."""
        return self.flags[-1]

    @property
    def identity(self) -> tuple[str, str]:
        """The columns that identify an event."""
        return self.key, self.seq

    @property
    def event_order(self) -> tuple[str, str, str]:
        """The event sort columns, for use when stored end times and flags are unreliable."""
        return self.start, self.seq, self.value

    def row_order(self) -> tuple[Column | str, ...]:
        """Return the sort order of stored rows. On ties, open intervals sort after closed ones."""
        return self.start, self.seq, *nulls_last(self.end), self.value

    def dated_events(self, history: DataFrame) -> DataFrame:
        """Select the key and ``event_order`` columns from rows with a non-null start time."""
        return drop_null_keys(history, self.start).select(self.key, *self.event_order)

    def layout(
        self, start: Column, end: Column, is_current: Column
    ) -> list[Column | str]:
        """Return the columns of a history row in schema order."""
        flags = [is_current.alias(flag) for flag in self.flags]
        interval_cols = start.alias(self.start), end.alias(self.end)
        return [self.key, self.value, *interval_cols, *flags, self.seq]


def build_intervals(
    events: DataFrame,
    key: str,
    start_col: str,
    tiebreakers: Sequence[str],
    allow_duplicates: bool = False,
    ranged: bool = False,
) -> DataFrame:
    """Add ``valid_to``: the start time of the key's next event, or null for its last event.

    ``start_col`` and ``tiebreakers`` must uniquely identify events within a key. With
    ``allow_duplicates``, identical rows are accepted and every copy but the last gets a zero-length
    interval. With ``ranged``, the output is range-partitioned by key, ready to be written.
    """
    distinct_events = count_copies(events) if allow_duplicates else events
    ordered = in_order(distinct_events, key, [start_col, *tiebreakers], like=events)
    ordered = ordered.in_key_ranges() if ranged else ordered
    with_next = ordered.with_columns(_next=following(start_col)).rows()
    valid_to = F.col("_next")[start_col]
    if allow_duplicates:
        with_next = expand_copies(with_next)
        valid_to = F.when(
            F.col(COPY_NO) < F.col(COPY_COUNT), F.col(start_col)
        ).otherwise(valid_to)
    return with_next.select(*events.columns, valid_to.alias("valid_to"))


def with_previous_start(
    history: DataFrame, spec: HistorySpec, output_col: str
) -> DataFrame:
    """Add the start time of the key's previous row as ``output_col``, preserving duplicates."""
    order_by = [*spec.row_order(), *spec.flags]
    ordered = in_order(count_copies(history), spec.key, order_by, like=history)
    with_previous = expand_copies(
        ordered.with_columns(_before=previous_row(spec.start)).rows()
    )
    previous_start = F.when(
        F.col(COPY_NO) == 1, F.col("_before")[spec.start]
    ).otherwise(F.col(spec.start))
    return with_previous.select(*history.columns, previous_start.alias(output_col))


def mark_latest(
    history: DataFrame, spec: HistorySpec, flags: Sequence[str]
) -> DataFrame:
    """Set ``flags`` on exactly one row per key, the latest, and clear them on all others.

    Each key's latest row is found by aggregation, then matched to its duplicates by grouping on
    the whole row. This avoids the skew that a hot key would cause in a window or join on the key.
    """
    group_cols = [name for name in history.columns if name not in flags]
    sort_key = F.struct(
        *spec.row_order(), *[flag for flag in spec.flags if flag not in flags]
    )
    latest_rows = history.groupBy(spec.key).agg(
        F.max_by(F.struct(*group_cols), sort_key).alias("row")
    )
    combined = history.select(*group_cols, F.lit(False).alias("_is_last")).unionByName(
        latest_rows.select("row.*", F.lit(True).alias("_is_last"))
    )
    counts_df = combined.groupBy(group_cols).agg(
        F.count_if(~F.col("_is_last")).alias(COPY_COUNT),
        F.bool_or("_is_last").alias("_is_last"),
    )
    is_latest = F.col("_is_last") & (F.col(COPY_NO) == 1)
    return (
        expand_copies(counts_df)
        .withColumns(dict.fromkeys(flags, is_latest))
        .select(history.columns)
    )


def pair_consecutive_events(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each pair of consecutive dated events per key, ignoring duplicates.

    The columns are the key, ``from_value``, ``from_time``, ``to_value`` and ``to_time``.
    """
    events = spec.dated_events(history)
    ordered = in_order(events.distinct(), spec.key, spec.event_order, like=events)
    with_next = ordered.with_columns(_next=following(spec.value, spec.start)).rows()
    return with_next.where(F.col("_next").isNotNull()).select(
        spec.key,
        F.col(spec.value).alias("from_value"),
        F.col(spec.start).alias("from_time"),
        F.col("_next")[spec.value].alias("to_value"),
        F.col("_next")[spec.start].alias("to_time"),
    )


def collapse_value_runs(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Collapse a key's consecutive dated rows with the same value into runs (gaps and islands).

    The columns are the key, a one-based ``run_no``, the value, ``run_start``, ``run_end`` and
    ``row_count``. Each run ends where the next one starts, and the last has a null ``run_end``.
    """
    events = spec.dated_events(history)
    previous = F.col("_before")
    is_run_start = (
        previous.isNull() | ~previous[spec.value].eqNullSafe(F.col(spec.value))
    ).cast("long")
    numbered = (
        in_order(
            count_copies(events), spec.key, spec.event_order, like=events, chained=True
        )
        .with_columns(_before=previous_row(spec.value), _next=following(spec.start))
        .with_columns(
            _opened=sum_before(is_run_start), run_no=F.col("_opened") + is_run_start
        )
        .rows()
    )
    return numbered.groupBy(spec.key, "run_no", spec.value).agg(
        F.min(spec.start).alias("run_start"),
        F.when(F.every(F.isnotnull("_next")), F.max(F.col("_next")[spec.start])).alias(
            "run_end"
        ),
        F.sum(COPY_COUNT).alias("row_count"),
    )


def get_latest_events(
    history: DataFrame, spec: HistorySpec, *grain: Column | str
) -> DataFrame:
    """Return the start time and value of the latest event for each key and ``grain``."""
    latest = history.groupBy(spec.key, *grain).agg(
        max_struct(*spec.event_order).alias("_newest")
    )
    output_exprs = {name: F.col("_newest")[name] for name in (spec.value, spec.start)}
    return latest.withColumns(output_exprs).drop("_newest")


def join_as_of(
    df: DataFrame, key: str, time_col: str, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Add the value and start time of the key's latest event at or before each row's ``time_col``.

    Lookup times and events are merged into one timeline per key, so the cost is a sort rather than
    rows times intervals. Rows with no matching event or a null time get nulls in both columns.
    """
    events = spec.dated_events(history).select(
        F.col(spec.key).alias(key),
        F.col(spec.start).alias(time_col),
        F.struct(*spec.event_order).alias("_event"),
    )
    lookup_times = drop_null_keys(df, time_col).select(key, time_col)
    combined = events.unionByName(lookup_times, allowMissingColumns=True)
    timeline = combined.groupBy(key, time_col).agg(
        F.max("_event").alias("_event"), F.bool_or(F.isnull("_event")).alias("_asked")
    )
    ordered = in_order(timeline, key, [time_col], like=combined)
    forward_filled = ordered.with_columns(_earlier=last_before(F.col("_event"))).rows()
    as_of_event = F.coalesce("_event", "_earlier")
    matches = forward_filled.where("_asked").select(
        key,
        time_col,
        as_of_event[spec.value].alias(spec.value),
        as_of_event[spec.start].alias(spec.start),
    )
    return df.join(matches, [key, time_col], "left").select(
        *df.columns, spec.value, spec.start
    )
