"""Derive per-commit Gold change feeds from a Silver change feed, for many commits in one batch.

Each function takes the Silver snapshot from before the first commit in ``feed``. A line is stored
once per range of commits over which it is unchanged. Every window is either bounded by the number
of commits or split into slices, so a skewed lead is never processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import month_start
from leadlake.functions.money import line_revenue, money_sum
from leadlake.operators.changes import (
    INITIAL_STATE_VERSION,
    PREVIOUS_VERSION,
    explode_change_images,
    build_row_versions,
    expand_to_snapshots,
)
from leadlake.operators.merge import filter_by_keys
from leadlake.operators.sequences import in_order, last_before
from leadlake.plans.engagement import with_engagement_score
from leadlake.plans.gold import (
    EVENT_INPUT_COLUMNS,
    build_current_leads,
    aggregate_events,
    build_lead_events,
)
from leadlake.plans.revenue import build_revenue_rollup
from leadlake.schemas import (
    CHANGE_TYPE,
    HISTORY_ROW,
    KPI,
    KPI_GROUP,
    LEAD_CURRENT,
    LINE_KEY,
    COMMIT_VERSION,
)
from leadlake.session import get_shuffle_partitions
from leadlake.sources.layout import get_sort_partitions
from leadlake.sources.scratch import materialize

# The KPI grain that groups whole leads by their current status.
LEAD_STATUS = "lead_status"
# The line-level grains, each mapped to its number of grouping columns.
_LINE_GRAINS = {"total": 0, "country": 1, "month": 2, "status": 3}
_VERSION_RANGE_COLUMNS = ("valid_from_version", "valid_to_version")
# Target number of history events to sort per task.
TASK_EVENTS = 1_000_000
# Above this many changes, filtering to the affected leads is likely to shuffle all lines.
FEW_CHANGES = 100_000
_TRACKED_COLUMNS = {"status": "Status", "agent": "AssignedAgent"}


def lead_changes(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the change feed of the current leads table."""
    leads = build_current_leads(
        _snapshot_events_at_lead_commits(_build_affected_event_states(lines, feed)),
        by=[COMMIT_VERSION],
    )
    return _derive_changes_from_states(
        leads, ["LeadID"], LEAD_CURRENT.names, F.isnotnull("TotalCalls")
    )


def history_changes(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the change feed of both histories, including rows whose end date changed.

    A single sort finds each event's predecessor before and after the commit. An interval changes
    only where the two differ, so unchanged intervals are never built or compared.
    """
    commits = feed.groupBy(F.col("InvoiceNo").alias("LeadID")).agg(
        _collect_sorted_versions().alias("commits")
    )
    states = _build_affected_event_states(lines, feed).select(
        "LeadID",
        F.col("StockCode").alias("EventSeq"),
        F.col("InvoiceDate").alias("start_date"),
        *_TRACKED_COLUMNS.values(),
        *_VERSION_RANGE_COLUMNS,
    )
    # A sentinel row after each lead's events represents the open end of its last interval.
    sentinels = commits.withColumns(
        {
            "is_closer": F.lit(True),
            _VERSION_RANGE_COLUMNS[0]: F.lit(INITIAL_STATE_VERSION),
        }
    )
    rows = states.join(commits, "LeadID").unionByName(
        sentinels, allowMissingColumns=True
    )
    (valid_from, valid_to), version = map(F.col, _VERSION_RANGE_COLUMNS), F.col(
        COMMIT_VERSION
    )
    commits_in_range = F.filter(
        "commits", lambda v: (v >= valid_from) & (v <= F.coalesce(valid_to, v))
    )
    materialized = materialize(
        rows.withColumn("commits", commits_in_range), "event-states"
    )
    event_count = materialized.agg(F.sum(F.size("commits"))).first()[0] or 0
    num_partitions = max(
        event_count // TASK_EVENTS + 1,
        min(get_shuffle_partitions(feed.sparkSession), event_count // 10_000),
    )

    validity_flags = {
        "held": valid_from < version,
        "holds": ~valid_to.eqNullSafe(version),
    }
    events = materialized.withColumn(COMMIT_VERSION, F.explode("commits")).withColumns(
        validity_flags
    )
    event = F.struct(
        COMMIT_VERSION, "EventSeq", "start_date", *_TRACKED_COLUMNS.values()
    )
    ordered = in_order(
        events, "LeadID", [COMMIT_VERSION, "is_closer", "start_date", "EventSeq"]
    )
    windowed = ordered.spread(num_partitions).with_columns(
        old=last_before(F.when(F.col("held"), event)),
        new=last_before(F.when(F.col("holds"), event)),
    )

    def get_predecessor(side: str, validity_col: str) -> Column:
        return F.when(
            F.col(validity_col) & (F.col(side)[COMMIT_VERSION] == version), F.col(side)
        )

    old = get_predecessor("old", "held")
    new = get_predecessor("new", "holds")
    changed_rows = windowed.rows().where(~old.eqNullSafe(new))
    predecessors = F.posexplode(F.array(old, new)).alias("is_new", "event")
    intervals = changed_rows.select(
        "LeadID", F.col("start_date").alias("end_date"), predecessors
    )
    return _compute_interval_changes(
        intervals.where(F.isnotnull("event")).select("*", "event.*")
    )


def _compute_interval_changes(intervals: DataFrame) -> DataFrame:
    """Diff the old and new candidate ``intervals`` to produce the change feed of both histories."""
    attributes = F.struct("start_date", "end_date", *_TRACKED_COLUMNS.values())
    pairs = intervals.groupBy("LeadID", "EventSeq", COMMIT_VERSION).agg(
        F.max(F.when(F.col("is_new") == 0, attributes)).alias("old"),
        F.max(F.when(F.col("is_new") == 1, attributes)).alias("new"),
    )

    def build_image(side: str, history_name: str) -> Column:
        interval = F.col(side)
        values = {
            "history": F.lit(history_name),
            "tracked_value": interval[_TRACKED_COLUMNS[history_name]],
            "start_date": interval["start_date"],
            "end_date": interval["end_date"],
            "is_last": interval["end_date"].isNull(),
        }
        columns = [
            values.get(name, F.col(name)).alias(name) for name in HISTORY_ROW.names
        ]
        return F.when(interval.isNotNull(), F.struct(*columns)).alias(side)

    image_pairs = F.array(
        *[
            F.struct(build_image("old", name), build_image("new", name))
            for name in _TRACKED_COLUMNS
        ]
    )
    images = explode_change_images(F.col("old"), F.col("new"))
    changes = pairs.select(COMMIT_VERSION, F.inline(image_pairs)).select(
        COMMIT_VERSION, images
    )
    return changes.where(F.col(COMMIT_VERSION) > INITIAL_STATE_VERSION).select(
        "row.*", CHANGE_TYPE, COMMIT_VERSION
    )


def performance_changes(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the change feed of the performance table.

    A change to one lead's score can shift every other lead's rank. Only the distinct scores of
    each version are sorted. Scores are based on line counts, so their cardinality is at most about
    the square root of the number of lines. Each lead state includes its previous state and looks
    up both ranks, so the per-lead, per-commit rows are never shuffled.
    """
    (commits,) = feed.agg(_collect_sorted_versions()).first()
    versions = F.lit(commits).cast("array<bigint>")
    states = materialize(_build_lead_states(lines, feed), "lead-states")
    score = F.col("new.EngagementScore").alias("score")
    score_counts = expand_to_snapshots(
        states.dropna(subset="new").groupBy(score, *_VERSION_RANGE_COLUMNS).count(),
        versions,
    )
    rank_window = Window.partitionBy(COMMIT_VERSION).orderBy(F.desc("score"))
    score_ranks = score_counts.groupBy(COMMIT_VERSION, "score").agg(
        (F.sum(F.sum("count")).over(rank_window) - F.sum("count") + 1)
        .cast("int")
        .alias("rank"),
        F.row_number().over(rank_window).alias("dense_rank"),
    )
    score_ranks = materialize(
        score_ranks.withColumnRenamed(COMMIT_VERSION, "ranked_at"), "rank-levels"
    )

    # Writing the feed sorts each partition by version, with up to two images per lead and commit.
    max_images = 2 * len(commits) * states.where(F.isnull("valid_to_version")).count()
    repartitioned = states.repartitionByRange(
        get_sort_partitions(feed.sparkSession, max_images), "LeadID"
    )
    snapshots = expand_to_snapshots(
        repartitioned.sortWithinPartitions("LeadID"), versions
    )
    old = F.when(
        F.col(COMMIT_VERSION) == F.col(_VERSION_RANGE_COLUMNS[0]), F.col("old")
    ).otherwise(F.col("new"))
    pairs = snapshots.where(F.col(COMMIT_VERSION) > INITIAL_STATE_VERSION).withColumn(
        "old", old
    )
    for side, version_col in (("old", PREVIOUS_VERSION), ("new", COMMIT_VERSION)):
        state = F.col(side)
        join_condition = [
            F.col(version_col) == F.col("ranked_at"),
            state["EngagementScore"] == F.col("score"),
        ]
        row = F.when(
            state.isNotNull(), F.struct("LeadID", f"{side}.*", "rank", "dense_rank")
        )
        pairs = (
            pairs.join(score_ranks, join_condition, "left")
            .withColumn(side, row)
            .select(pairs.columns)
        )
    changes = pairs.select(
        COMMIT_VERSION, explode_change_images(F.col("old"), F.col("new"))
    )
    return changes.select("row.*", CHANGE_TYPE, COMMIT_VERSION)


def _build_lead_states(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each lead's scored row per version range as ``new``, and its previous row as ``old``.

    The row is null while the lead has no lines.
    """
    if feed.count() > FEW_CHANGES:
        events = _build_all_event_states(lines.select(*EVENT_INPUT_COLUMNS), feed)
        leads = build_current_leads(
            _snapshot_events_at_lead_commits(events), by=[COMMIT_VERSION]
        )
    else:
        initial_leads = build_current_leads(build_lead_events(lines)).withColumn(
            COMMIT_VERSION, F.lit(INITIAL_STATE_VERSION)
        )
        affected_leads = build_current_leads(
            _snapshot_events_at_lead_commits(_build_affected_event_states(lines, feed)),
            by=[COMMIT_VERSION],
        )
        leads = initial_leads.unionByName(
            affected_leads.where(F.col(COMMIT_VERSION) > INITIAL_STATE_VERSION)
        )
    scored = with_engagement_score(leads)
    lead_window = Window.partitionBy("LeadID").orderBy(COMMIT_VERSION)
    row = F.when(
        F.isnotnull("TotalCalls"),
        F.struct(*scored.drop("LeadID", COMMIT_VERSION).columns),
    )
    return scored.select(
        "LeadID",
        F.lag(row).over(lead_window).alias("old"),
        row.alias("new"),
        F.col(COMMIT_VERSION).alias("valid_from_version"),
        F.lead(COMMIT_VERSION).over(lead_window).alias("valid_to_version"),
    )


def compute_kpi_totals(lines: DataFrame) -> DataFrame:
    """Compute line counts, lead counts and revenue at each rollup grain and by lead status."""
    events = build_lead_events(lines).withColumn("revenue", line_revenue())
    leads = aggregate_events(events, sums=["Calls", "revenue"])
    by_status = leads.groupBy(F.lit(LEAD_STATUS).alias("grain"), "Status").agg(
        F.sum("Calls").alias("line_count"),
        F.count("*").alias("leads"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    totals = build_revenue_rollup(lines).unionByName(
        by_status, allowMissingColumns=True
    )
    return totals.where(F.col("line_count") > 0)


def compute_kpi_changes(
    totals: DataFrame, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute the change feed of ``totals`` incrementally, using only the affected leads.

    ``totals`` must be the result of ``compute_kpi_totals(lines)``. A row version is added to its
    groups when it becomes valid and subtracted when it expires. A lead counts toward a group for
    as long as it has at least one line in that group.
    """
    group_columns = KPI_GROUP.names
    sums = ["Calls", "revenue"]
    events = _build_affected_event_states(
        lines, feed, "Country", "UnitPrice"
    ).withColumns(
        {"month_start": month_start("InvoiceDate"), "revenue": line_revenue()}
    )
    event_columns = [
        "LeadID",
        "StockCode",
        "InvoiceDate",
        "AssignedAgent",
        *group_columns[1:],
        *_VERSION_RANGE_COLUMNS,
        *sums,
    ]
    events = materialize(events.select(event_columns), "event-states")
    next_version = F.lead(COMMIT_VERSION).over(
        Window.partitionBy("LeadID").orderBy(COMMIT_VERSION)
    )
    by_lead = (
        aggregate_events(
            _snapshot_events_at_lead_commits(events, sums), [COMMIT_VERSION], sums=sums
        )
        .withColumns({"grain": F.lit(LEAD_STATUS), "valid_to_version": next_version})
        .withColumnRenamed(COMMIT_VERSION, "valid_from_version")
    )
    range_totals = events.groupBy(
        "LeadID", *group_columns[1:], *_VERSION_RANGE_COLUMNS
    ).agg(*[F.sum(s).alias(s) for s in sums])
    by_line = range_totals.select(
        "LeadID",
        *_VERSION_RANGE_COLUMNS,
        *sums,
        F.inline(F.array(*map(_build_grain_key, _LINE_GRAINS))),
    )

    bounds = F.posexplode(F.array(*_VERSION_RANGE_COLUMNS)).alias(
        "ends", COMMIT_VERSION
    )
    boundary_rows = by_line.unionByName(by_lead, allowMissingColumns=True).select(
        "*", bounds
    )
    sign = 1 - 2 * F.col("ends")
    by_commit = boundary_rows.dropna(subset=COMMIT_VERSION).groupBy(
        *group_columns, "LeadID", COMMIT_VERSION
    )
    per_lead_deltas = by_commit.agg(
        F.sum(sign * F.col("Calls")).alias("line_count"),
        money_sum(
            F.when(sign > 0, F.col("revenue")).otherwise(-F.col("revenue"))
        ).alias("revenue"),
    )
    running_line_count = F.sum("line_count").over(
        Window.partitionBy(*group_columns, "LeadID").orderBy(COMMIT_VERSION)
    )
    lead_count_delta = (running_line_count > 0).cast("long") - (
        running_line_count > F.col("line_count")
    ).cast("long")
    deltas = per_lead_deltas.withColumn("leads", lead_count_delta).where(
        F.col(COMMIT_VERSION) > INITIAL_STATE_VERSION
    )

    initial_totals = totals.withColumn(COMMIT_VERSION, F.lit(INITIAL_STATE_VERSION))
    cumulative_window = Window.partitionBy(*group_columns).orderBy(COMMIT_VERSION)
    running_totals = [
        F.sum(F.sum(name)).over(cumulative_window).alias(name)
        for name in KPI.names[len(group_columns) :]
    ]
    states = (
        deltas.drop("LeadID")
        .unionByName(initial_totals)
        .groupBy(*group_columns, COMMIT_VERSION)
        .agg(*running_totals)
    )
    return _derive_changes_from_states(
        states, group_columns, KPI.names, F.col("line_count") > 0
    )


def _collect_sorted_versions() -> Column:
    return F.sort_array(F.collect_set(COMMIT_VERSION))


def _build_grain_key(name: str) -> Column:
    """Build a line's grouping key for a grain, with nulls in the columns it does not group by."""
    dimensions = enumerate(KPI_GROUP.names[1:])
    key_columns = [
        F.when(F.lit(i < _LINE_GRAINS[name]), F.col(dim)).alias(dim)
        for i, dim in dimensions
    ]
    return F.struct(F.lit(name).alias("grain"), *key_columns)


def _build_affected_event_states(
    lines: DataFrame, feed: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return all event states for the leads in ``feed``, each with its valid version range."""
    affected_lines = filter_by_keys(
        lines.select(*EVENT_INPUT_COLUMNS, *extra_columns), feed.select("InvoiceNo")
    )
    return _build_all_event_states(affected_lines, feed)


def _build_all_event_states(lines: DataFrame, feed: DataFrame) -> DataFrame:
    states = build_row_versions(lines, feed, LINE_KEY)
    return build_lead_events(
        states.fillna({"valid_from_version": INITIAL_STATE_VERSION})
    )


def _snapshot_events_at_lead_commits(
    events: DataFrame, sums: Sequence[str] = ("Calls", "Chats")
) -> DataFrame:
    """Aggregate events per lead and version range, then explode to the lead's commits in range."""
    range_totals = aggregate_events(events, _VERSION_RANGE_COLUMNS, sums=sums)
    lead_window, (valid_from, valid_to) = Window.partitionBy("LeadID"), map(
        F.col, _VERSION_RANGE_COLUMNS
    )
    commits = F.array_union(
        *[F.collect_set(bound).over(lead_window) for bound in (valid_from, valid_to)]
    )
    commits_in_range = F.filter(
        "commits", lambda v: (v >= valid_from) & (v <= F.coalesce(valid_to, v))
    )
    snapshots = range_totals.withColumn("commits", commits).withColumn(
        COMMIT_VERSION, F.explode(commits_in_range)
    )
    # Null out a range's values at its closing commit so that a deleted lead leaves a tombstone.
    is_valid = ~valid_to.eqNullSafe(F.col(COMMIT_VERSION))
    value_columns = ["InvoiceDate", "StockCode", "Status", "AssignedAgent", *sums]
    return snapshots.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in value_columns}
    )


def _derive_changes_from_states(
    states: DataFrame, keys: Sequence[str], columns: Sequence[str], is_present: Column
) -> DataFrame:
    """Derive a change feed from each key's state at every version where it may have changed."""
    row = F.when(is_present, F.struct(*columns))
    key_window = Window.partitionBy(*keys).orderBy(COMMIT_VERSION)
    pairs = states.select(
        COMMIT_VERSION, F.lag(row).over(key_window).alias("old"), row.alias("new")
    )
    changes = pairs.select(
        COMMIT_VERSION, explode_change_images(F.col("old"), F.col("new"))
    )
    return changes.where(F.col(COMMIT_VERSION) > INITIAL_STATE_VERSION).select(
        "row.*", CHANGE_TYPE, COMMIT_VERSION
    )
