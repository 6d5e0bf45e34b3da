"""Change data capture (CDC): read change feeds, derive them from snapshots and apply them.

A feed has a table's columns followed by ``_change_type``, ``_commit_version`` and
``_commit_timestamp``. In a keyed feed the latest change for a key determines its current row. In a
keyless feed each change adds or removes one copy of a whole row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import timestamp_literal
from leadlake.functions.ordering import max_struct
from leadlake.operators.copies import COPY_COUNT, restore_copies
from leadlake.operators.merge import (
    null_safe_partition_exprs,
    replace_keys,
    validate_unique_keys,
    filter_by_keys,
)
from leadlake.schemas import (
    CHANGE,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    COMMIT_VERSION,
)

ADDED_VERSION = "_added_in"
# The version of a table's state before its first commit.
INITIAL_STATE_VERSION = -1
PREVIOUS_VERSION = "_previous_version"


def get_data_columns(feed: DataFrame) -> list[str]:
    """Return the column names of ``feed``, excluding change metadata."""
    return [name for name in feed.columns if name not in CHANGE.names]


def is_upsert() -> Column:
    """Return a predicate that matches inserts and update post-images."""
    return F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def row_count_delta() -> Column:
    """Return a change's effect on the row count: 1, -1, or 0 for an unknown change type."""
    return (
        F.when(is_upsert(), 1)
        .when(F.col(CHANGE_TYPE).isin(DELETE, PREIMAGE), -1)
        .otherwise(0)
    )


def read_changes(
    feed: DataFrame, starting_version: int = 0, ending_version: int | None = None
) -> DataFrame:
    """Return the changes in an inclusive range of commit versions. The range may be empty."""
    changes = feed.where(F.col(COMMIT_VERSION) >= starting_version)
    return (
        changes
        if ending_version is None
        else changes.where(F.col(COMMIT_VERSION) <= ending_version)
    )


def filter_upserts(feed: DataFrame) -> DataFrame:
    """Keep only inserts and update post-images."""
    return feed.where(is_upsert())


def drop_change_metadata(feed: DataFrame) -> DataFrame:
    """Drop the change metadata columns."""
    return feed.select(get_data_columns(feed))


def next_version(feed: DataFrame, previous: int = 0) -> DataFrame:
    """Return one row with the next version to consume, or ``previous`` if ``feed`` is empty."""
    return feed.agg(
        F.coalesce(F.max(COMMIT_VERSION) + 1, F.lit(previous)).alias("next_version")
    )


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an insert."""
    return df.withColumn(CHANGE_TYPE, F.lit(INSERT))


def as_deletes(df: DataFrame) -> DataFrame:
    """Mark every row as a delete."""
    return df.withColumn(CHANGE_TYPE, F.lit(DELETE))


def as_initial_state(df: DataFrame) -> DataFrame:
    """Mark every row as an insert with a null version, which sorts before every commit."""
    return as_inserts(df).withColumn(COMMIT_VERSION, F.lit(None).cast("long"))


def add_commit_metadata(
    changes: DataFrame, version: int, timestamp: datetime
) -> DataFrame:
    """Add the commit version and commit timestamp columns."""
    return changes.withColumns(
        {
            COMMIT_VERSION: F.lit(version).cast("long"),
            COMMIT_TIMESTAMP: timestamp_literal(timestamp),
        }
    )


def explode_change_images(old_row: Column, new_row: Column) -> Column:
    """Return a generator expression that diffs two structs into ``row`` and ``_change_type``.

    A null struct represents a missing row. Equal structs produce no output.
    """

    def build_image(row: Column, change_type: str) -> Column:
        return F.struct(row.alias("row"), F.lit(change_type).alias(CHANGE_TYPE))

    images = (
        F.when(old_row.isNull(), F.array(build_image(new_row, INSERT)))
        .when(new_row.isNull(), F.array(build_image(old_row, DELETE)))
        .otherwise(
            F.array(build_image(old_row, PREIMAGE), build_image(new_row, POSTIMAGE))
        )
    )
    return F.inline(F.when(~old_row.eqNullSafe(new_row), images))


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the minimal diff from ``old_df`` to ``new_df`` as rows with a ``_change_type``.

    With ``keys``, which must be unique on both sides, a changed row produces a pre-image and a
    post-image. Without them the tables are compared as multisets, giving only inserts and deletes.
    """
    if not keys:
        signed_counts = old_df.withColumn(COPY_COUNT, F.lit(-1)).unionByName(
            new_df.withColumn(COPY_COUNT, F.lit(1))
        )
        return _aggregate_net_changes(signed_counts)

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.struct(*new_df.columns).alias(side), *keys).toDF(
            side, *[f"_{side}_{name}" for name in keys]
        )

    join_condition = [
        F.col(f"_old_{name}").eqNullSafe(F.col(f"_new_{name}")) for name in keys
    ]
    joined = pack_rows(old_df, "old").join(
        pack_rows(new_df, "new"), join_condition, "full"
    )
    return joined.select(explode_change_images(F.col("old"), F.col("new"))).select(
        "row.*", CHANGE_TYPE
    )


def compute_repair_changes(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that reconcile ``actual`` with ``expected``.

    Each mismatched key gets an insert of its expected row, or a delete if it has none. Keys must
    be unique in ``expected``, but ``actual`` may contain duplicates.
    """
    row = F.struct(*expected.columns)
    combined = actual.select(*keys, row.alias("_old")).unionByName(
        expected.select(*keys, row.alias("_new")), allowMissingColumns=True
    )
    old_row, new_row = F.max("_old"), F.max("_new")
    compared = combined.groupBy(*keys).agg(
        F.coalesce(new_row, old_row).alias("_row"),
        F.when(new_row.isNull(), DELETE).otherwise(INSERT).alias(CHANGE_TYPE),
        (old_row.eqNullSafe(new_row) & (F.count("_old") == 1)).alias("_agree"),
    )
    return compared.where(~F.col("_agree")).select("_row.*", CHANGE_TYPE)


def _aggregate_net_changes(signed_counts: DataFrame) -> DataFrame:
    """Sum the signed ``COPY_COUNT`` of identical rows and emit the net inserts and deletes."""
    columns = [name for name in signed_counts.columns if name != COPY_COUNT]
    net_counts = signed_counts.groupBy(columns).agg(F.sum(COPY_COUNT).alias(COPY_COUNT))
    change_type = F.when(F.col(COPY_COUNT) > 0, INSERT).otherwise(DELETE)
    return restore_copies(
        net_counts.withColumns(
            {CHANGE_TYPE: change_type, COPY_COUNT: F.abs(COPY_COUNT)}
        )
    )


def capture_daily_changes(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Derive a keyless change feed from full snapshots, one per date in ``date_col``.

    All dates are compared in one shuffle: each row counts +1 in its own commit and -1 in the next.
    Only the distinct dates are collected to the driver, at most one value per calendar day.
    """
    dates = snapshots.agg(
        F.sort_array(F.collect_set(F.col(date_col).cast("string")))
    ).first()[0]
    date_array = F.lit(dates).cast("array<date>")
    version = F.array_position(date_array, F.col(date_col)) - 1
    deltas = F.array(
        F.struct(version.alias(COMMIT_VERSION), F.lit(1).alias(COPY_COUNT)),
        F.struct((version + 1).alias(COMMIT_VERSION), F.lit(-1).alias(COPY_COUNT)),
    )
    columns = [name for name in snapshots.columns if name != date_col]
    signed_counts = snapshots.select(*columns, F.inline(deltas)).where(
        F.col(COMMIT_VERSION) < len(dates)
    )
    committed_at = F.get(date_array, F.col(COMMIT_VERSION).cast("int")).cast(
        "timestamp_ntz"
    )
    changes = _aggregate_net_changes(signed_counts)
    return changes.select(
        *columns, CHANGE_TYPE, COMMIT_VERSION, committed_at.alias(COMMIT_TIMESTAMP)
    )


def get_latest_changes(
    feed: DataFrame, keys: Sequence[str], joined_on: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key, breaking ties within a version by change type.

    Post-images take precedence over inserts, and both over deletes and pre-images, because an
    overwrite deletes and inserts a key in one commit. Duplicates and row order have no effect.
    Include ``_commit_version`` in ``keys`` to get the outcome of each commit. If the feed was just
    joined on the keys, pass them as ``joined_on`` to avoid another shuffle.
    """
    type_priority = (
        F.when(F.col(CHANGE_TYPE) == POSTIMAGE, 2).when(is_upsert(), 1).otherwise(0)
    )
    precedence = F.struct(COMMIT_VERSION, type_priority).alias("_precedence")
    non_key_cols = [name for name in feed.columns if name not in keys]
    grouped = feed.groupBy(*keys, *null_safe_partition_exprs(joined_on))
    latest = grouped.agg(max_struct(precedence, *non_key_cols).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(feed.columns)


def replay_feed(
    feed: DataFrame, keys: Sequence[str] = (), joined_on: Sequence[str] = ()
) -> DataFrame:
    """Rebuild a table by replaying a keyed or keyless feed from an empty state."""
    if keys:
        latest = get_latest_changes(feed.drop(COMMIT_TIMESTAMP), keys, joined_on)
        return drop_change_metadata(filter_upserts(latest))
    return restore_copies(net_copies(to_signed_counts(feed)).drop(ADDED_VERSION))


def prepend_initial_state(initial_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Project ``feed`` to the columns of ``initial_df`` and add those rows as its initial state."""
    initial_inserts = as_initial_state(initial_df)
    return initial_inserts.unionByName(feed.select(initial_inserts.columns))


def apply_changes(
    target: DataFrame, feed: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply the updates, inserts and deletes of a keyed or keyless feed to ``target``.

    Only the columns of ``target`` are kept, so pruning them first reduces the shuffle size.
    """
    if not keys:
        return replay_feed(prepend_initial_state(target, feed))
    upserts = replay_feed(
        feed.select(*target.columns, CHANGE_TYPE, COMMIT_VERSION), keys
    )
    return replace_keys(target, feed.select(*keys), upserts)


def apply_patches(
    target: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all rows of each patched key with the rows from its latest patch version.

    Unlike ``apply_changes``, this can leave multiple rows per key.
    """
    key_aliases = [f"_patched_{name}" for name in keys]
    latest_versions = (
        patches.groupBy(*keys).agg(F.max(COMMIT_VERSION)).toDF(*key_aliases, "_newest")
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in zip(keys, key_aliases)
    ]
    is_superseded = ~F.col(COMMIT_VERSION).eqNullSafe(F.col("_newest"))
    candidates = prepend_initial_state(target, filter_upserts(patches))
    return candidates.join(
        latest_versions, [*join_condition, is_superseded], "left_anti"
    ).select(target.columns)


def squash_commits(
    target: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Squash ``feed`` into one minimal commit with the same effect on ``target``.

    Only keys in the feed are compared. The commit uses the feed's latest version and timestamp.
    """
    old_df = filter_by_keys(target, feed.select(*keys))
    commit_metadata = [
        feed.agg(F.max(name)).scalar().alias(name)
        for name in (COMMIT_VERSION, COMMIT_TIMESTAMP)
    ]
    return capture_changes(old_df, replay_feed(feed, keys), keys).select(
        "*", *commit_metadata
    )


def validate_no_conflicting_changes(feed: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if differing rows share a key, version and change type."""
    validate_unique_keys(
        feed.drop(COMMIT_TIMESTAMP).distinct(), [*keys, COMMIT_VERSION, CHANGE_TYPE]
    )


def build_row_versions(
    initial_df: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's versions with ``valid_from_version`` and exclusive ``valid_to_version``.

    Rows of ``initial_df`` have a null start version, and current rows have a null end version.
    Changes are deduplicated first, so the window processes at most one row per key and commit.
    """
    changes = feed.select(*initial_df.columns, CHANGE_TYPE, COMMIT_VERSION)
    row_versions = as_initial_state(initial_df).unionByName(
        get_latest_changes(changes, [*keys, COMMIT_VERSION])
    )
    intervals = row_versions.withColumn(
        "valid_to_version",
        F.lead(COMMIT_VERSION).over(Window.partitionBy(*keys).orderBy(COMMIT_VERSION)),
    )
    return filter_upserts(intervals).select(
        *initial_df.columns,
        F.col(COMMIT_VERSION).alias("valid_from_version"),
        "valid_to_version",
    )


def expand_to_snapshots(row_versions: DataFrame, commit_versions: Column) -> DataFrame:
    """Expand the ``build_row_versions`` output into one snapshot per commit version.

    ``commit_versions`` must be ascending. The initial state is included as
    ``INITIAL_STATE_VERSION``. ``PREVIOUS_VERSION`` holds the version of the preceding snapshot.
    """
    all_versions = F.array_prepend(commit_versions, INITIAL_STATE_VERSION)

    def pair_with_previous(current: Column, index: Column) -> Column:
        return F.struct(
            current.alias(COMMIT_VERSION),
            F.get(all_versions, index - 1).alias(PREVIOUS_VERSION),
        )

    valid_from = F.col("valid_from_version")
    valid_to = F.col("valid_to_version")
    version = F.col(COMMIT_VERSION)
    is_valid = (valid_from.isNull() | (valid_from <= version)) & (
        valid_to.isNull() | (version < valid_to)
    )
    return row_versions.select(
        "*", F.inline(F.transform(all_versions, pair_with_previous))
    ).where(is_valid)


def to_signed_counts(feed: DataFrame) -> DataFrame:
    """Convert a keyless feed to rows with a signed ``COPY_COUNT`` and an ``ADDED_VERSION``."""
    added_version = F.when(is_upsert(), F.col(COMMIT_VERSION))
    return feed.select(
        *get_data_columns(feed),
        row_count_delta().alias(COPY_COUNT),
        added_version.alias(ADDED_VERSION),
    )


def net_copies(entries: DataFrame, joined_on: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row with its net ``COPY_COUNT`` and latest ``ADDED_VERSION``.

    The output is also valid input, so a feed can be aggregated incrementally and in any order.
    If ``entries`` was just joined, pass the join keys as ``joined_on`` to avoid another shuffle.
    """
    columns = entries.drop(COPY_COUNT, ADDED_VERSION).columns
    agg_exprs = F.sum(COPY_COUNT).alias(COPY_COUNT), F.max(ADDED_VERSION).alias(
        ADDED_VERSION
    )
    net_counts = entries.groupBy(*columns, *null_safe_partition_exprs(joined_on)).agg(
        *agg_exprs
    )
    return net_counts.select(*columns, COPY_COUNT, ADDED_VERSION)
