"""Change feed audits: commit summaries, missing changes and late-arriving data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_days_between
from leadlake.functions.ordering import min_struct
from leadlake.operators.changes import (
    prepend_initial_state,
    get_data_columns,
    row_count_delta,
)
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.merge import filter_by_keys
from leadlake.schemas import (
    CHANGE,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    INSERT,
    LINE_KEY,
    POSTIMAGE,
    PREIMAGE,
    COMMIT_VERSION,
)


def summarize_commits(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each commit in ``feeds``: change counts, running row count and next version."""
    tagged_feeds = [
        feed.select(F.lit(name).alias("feed"), "InvoiceNo", *CHANGE.names)
        for name, feed in feeds.items()
    ]
    change_types = {
        "inserts": INSERT,
        "deletes": DELETE,
        "preimages": PREIMAGE,
        "postimages": POSTIMAGE,
    }
    changes = reduce(DataFrame.unionByName, tagged_feeds)
    commits = changes.groupBy("feed", COMMIT_VERSION).agg(
        F.max(COMMIT_TIMESTAMP).alias("committed_at"),
        *[
            F.count_if(F.col(CHANGE_TYPE) == change_type).alias(name)
            for name, change_type in change_types.items()
        ],
        F.count_distinct("InvoiceNo").alias("leads"),
        F.sum(row_count_delta()).alias("net_rows"),
    )
    running_window = Window.partitionBy("feed").orderBy(COMMIT_VERSION)
    return commits.withColumns(
        {
            "net_rows": F.sum("net_rows").over(running_window),
            "next_version": F.col(COMMIT_VERSION) + 1,
        }
    )


def count_column_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count updates per commit and column, and how many changed, populated or nulled the value.

    A commit that changes or nulls a column in every row suggests an upstream issue. Only updates
    with both a preimage and a postimage for the same key are counted.
    """
    value_cols = [name for name in get_data_columns(feed) if name not in keys]
    images = [
        F.max(F.when(F.col(CHANGE_TYPE) == change_type, F.struct(*value_cols))).alias(
            change_type
        )
        for change_type in (PREIMAGE, POSTIMAGE)
    ]
    image_rows = feed.where(F.col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE))
    updates = drop_null_keys(
        image_rows.groupBy(*keys, COMMIT_VERSION).agg(*images), PREIMAGE, POSTIMAGE
    )

    def count_changes(name: str) -> Column:
        old = F.col(PREIMAGE)[name]
        new = F.col(POSTIMAGE)[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("updates"),
            F.count_if(~old.eqNullSafe(new)).alias("changed"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )

    commits = updates.groupBy(COMMIT_VERSION).agg(
        F.array(*map(count_changes, value_cols)).alias("columns")
    )
    return commits.select(COMMIT_VERSION, F.inline("columns"))


def find_inconsistent_changes(
    initial: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find commits that conflict with a key's previous state, which indicates a missing change.

    ``missing_line`` removes a nonexistent row, ``stale_image`` removes values that differ from
    the stored ones, and ``silent_overwrite`` adds a row without removing the existing one.
    """
    changes = prepend_initial_state(filter_by_keys(initial, feed.select(*keys)), feed)
    images = [
        F.max(
            F.when(F.col(CHANGE_TYPE) == change_type, F.struct(*initial.columns))
        ).alias(change_type)
        for change_type in (INSERT, DELETE, PREIMAGE, POSTIMAGE)
    ]
    # Aggregating to one row per key and commit bounds the window partition size.
    previous_image = F.lag(F.coalesce(POSTIMAGE, INSERT))
    commits = (
        changes.groupBy(*keys, COMMIT_VERSION)
        .agg(*images)
        .withColumn(
            "prior",
            previous_image.over(Window.partitionBy(*keys).orderBy(COMMIT_VERSION)),
        )
    )
    prior = F.col("prior")
    removes_row = F.coalesce(DELETE, PREIMAGE).isNotNull()
    problem = (
        F.when(removes_row & prior.isNull(), "missing_line")
        .when((F.col(DELETE) != prior) | (F.col(PREIMAGE) != prior), "stale_image")
        .when(~removes_row & prior.isNotNull(), "silent_overwrite")
    )
    return drop_null_keys(
        commits.select(*keys, COMMIT_VERSION, problem.alias("problem")), "problem"
    )


def compute_arrival_lateness(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the arrival delay of each commit's new lines and count those that are out of order."""
    columns = [*LINE_KEY, "InvoiceDate"]
    inserts = feed.where(F.col(CHANGE_TYPE) == INSERT).select(
        *columns, COMMIT_VERSION, COMMIT_TIMESTAMP
    )
    # Stored lines have a null version, so they sort first per key and never count as arrivals.
    first_seen = (
        lines.select(columns)
        .unionByName(inserts, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(min_struct(COMMIT_VERSION, "InvoiceDate", COMMIT_TIMESTAMP).alias("first"))
        .select("InvoiceNo", "first.*")
    )
    dated = drop_null_keys(first_seen, "InvoiceDate")
    earlier_commits = (
        Window.partitionBy("InvoiceNo")
        .orderBy(COMMIT_VERSION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks = (
        dated.groupBy("InvoiceNo", COMMIT_VERSION)
        .agg(F.max("InvoiceDate").alias("newest"))
        .select(
            "InvoiceNo",
            COMMIT_VERSION,
            F.max("newest").over(earlier_commits).alias("known_until"),
        )
    )
    delay_days = calendar_days_between("InvoiceDate", COMMIT_TIMESTAMP)
    arrivals = dated.join(high_watermarks, ["InvoiceNo", COMMIT_VERSION])
    return arrivals.groupBy(COMMIT_VERSION).agg(
        F.count("*").alias("arrivals"),
        F.avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if(delay_days > 7).alias("over_7_days"),
        F.count_if(F.col("InvoiceDate") < F.col("known_until")).alias("out_of_order"),
    )
