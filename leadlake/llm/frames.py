"""Materialize narrow document attribute tables and join them back, preserving other columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.session import default_settings
from leadlake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in shared scratch space and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def row_key() -> Column:
    """Return a hash key distinguishing rows with a duplicate or null ``doc_id`` by their text."""
    return F.xxhash64("doc_id", "text")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive`` builds from ``value``, evaluating ``value`` once per row."""
    temp_col = temp_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-``key`` ``aggregates`` to each row without forcing a key's rows into one task.

    Adaptive query execution splits a skewed key only if both sides are shuffled for the join.
    Joining on a copy of the key prevents Spark from reusing the aggregation's partitioning.
    """
    join_key = temp_column_name(df)
    aggregated_df = (
        df.groupBy(key).agg(F.first(key).alias(join_key), *aggregates).drop(key)
    )
    return df.join(aggregated_df, F.col(key) == F.col(join_key)).drop(join_key)


def join_doc_attributes(
    docs: DataFrame,
    attributes_df: DataFrame,
    how: str = "left",
    also_on: tuple[str, ...] = (),
) -> tuple[DataFrame, str]:
    """Join ``attributes_df`` as a single struct column on ``doc_id``, ``row_key`` and ``also_on``.

    Returns the joined DataFrame and the name of the struct column.
    """
    struct_col = temp_column_name(docs)
    join_keys = {
        "row_key": row_key(),
        **{key: F.col(key) for key in ("doc_id", *also_on)},
    }
    join_conditions = [
        value.eqNullSafe(F.col(struct_col)[key]) for key, value in join_keys.items()
    ]
    return (
        docs.join(
            attributes_df.select(F.struct("*").alias(struct_col)), join_conditions, how
        ),
        struct_col,
    )
