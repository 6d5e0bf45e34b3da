"""Clean raw data: normalize column names, coerce types, drop null keys and deduplicate."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from leadlake.functions.ordering import max_struct
from leadlake.functions.parsing import parse_as
from leadlake.operators.merge import null_safe_partition_exprs


def normalize_header(header: Column) -> Column:
    """Apply the ``normalize_column_names`` rules to headers stored as column values."""
    return F.translate(F.regexp_replace(header, r"(?U)\A\s+|\s+\z", ""), " ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim each column name and replace inner spaces with underscores, preserving case."""
    names = ["_".join(name.strip().split(" ")) for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        raw for raw, name in zip(df.columns, names) if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"these columns would share a name: {collisions}")
    return df.toDF(*names)


def cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` as nullable strings, so a typed source can be ingested with raw ones."""
    return df.select([F.col(name).cast("string") for name in columns])


def coerce_types(
    df: DataFrame, types: Mapping[str, DataType], timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the string columns named in ``types``. Invalid values become null; rows are kept."""
    return df.withColumns(
        {
            name: parse_as(F.col(name), dtype, timestamp_formats)
            for name, dtype in types.items()
        }
    )


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Empty strings are not treated as null."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    joined_on: Sequence[str] = (),
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, then by the other columns from left to right.

    All columns are compared, so the result does not depend on partitioning. Null keys form a group.
    If ``df`` was just joined on the keys, pass them as ``joined_on`` to avoid another shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys, *null_safe_partition_exprs(joined_on))
    deduplicated = grouped.agg(max_struct(*order_by, *tiebreakers).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(df.columns)
