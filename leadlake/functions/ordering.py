"""Expressions for selecting one row per group using a total ordering.

Structs compare field by field, with nulls first and strings by code point. Unlike a ranking window,
a struct aggregate allows partial aggregation before the shuffle, regardless of group size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_struct(*columns: Column | str) -> Column:
    """Return the maximum struct of ``columns`` in a group."""
    return F.max(F.struct(*columns))


def min_struct(*columns: Column | str) -> Column:
    """Return the minimum struct of ``columns`` in a group."""
    return F.min(F.struct(*columns))


def nulls_last(column: str) -> tuple[Column, Column]:
    """Return two sort keys that order ``column`` ascending with nulls last."""
    return F.isnull(column), F.col(column)
