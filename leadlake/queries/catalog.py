"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from leadlake.queries import (
    bronze,
    corrections,
    estimates,
    feeds,
    gold,
    lifecycle,
    repairs,
    reports,
    silver,
    sla,
    streams,
)

_JOB_MODULES = bronze, silver, feeds, gold, repairs, corrections
_REPORT_MODULES = lifecycle, reports, sla, estimates


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions of ``modules`` in definition order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name."""
    return get_public_functions(*_JOB_MODULES, *_REPORT_MODULES, streams)
