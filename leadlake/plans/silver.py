"""Silver layer: cast Bronze strings to their types and deduplicate by invoice and product.

The three builders differ only in their input rows and deduplication precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.changes import ADDED_VERSION, filter_upserts
from leadlake.operators.cleaning import coerce_types, deduplicate, drop_null_keys
from leadlake.operators.copies import COPY_COUNT
from leadlake.schemas import LINE_COLUMNS, LINE_KEY, LINE_TYPES, COMMIT_VERSION

# Date formats found in manually entered sheets. Parsing them is opt-in.
LOCAL_DATE_FORMATS = ("M/d/yy H:mm", "dd.MM.yyyy HH:mm")


def parse_raw_lines(
    raw: DataFrame, *extra_cols: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null ``InvoiceNo``, cast line columns and pass through ``extra_cols``."""
    valid_rows = drop_null_keys(raw.select(*LINE_COLUMNS, *extra_cols), "InvoiceNo")
    return coerce_types(valid_rows, LINE_TYPES, date_formats)


def _deduplicate_lines(
    raw: DataFrame,
    date_formats: Sequence[str],
    *order_cols: str,
    joined_on: Sequence[str] = ()
) -> DataFrame:
    typed = parse_raw_lines(raw, *order_cols, date_formats=date_formats)
    deduplicated = deduplicate(typed, LINE_KEY, [*order_cols, "InvoiceDate"], joined_on)
    return deduplicated.select(*LINE_COLUMNS)


def build_silver_from_snapshot(
    bronze: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build Silver from the current Bronze snapshot, keeping the latest ``InvoiceDate`` per key."""
    return _deduplicate_lines(bronze, date_formats)


def build_silver_from_feed(
    bronze_feed: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build Silver from the Bronze feed, ignoring deletes and keeping the latest commit per key."""
    return _deduplicate_lines(filter_upserts(bronze_feed), date_formats, COMMIT_VERSION)


def build_silver_from_net_counts(
    net_counts: DataFrame,
    date_formats: Sequence[str] = (),
    joined_on: Sequence[str] = (),
) -> DataFrame:
    """Build Silver from rows with a positive net count, keeping the last one added per key.

    Deleting that row therefore promotes the next latest. See ``deduplicate`` for ``joined_on``.
    """
    live_rows = net_counts.where(F.col(COPY_COUNT) > 0)
    return _deduplicate_lines(
        live_rows, date_formats, ADDED_VERSION, joined_on=joined_on
    )
