"""Strict parsers for raw strings. Invalid values become null instead of raising an error.

Spark's casts accept values that are invalid in an export (``'1d'``, ``'NaN'``, ``'2025'``) and
depend on ANSI mode, so each parser validates the format first. Leading and trailing ASCII
whitespace is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\s*{pattern}\s*\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse a decimal number without an exponent, truncating toward zero: ``'-2.7'`` gives -2."""
    int_part = F.regexp_extract(text, _full_match_pattern(r"([+-]?\d+)(?:\.\d*)?"), 1)
    is_fraction = text.rlike(_full_match_pattern(r"[+-]?\.\d+"))
    return F.coalesce(
        int_part.try_cast(data_type), F.when(is_fraction, F.lit(0).cast(data_type))
    )


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    is_number = text.rlike(
        _full_match_pattern(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")
    )
    number = F.when(is_number, text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date with optional time and offset to UTC, falling back to ``formats`` in order.

    ``formats`` are Spark datetime patterns without a time zone, such as ``dd.MM.yyyy HH:mm``.
    """
    # Spark's cast only accepts an offset if the time includes seconds.
    with_seconds = F.regexp_replace(text, r"([ T]\d\d:\d\d)([Z+-])", "$1:00$2")
    iso = F.when(
        text.rlike(_full_match_pattern(f"{_DATE}(?:{_TIME})?")),
        text.try_cast("timestamp_ntz"),
    ).when(
        text.rlike(_full_match_pattern(_DATE + _TIME + _OFFSET)),
        _to_utc_timestamp(with_seconds.try_cast("timestamp_ltz")),
    )
    utc_text = F.concat(F.btrim(text, F.lit(" \t\n\v\f\r")), F.lit("Z"))
    fallbacks = [
        _to_utc_timestamp(F.try_to_timestamp(utc_text, F.lit(f"{fmt}X")))
        for fmt in formats
    ]
    return F.coalesce(iso, *fallbacks)


def _to_utc_timestamp(instant: Column) -> Column:
    """Convert ``instant`` to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.when(F.year(utc_timestamp).between(1, 9999), utc_timestamp)


def parse_as(
    text: Column, data_type: DataType, timestamp_formats: Sequence[str] = ()
) -> Column:
    """Parse ``text`` using the parser for ``data_type``."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text, timestamp_formats)
    raise ValueError(f"there is no parser for {data_type.simpleString()}")
