"""Tests for type coercion, column naming and deduplication. Malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leadlake.operators.cleaning import (
    coerce_types,
    deduplicate,
    normalize_column_names,
    normalize_header,
    drop_null_keys,
)
from leadlake.plans.silver import LOCAL_DATE_FORMATS
from leadlake.queries.bronze import bronze_land_raw
from leadlake.queries.inputs import read_table
from leadlake.schemas import INT, LINE_TYPES, LONG, RAW_LINE, STRING, TIMESTAMP
from leadlake.session import default_settings
from tests.compare import to_multiset
from tests.tables import at, create_df


def assert_parses(spark, data_type, valid: dict, invalid: list, formats=()):
    expected = valid | dict.fromkeys([None, "", " ", *invalid])
    raw_df = create_df(
        spark, "text string, value string", [(text, text) for text in expected]
    )
    assert (
        dict(coerce_types(raw_df, {"value": data_type}, formats).collect()) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_truncates_fractions(spark, ansi):
    valid = {"7": 7, "+7": 7, "17.0": 17, "-2.7": -2, "5.": 5, "-.9": 0, "\t007\r\n": 7}
    valid |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "1." + "9" * 50: 1,
    }
    invalid = [
        ".",
        "-",
        "1e3",
        "1,200",
        "1 2",
        "６",
        "\u00a07",
        "7\u2028",
        "0x10",
        "2147483648",
    ]
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(spark, INT, valid, invalid)
        assert_parses(
            spark, LONG, {"9007199254740993.0": 2**53 + 1}, ["9223372036854775808"]
        )


def test_double_parsing_accepts_exponents_and_rejects_non_finite_values(spark):
    valid = {"2.50": 2.5, " -3. ": -3.0, ".5": 0.5, "9.65E+00": 9.65, "1e-3": 0.001}
    assert_parses(
        spark,
        DoubleType(),
        valid,
        ["2,5", "1d", "1f", "NaN", "Infinity", "1e999", "e3"],
    )


def test_parses_iso_timestamps_as_utc(spark):
    valid = {
        "2025-07-04": at("2025-07-04"),
        " 2025-03-09 02:30\n": at("2025-03-09 02:30"),
        "2025-07-04T09:30:15.1234567": at("2025-07-04 09:30:15.123456"),
        "2025-07-04T09:30:00.000Z": at("2025-07-04 09:30"),
        "2025-07-04T01:30+02:00": at("2025-07-03 23:30"),
        "2025-07-04 09:30:00-0430": at("2025-07-04 14:00"),
    }
    invalid = [
        "2025",
        "2025-7-4",
        "2025-02-30",
        "0000-01-01",
        "2025-07-04 24:00",
        "7/4/25 9:30",
    ]
    invalid += ["2025-07-04 09:30:00 CET", "9999-12-31T23:00-05:00", "now"]
    assert_parses(spark, TIMESTAMP, valid, invalid)


def test_local_date_formats_are_opt_in(spark):
    valid = {
        "3/9/25 2:30": at("2025-03-09 02:30"),
        " 12/31/99 23:59 ": at("2099-12-31 23:59"),
        "04.07.2025 09:30": at("2025-07-04 09:30"),
    }
    assert_parses(
        spark, TIMESTAMP, valid, ["2/30/25 9:15", "4.7.2025 09:30"], LOCAL_DATE_FORMATS
    )


def test_unsupported_type_raises(spark):
    with pytest.raises(ValueError, match="no parser"):
        coerce_types(create_df(spark, "value string", []), {"value": STRING})


def test_typed_rows_round_trip_through_raw_strings(spark, odd_dir):
    raw_df = bronze_land_raw(spark, odd_dir)
    assert raw_df.schema == RAW_LINE
    original_df = read_table(spark, odd_dir, "late_lines").drop("arrived_at")
    assert to_multiset(coerce_types(raw_df, LINE_TYPES)) == to_multiset(original_df)


def test_normalizes_column_names_and_header_values_consistently(spark):
    names = {
        " Invoice No\t": "Invoice_No",
        "Unit  Price": "Unit__Price",
        "\u00a0a.b\n": "a.b",
    }
    assert normalize_column_names(
        spark.range(1).select(*["id"] * 3).toDF(*names)
    ).columns == [*names.values()]
    headers = create_df(spark, "raw string", [(name,) for name in names])
    assert (
        dict(headers.select("raw", normalize_header(F.col("raw"))).collect()) == names
    )


def test_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="share a name"):
        normalize_column_names(
            spark.range(1).select("id", "id").toDF("Unit Price", "unit_price")
        )


def test_only_null_keys_are_dropped(spark):
    df = create_df(spark, "key string, other int", [(None, 1), ("", None), ("a", 2)])
    assert to_multiset(drop_null_keys(df, "key")) == to_multiset([("", None), ("a", 2)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_deterministic_and_groups_null_keys(spark, partitions):
    rows = [
        ("x", None, 1),
        (None, None, 2),
        ("a", None, 2),
        ("a", None, 2),
        ("z", "k", None),
    ]
    df = create_df(spark, "note string, key string, version int", rows).repartition(
        partitions
    )
    assert to_multiset(deduplicate(df, ["key"], ["version"])) == to_multiset(
        [("a", None, 2), ("z", "k", None)]
    )
