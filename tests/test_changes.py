"""Test capturing and applying change data feeds."""

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadlake.operators import changes
from leadlake.operators.merge import validate_unique_keys, upsert
from leadlake.schemas import DELETE, INSERT, POSTIMAGE, PREIMAGE
from tests.compare import to_multiset
from tests.tables import create_df
from tests.test_sequences import fast_settings

ROW_SCHEMA = "key string, value int"
FEED_SCHEMA = f"{ROW_SCHEMA}, _change_type string, _commit_version bigint"
keys = st.sampled_from([None, "", "a", "A", "a ", "b", "c"])
values = st.none() | st.integers(0, 2)


def as_commit(diff_df):
    return changes.add_commit_metadata(diff_df, 1, datetime(2025, 1, 1))


@fast_settings
@given(st.dictionaries(keys, values), st.dictionaries(keys, values))
def test_keyed_diff_is_minimal_and_reproduces_new_table(spark, before, after):
    old_df = create_df(spark, ROW_SCHEMA, before.items())
    new_df = create_df(spark, ROW_SCHEMA, after.items())
    diff_df = changes.capture_changes(old_df, new_df, ["key"])
    assert diff_df.count() == len(before.items() ^ after.items())
    assert to_multiset(
        changes.apply_changes(old_df, as_commit(diff_df), ["key"])
    ) == to_multiset(after.items())


@fast_settings
@given(st.lists(st.tuples(keys, values)), st.lists(st.tuples(keys, values)))
def test_keyless_diff_counts_duplicates_and_reproduces_new_table(spark, before, after):
    old_df = create_df(spark, ROW_SCHEMA, before)
    new_df = create_df(spark, ROW_SCHEMA, after)
    diff_df = changes.capture_changes(old_df, new_df)
    assert (
        diff_df.count()
        == (
            (to_multiset(before) - to_multiset(after))
            + (to_multiset(after) - to_multiset(before))
        ).total()
    )
    assert to_multiset(
        changes.apply_changes(old_df, as_commit(diff_df))
    ) == to_multiset(after)


def test_apply_changes_resolves_by_latest_version_then_change_type(spark):
    target_df = create_df(
        spark, ROW_SCHEMA, [(key, 0) for key in ("kept", "overwritten", "moved", None)]
    )
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        [
            ("overwritten", 1, INSERT, 3),
            ("overwritten", 9, DELETE, 3),
            ("moved", 0, PREIMAGE, 2),
            ("arrived", None, POSTIMAGE, 2),
            ("arrived", 9, INSERT, 2),
            (None, 9, POSTIMAGE, 1),
            (None, 9, DELETE, 4),
        ],
    )
    result_df = changes.apply_changes(target_df, feed_df, ["key"])
    assert to_multiset(result_df) == to_multiset(
        [("kept", 0), ("overwritten", 1), ("arrived", None)]
    )
    assert to_multiset(
        changes.apply_changes(result_df, feed_df.union(feed_df), ["key"])
    ) == to_multiset(result_df)


def test_validation_accepts_duplicates_and_rejects_conflicting_changes(spark):
    valid_rows = [(None, 1, INSERT, 1), (None, 1, INSERT, 1), (None, 2, INSERT, 2)]
    changes.validate_no_conflicting_changes(
        create_df(spark, FEED_SCHEMA, valid_rows), ["key"]
    )
    with pytest.raises(ValueError, match="compete"):
        changes.validate_no_conflicting_changes(
            create_df(spark, FEED_SCHEMA, [*valid_rows, (None, None, INSERT, 2)]),
            ["key"],
        )


def test_next_version_advances_past_deletes_and_is_unchanged_for_empty_range(spark):
    feed_df = create_df(spark, FEED_SCHEMA, [("a", 1, INSERT, 2), ("a", 1, DELETE, 5)])
    assert changes.next_version(feed_df).first() == (6,)
    assert changes.next_version(
        changes.read_changes(feed_df, 9), previous=9
    ).first() == (9,)


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    target_df = create_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2), (None, 3)])
    source_df = create_df(spark, ROW_SCHEMA, [("a", None), ("c", 4), (None, 5)])
    expected = [("a", None), ("b", 2), ("c", 4), (None, 3), (None, 5)]
    assert to_multiset(upsert(target_df, source_df, ["key"])) == to_multiset(expected)
    with pytest.raises(ValueError, match="'key': 'a'"):
        validate_unique_keys(source_df.union(target_df.limit(1)), ["key"])
