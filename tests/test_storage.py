"""Tests for table storage, progress markers, change feeds, CSV exports and scratch space."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from leadlake.operators.changes import apply_changes
from leadlake.operators.merge import Touched
from leadlake.schemas import (
    DELETE,
    INSERT,
    INT,
    POSTIMAGE,
    PREIMAGE,
    STRING,
    build_schema,
)
from leadlake.session import default_settings
from leadlake.sources import layout
from leadlake.sources.exports import (
    filter_malformed,
    read_exports,
    filter_well_formed,
    write_exports,
)
from leadlake.sources.feeds import ChangeFeed, TrackedTable
from leadlake.sources.scratch import create_scratch_folder
from leadlake.sources.tables import ProgressMarker, Table
from tests.compare import to_multiset
from tests.crashes import CRASH_MESSAGE, crash_after
from tests.tables import at, create_df

ROW_SCHEMA = build_schema(key=STRING, value=INT)


def create_keys_df(spark, *keys):
    return create_df(spark, "key string", [(key,) for key in keys])


def inject_failure(df):
    """Return a DataFrame that fails partway through evaluation, simulating a cluster failure."""
    return df.repartition(3).where(
        F.assert_true(F.col("key") != "b", CRASH_MESSAGE).isNull()
    )


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), ROW_SCHEMA)
    assert not table.exists() and table.read().collect() == []
    table.write(create_df(spark, ROW_SCHEMA, [("a", 1)]), position=4)
    table.write(table.read().withColumn("value", F.col("value") + 1))
    assert table.read().collect() == [("a", 2)]
    assert table.position() == 4
    assert [Path(path).name for path in table.superseded()] == ["000000-full-4"]


def test_appends_are_incremental_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "COMPACT_AFTER", 4)
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    df = create_df(spark, ROW_SCHEMA, [("a", 1)])
    for position in range(4):
        table.append(df, position)
    assert table.read().count() == 4 and table.superseded() == []
    table.append(df, position=99, compact=lambda combined_df: combined_df.distinct())
    assert (table.read().count(), table.position()) == (1, 99)
    assert len(table.superseded()) == 4


def test_table_sized_appends_do_not_trigger_immediate_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    df = create_df(spark, ROW_SCHEMA, [("a", 1)])
    with default_settings(spark, {layout.SMALL_BYTES_SETTING: "0"}):
        for _ in range(4):
            table.append(df)
        assert table.superseded() == []
        for _ in range(4):
            table.append(df)
    assert table.read().count() == 8 and table.superseded()


def test_patches_replace_rows_by_key_and_compact_when_large(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    large_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "int(id) + 10 AS value"
    )
    table.write(large_df)
    with default_settings(spark, {layout.SMALL_BYTES_SETTING: "0"}):
        table.upsert(
            create_df(spark, ROW_SCHEMA, [("1", 1), (None, 1), (None, 2), ("new", 1)])
        )
        table.replace(
            create_keys_df(spark, "2", "new"),
            create_df(spark, ROW_SCHEMA, [("1", 2)]),
            position=7,
        )
        assert to_multiset(table.read().where("value < 13")) == to_multiset(
            [("0", 10), ("1", 2), (None, 1), (None, 2)]
        )
        assert not table.is_plain() and table.superseded() == []
        table.upsert(large_df)
    assert table.is_plain() and (table.read().count(), table.position()) == (20_002, 7)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    table.write(create_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2)]))
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        table.write(inject_failure(table.read()), position=9)
    assert (
        to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
        and table.position() == 0
    )
    table.write(create_df(spark, ROW_SCHEMA, [("c", 3)]))
    assert table.read().collect() == [("c", 3)]


def test_write_rejects_missing_schema_column(spark, tmp_path):
    with pytest.raises(Exception, match="value"):
        Table(spark, str(tmp_path), ROW_SCHEMA).write(
            create_df(spark, "key string", [("a",)])
        )
    with pytest.raises(Exception, match="value"):
        TrackedTable(spark, str(tmp_path), ROW_SCHEMA).overwrite(
            create_df(spark, "key string", [("a",)])
        )


def test_external_data_is_read_but_never_modified(spark, tmp_path):
    source = tmp_path / "existing"
    create_df(spark, ROW_SCHEMA, [("a", 1)]).write.parquet(str(source))
    files = sorted(source.iterdir())
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA)
    table.adopt(str(source))
    table.write(table.read().union(table.read()))
    assert table.read().count() == 2
    assert sorted(source.iterdir()) == files
    assert str(source) not in table.superseded()


def test_progress_marker_is_monotonic(spark, tmp_path):
    marker = ProgressMarker(spark, str(tmp_path / "marker"))
    assert (marker.exists(), marker.value()) == (False, 0)
    for value in (0, 10, 9, 10):
        marker.advance(value)
    assert (marker.exists(), marker.value()) == (True, 10)


def test_feed_skips_published_commits_and_scans_only_requested_versions(
    spark, tmp_path
):
    feed = ChangeFeed(spark, str(tmp_path), ROW_SCHEMA)
    commits = [
        ("a", version, INSERT, version, at("2025-01-01")) for version in (1, 2, 10)
    ]
    feed.append(create_df(spark, feed.schema, commits[:2]))
    feed.append(create_df(spark, feed.schema, commits))
    assert to_multiset(feed.read()) == to_multiset(commits)
    for path in tmp_path.glob("_commit_version=[12]/*.parquet"):
        path.write_text("damaged for the test")
    assert to_multiset(feed.read(3)) == to_multiset(commits[2:])
    assert feed.read(11).collect() == []


def test_feed_rejects_new_changes_with_stale_or_null_version(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path), ROW_SCHEMA)
    timestamp = at("2025-01-01")
    feed.append(create_df(spark, feed.schema, [("a", 1, INSERT, 2, timestamp)]))
    for version, expected_error in (
        (2, "past version 2"),
        (1, "past version 1"),
        (None, "null"),
    ):
        changes = [("b", 1, INSERT, version, timestamp), ("c", 1, INSERT, 3, timestamp)]
        with pytest.raises(ValueError, match=expected_error):
            feed.append(create_df(spark, feed.schema, changes))
    with pytest.raises(ValueError, match="past version 2"):
        feed.commit(create_df(spark, feed.schema, changes), 2)
    assert feed.versions() == [2]


def test_table_and_consumers_do_not_read_expired_commits(spark, tmp_path):
    table = TrackedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    snapshots = [
        [],
        [("a", 1), ("b", 1)],
        [("a", 2), ("c", 1)],
        [("a", 3), ("c", 1)],
        [("a", 3)],
    ]
    for snapshot in snapshots[1:]:
        table.replace(
            Touched(create_keys_df(spark, *"abc")),
            create_df(spark, ROW_SCHEMA, snapshot),
        )
    for cutoff_version in (1, 2, 2):
        table.feed.expire(cutoff_version)
    assert len(table.superseded()) == 4
    for path in (
        file
        for old_dir in table.superseded()
        for file in Path(old_dir).glob("*.parquet")
    ):
        path.write_text("damaged for the test")
    compacted = [("a", 3, INSERT, 2), ("b", 1, DELETE, 1), ("c", 1, INSERT, 1)]
    assert to_multiset(table.feed.read(0, 2).drop("_commit_timestamp")) == to_multiset(
        compacted
    )
    for start_version, snapshot in enumerate(snapshots):
        replayed_df = apply_changes(
            create_df(spark, ROW_SCHEMA, snapshot),
            table.feed.read(start_version),
            ["key"],
        )
        assert replayed_df.collect() == snapshots[-1]
    assert table.read().collect() == snapshots[-1] and table.feed.next_version() == 4
    with pytest.raises(ValueError, match="expired"):
        table.read(version=1)


def test_tracked_table_records_each_write_in_change_feed(spark, tmp_path):
    table = TrackedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.overwrite(create_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    table.overwrite(create_df(spark, ROW_SCHEMA, [("a", 1), ("b", None), (None, 3)]))
    table.replace(
        Touched(create_keys_df(spark, None, "c")),
        create_df(spark, ROW_SCHEMA, [("c", 4)]),
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", None), ("c", 4)])
    update_changes = [("b", 2, PREIMAGE, 1), ("b", None, POSTIMAGE, 1)]
    replace_changes = [(None, 3, DELETE, 2), ("c", 4, INSERT, 2)]
    assert to_multiset(table.feed.read(1).drop("_commit_timestamp")) == to_multiset(
        update_changes + replace_changes
    )
    table.compact()
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", None), ("c", 4)])
    assert to_multiset(table.read(version=0)) == to_multiset(
        [("a", 1), ("b", 2), (None, 3)]
    )


def test_incremental_write_after_interrupted_overwrite_keeps_table_and_feed_consistent(
    spark, tmp_path
):
    table = TrackedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.overwrite(create_df(spark, ROW_SCHEMA, [("a", 1)]))
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(1):
        table.overwrite(create_df(spark, ROW_SCHEMA, [("b", 2)]))
    table.replace(
        Touched(create_keys_df(spark, "c")), create_df(spark, ROW_SCHEMA, [("c", 3)])
    )
    snapshot_df, changes_df = table.with_feed()
    assert to_multiset(snapshot_df) == to_multiset([("b", 2), ("c", 3)])
    assert to_multiset(snapshot_df) == to_multiset(
        apply_changes(snapshot_df.limit(0), changes_df, ["key"])
    )


def test_rows_are_visible_only_after_commit_is_published(spark, tmp_path):
    table = TrackedTable(spark, str(tmp_path), ROW_SCHEMA)
    table.overwrite(create_df(spark, ROW_SCHEMA, [("a", 1)]))
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(1):
        table.overwrite(create_df(spark, ROW_SCHEMA, [("lost", 2)]))
    assert table.read().collect() == [("a", 1)]
    table.overwrite(
        create_df(spark, ROW_SCHEMA, [("a", 1), ("a", 1)]), at=at("2025-03-09 02:30")
    )
    assert table.feed.read(1).collect() == [("a", 1, INSERT, 1, at("2025-03-09 02:30"))]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_imported_commits_are_applied_even_if_import_is_interrupted(
    spark, tmp_path, keys
):
    table = TrackedTable(spark, str(tmp_path), ROW_SCHEMA, keys)
    table.overwrite(create_df(spark, ROW_SCHEMA, [("a", 1)]))
    commits = [
        ("b", 2, INSERT, 3, at("2025-01-01")),
        ("a", 1, DELETE, 5, at("2025-01-02")),
    ]
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE), crash_after(1):
        table.apply(create_df(spark, table.feed.schema, commits))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    table.apply(create_df(spark, table.feed.schema, commits))
    assert table.read().collect() == [("b", 2)]


def test_export_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NULL",
        "007",
        " a ",
        "a,b",
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "\\N",
        "#",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "\r",
        '"\n"',
        "\t",
        "\x00",
        "\ufeffé😀",
        "first",
        "x" * 50_000,
    ]
    texts += ["\n\x00", '\x00"', '"\x00\x00,']
    rows = list(itertools.product(texts, texts, [date(2025, 1, 1), date(2025, 1, 2)]))
    original_df = create_df(
        spark, "first string, second string, export_date date", rows
    )
    write_exports(original_df, str(tmp_path / "csv"), rows_per_file=100)
    actual_df = filter_well_formed(
        read_exports(spark, str(tmp_path / "csv"), original_df.schema)
    )
    assert to_multiset(actual_df) == to_multiset(rows)


def test_export_files_can_have_different_line_endings(spark, tmp_path):
    lines = [
        "first,second",
        "a,b",
        '"",',
        '"x\r\ny","x\r\ny"',
        '"x\ny",""',
        "1,2,3",
        "4",
        "",
    ]
    for name, line_ending in (("unix", "\n"), ("win dows", "\r\n"), ("mac", "\r")):
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
    df = read_exports(spark, str(tmp_path), build_schema(first=STRING, second=STRING))
    expected = [("a", "b"), ("", None), ("x\r\ny", "x\r\ny"), ("x\ny", "")]
    assert to_multiset(filter_well_formed(df)) == to_multiset(expected * 3)
    malformed_records = [
        row.malformed_record.strip() for row in filter_malformed(df).collect()
    ]
    assert sorted(malformed_records) == ["1,2,3"] * 3 + ["4"] * 3


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
