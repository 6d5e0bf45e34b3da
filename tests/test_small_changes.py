"""Small incremental updates read, sort and write few rows, and match a full rebuild."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from leadlake.jobs import gold, repairs, silver
from leadlake.operators import restitching
from leadlake.operators.changes import as_inserts, add_commit_metadata
from leadlake.operators.cleaning import cast_to_string
from leadlake.operators.merge import measured
from leadlake.plans import gold as plans
from leadlake.schemas import LATE_LINE, LINE, LINE_COLUMNS, LINE_KEY
from leadlake.session import default_settings
from leadlake.sources.layout import SMALL_BYTES_SETTING
from leadlake.streaming.replica import Replica
from tests.compare import to_multiset
from tests.tables import at, create_df

LINE_COUNT = 60_000
NOW = at("2025-06-01")
NEW_LINE = ("HOT", "new", None, 9, NOW, 1.0, 7, None)


@pytest.fixture(scope="module")
def lines(spark):
    """Generate lines ten minutes apart. One hot lead has a third; other leads have two each."""
    return spark.range(LINE_COUNT).selectExpr(
        "if(id % 3 = 0, 'HOT', string(100000 + id div 3 * 7919 % 20000)) AS InvoiceNo",
        "string(id) AS StockCode",
        "string(NULL) AS Description",
        "int(id % 11) AS Quantity",
        "timestampadd(MINUTE, 10 * id, TIMESTAMP_NTZ'2024-01-01') AS InvoiceDate",
        "1d AS UnitPrice",
        "id % 5 AS CustomerID",
        "string(NULL) AS Country",
    )


@contextmanager
def writing_at_most(lake, rows):
    existing_files = set(Path(lake.root).rglob("*.parquet"))
    yield
    new_files = set(Path(lake.root).rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= rows


@contextmanager
def sorting_at_most(rows):
    with mock.patch.object(
        restitching, "in_order", wraps=restitching.in_order
    ) as in_order_spy:
        yield
    assert 0 < max(call.args[0].count() for call in in_order_spy.call_args_list) <= rows


def assert_same_rows(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .collect()
        == []
    )


def assert_histories_match_lines(lake, lines_df):
    with gold.both_histories(lake, plans.build_lead_events(lines_df)) as histories:
        for table, expected_df in histories.items():
            assert_same_rows(table.read(), expected_df)


def test_batch_jobs_update_hot_lead_incrementally(spark, lake, lines, cut_keys):
    lake.silver.overwrite(lines)
    gold.refresh_gold_from_silver(lake, rerank=False)
    with writing_at_most(lake, 10), sorting_at_most(50):
        lake.silver.commit(as_inserts(create_df(spark, LINE, [NEW_LINE])))
        gold.refresh_gold_from_silver(lake, rerank=False)
    assert (
        lake.lead_current.read().where("LeadID = 'HOT'").first().TotalCalls
        == LINE_COUNT // 3 + 1
    )

    late_rows = [("HOT", "late", None, 1, at("2024-03-03 03:03"), 1.0, 2, None, NOW)]
    with writing_at_most(lake, 4), sorting_at_most(50):
        repairs.merge_late_lines(lake, create_df(spark, LATE_LINE, late_rows))
    assert_histories_match_lines(
        lake, lines.union(create_df(spark, LINE, [NEW_LINE, late_rows[0][:-1]]))
    )


def test_unverified_history_is_fully_repaired_only_once(spark, lake, lines, cut_keys):
    history_df = plans.build_lead_history(
        plans.build_event_intervals(plans.build_lead_events(lines)), plans.STATUS_SPEC
    )
    lake.status_history.write(
        history_df.union(history_df.where("LeadID = 'HOT' AND EventSeq < '2'"))
    )
    first, second = (("HOT", code, *NEW_LINE[2:], NOW) for code in "ab")
    repairs.restitch_history(
        lake, create_df(spark, LATE_LINE, [first]), plans.STATUS_SPEC
    )
    with writing_at_most(lake, 3), sorting_at_most(2):
        repairs.restitch_history(
            lake, create_df(spark, LATE_LINE, [second]), plans.STATUS_SPEC
        )
    actual_df = lake.status_history.read().where("LeadID = 'HOT'")
    assert to_multiset(actual_df.groupBy("IsActive").count()) == to_multiset(
        [(False, LINE_COUNT // 3 + 1), (True, 1)]
    )


def test_streams_process_new_line_incrementally(spark, lake, run, lines):
    streams = "stream-current", "stream-sessions"
    lake.silver.overwrite(lines)
    for stream in streams:
        run(stream)
    with writing_at_most(lake, 10):
        lake.silver.commit(as_inserts(create_df(spark, LINE, [NEW_LINE])))
        for stream in streams:
            run(stream)
    rebuilt_df = plans.build_current_leads(plans.build_lead_events(lake.silver.read()))
    assert_same_rows(lake.lead_current.read(), rebuilt_df)


def test_refresh_after_merge_matches_full_rebuild(spark, lake, run, lines):
    lake.silver.overwrite(lines.where("length(StockCode) < 3"))
    run("refresh-gold")
    lake.silver.commit(as_inserts(create_df(spark, LINE, [NEW_LINE])))
    for command, expected_calls in (("merge-gold", 1), ("refresh-gold", 35)):
        run(command)
        assert (
            lake.lead_current.read().where("LeadID = 'HOT'").first().TotalCalls
            == expected_calls
        )
    assert_histories_match_lines(lake, lake.silver.read())


def test_lead_lookup_uses_predicate_pushdown(spark, lake, lines, tmp_path):
    cluster_like_conf = {
        SMALL_BYTES_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    replica = Replica(str(tmp_path / "replica"), lines.limit(0), LINE_KEY)
    with default_settings(spark, cluster_like_conf):
        lake.silver.overwrite(lines)
        replica.record(replica.narrow(lake.silver.feed.read()))
        raw_df = add_commit_metadata(
            as_inserts(cast_to_string(lines, LINE_COLUMNS)), 0, NOW
        )
        silver.apply_changes_to_balance(lake.bronze_balance, raw_df, position=1)
    files_df = (
        lake.silver.read().where("InvoiceNo = 'HOT'").selectExpr("input_file_name()")
    )
    assert files_df.distinct().count() >= 6

    keys_df = create_df(spark, "InvoiceNo string", [("100007",), ("119000",)])
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}), measured(
        keys_df
    ) as leads:
        balance_df = leads.rows_of(lake.bronze_balance.read())
        for df in (lake.silver.read(touched=leads), balance_df, replica.rows(leads)):
            assert len(df.collect()) == 4
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert "GreaterThanOrEqual(InvoiceNo,119000)" in scan.metadata().apply(
                "PushedFilters"
            )
            assert scan.metrics().apply("numOutputRows").value() < LINE_COUNT / 10


def test_key_ranges_tightly_cover_dense_and_sparse_keys(spark):
    invoices_df = spark.range(200_000).selectExpr(
        "concat('INV-', 500000 + id) AS InvoiceNo", "id"
    )
    changed_df = invoices_df.where("id >= 195000 OR id % 17000 = 3").select("InvoiceNo")
    with default_settings(spark, {SMALL_BYTES_SETTING: "0"}), measured(
        changed_df
    ) as leads:
        assert (
            leads.rows_of(invoices_df).count()
            == leads.near(invoices_df).count()
            == 5012
        )
        assert len(leads.ranges()) <= 32


@pytest.mark.parametrize(
    "names",
    [
        [],
        [
            None,
            "",
            " ",
            "a",
            "ab",
            "abc",
            "\uffff",
            "😀",
            "😀a",
            "x" * 999,
            "x" * 999 + "y",
        ],
        [chr(0x4E00 + offset) for offset in range(9000)],
    ],
    ids=["none", "odd", "too many prefixes"],
)
def test_key_ranges_cover_every_key(spark, names):
    keys_df = create_df(spark, "InvoiceNo string", [(name,) for name in names])
    with default_settings(spark, {SMALL_BYTES_SETTING: "-1"}), measured(
        keys_df
    ) as leads:
        assert leads.near(keys_df).count() == len(names) and len(leads.ranges()) <= 32
