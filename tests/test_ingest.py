"""Tests that ingestion never silently drops data. All input files are synthetic."""

import time
from datetime import date

import pytest

from leadlake.jobs.bronze import get_last_export_date
from leadlake.queries.inputs import table_path
from leadlake.schemas import LINE_COLUMNS
from leadlake.streaming import bronze
from tests.compare import to_multiset
from tests.tables import at, build_workbook

HEADER = ",".join(LINE_COLUMNS)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_csv_export(inbox, export_date, *lines):
    partition_dir = inbox / f"export_date={export_date}"
    partition_dir.mkdir(exist_ok=True)
    (partition_dir / "lines.csv").write_text("\n".join([HEADER, *lines, ""]))


@pytest.mark.parametrize(
    "command, lines, rejected",
    [
        ("ingest-workbooks", "bronze", "rejected_files"),
        ("stream-workbooks", "delivered_lines", "rejected_deliveries"),
    ],
)
def test_ingests_hidden_files_and_reports_empty_files(
    lake, run, inbox, command, lines, rejected
):
    names = ["plain.xlsx", "_q4.xlsx", ".dotted.XLSX"]
    for name in names:
        (inbox / name).write_bytes(build_workbook([[name]]))
    for name in ("empty.xlsx", "_SUCCESS"):
        (inbox / name).touch()
    for _ in range(2):
        run(command, inbox)
    assert to_multiset(lake.stores()[lines].read().select("InvoiceNo")) == to_multiset(
        zip(names)
    )
    rejected_df = lake.stores()[rejected].read().select("file_name", "verdict")
    assert rejected_df.collect() == [("empty.xlsx", "unreadable")]


def test_running_stream_discovers_hidden_file(lake, inbox, monkeypatch):
    monkeypatch.setattr(bronze, "NOTICE_SECONDS", 0.1)
    stream = bronze.append_workbooks(lake, str(inbox), every="1 second")
    (inbox / ".upload").write_bytes(build_workbook([["1"]]))
    (inbox / ".upload").rename(inbox / "_late.xlsx")
    deadline = time.monotonic() + 120
    while not lake.rejected_deliveries.exists() and time.monotonic() < deadline:
        stream.processAllAvailable()
    stream.stop()
    assert lake.delivered_lines.read().select("file_name").collect() == [
        ("_late.xlsx",)
    ]


def test_reports_row_with_extra_field_as_malformed(lake, run, inbox, caplog):
    malformed_line = "2,A,big, red,1,2025-01-01,2.5,7,Avel"
    write_csv_export(
        inbox, "2025-01-02", "1,A,small,1,2025-01-01,2.5,7,Avel", malformed_line
    )
    run("land-exports", inbox)
    assert lake.landed_exports.read().select("InvoiceNo").collect() == [("1",)]
    reported_row = (
        lake.malformed_rows.read().select("export_date", "malformed_record").first()
    )
    assert (reported_row[0], reported_row[1].strip()) == (
        date(2025, 1, 2),
        malformed_line,
    )
    assert "malformed_rows" in caplog.text


def test_daily_run_processes_every_export(lake, run, inbox):
    write_csv_export(
        inbox, "2025-07-05", "1,A,,1,7/4/25 9:30,2.5,7,Avel", "2,too short"
    )
    run("daily", inbox, "--date-format", "M/d/yy H:mm")
    assert lake.performance.read().first().LastUpdatedAt == at("2025-07-04 09:30")
    assert lake.malformed_rows.read().count() == 1

    (inbox / "export_date=2025-07-06").mkdir()
    with pytest.raises(FileNotFoundError, match="header"):
        run("daily", inbox)
    write_csv_export(inbox, "2025-07-06")
    run("daily", inbox)
    assert get_last_export_date(lake) == date(2025, 7, 6)
    assert lake.bronze.read().isEmpty() and lake.performance.read().isEmpty()


def test_rejects_feed_that_conflicts_with_existing_commits(lake, run, odd_dir):
    run("import-rows", "bronze", table_path(odd_dir, "sheet_rows"))
    with pytest.raises(ValueError, match="past version 0"):
        run("import-feed", "bronze", table_path(odd_dir, "bronze_changes"))
    assert lake.bronze.feed.versions() == [0]
