"""Tests for workbook ingestion. All files are synthetic, including the corrupt ones."""

from collections import defaultdict
from itertools import pairwise

import pytest

from leadlake.operators.cleaning import coerce_types
from leadlake.queries import bronze, gold, streams
from leadlake.schemas import LINE_TYPES
from leadlake.sources.workbooks import SheetLayout, read_workbooks
from tests.compare import to_multiset
from tests.tables import (
    at,
    build_xlsx_package,
    build_sheet_xml,
    build_workbook,
    write_tables,
)

NULL_ROW = (None,) * 8
HEADER = [
    " Invoice No ",
    "invoice_no",
    None,
    "",
    "Unit  Price",
    2025,
    "a",
    "b",
    "Notes",
]
SIMPLE_WORKBOOK = build_workbook(
    [
        (536365, "007", ' a "<b>"\n😀 ', 6, 45931.5, 2.55, 17850.0, "", "ignored"),
        (*NULL_ROW, "only a note"),
        NULL_ROW,
        (None, None, None, None, 45931.999999, None, None, None),
        ("C1", None, None, 45931.5, "45931.5", None, None, None),
        ("C1", None, None, None, 1e20, None, None, None),
    ],
    HEADER,
)
SIMPLE_ROWS = [
    (
        2,
        "536365",
        "007",
        ' a "<b>"\n😀 ',
        "6",
        "2025-10-01 12:00:00",
        "2.55",
        "17850.0",
        "",
    ),
    (5, None, None, None, None, "2025-10-02 00:00:00", None, None, None),
    (6, "C1", None, None, "45931.5", "45931.5", None, None, None),
    (7, "C1", None, None, None, "1e+20", None, None, None),
]
# The second sheet has shared strings, rich text, escapes, a formula and cells without references.
COMPLEX_WORKBOOK = build_xlsx_package(
    {
        "Notes": build_sheet_xml([["skip"], ["me"]]),
        "Sheet1": '<row/><row><c t="s"><v>1</v></c><c t="s"><v>0</v></c><c s="3"/>'
        '<c t="str"><f>A2</f><v>ma_x0009_de</v></c><c r="H2"><v>1</v></c></row>',
    },
    "<si><t/></si><si><r><t>bo</t></r><r><rPr/><t>ld_x000D__xD83D__xde00__x005F_x0041_</t></r>"
    "<rPh><t>hint</t></rPh></si>",
)
COMPLEX_ROWS = [(2, "bold\r😀_x0041_", "", None, "ma\tde", None, None, None, "1")]
FILES = {
    "a b+%20.xlsx": (SIMPLE_WORKBOOK, "ok", SIMPLE_ROWS),
    "../_copy:é.gz": (SIMPLE_WORKBOOK, "ok", SIMPLE_ROWS),
    f"{'請求書' * 28}.xlsx": (COMPLEX_WORKBOOK, "ok", COMPLEX_ROWS),
    "bare.xlsx": (build_xlsx_package({"Sheet1": ""}), "ok", []),
    "renamed.xlsx": (
        build_xlsx_package({"sheet1": build_sheet_xml([["h"], ["x"]])}),
        "no_sheet",
        None,
    ),
    "cut.xlsx": (SIMPLE_WORKBOOK[:-30], "unreadable", None),
    "torn.xlsx": (
        build_xlsx_package({"Sheet1": build_sheet_xml([["h"], ["x"]]) + "<row>"}),
        "unreadable",
        None,
    ),
    "wide.xlsx": (
        build_xlsx_package({"Sheet1": '<row><c r="ZZZZZZZ1"/></row>'}),
        "unreadable",
        None,
    ),
    "empty.xlsx": (b"", "unreadable", None),
}
ALL_ROWS = [(name, *row) for name, (_, _, rows) in FILES.items() for row in rows or []]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    deliveries = [
        (name, at(f"2025-10-0{day}"), content)
        for day, (name, (content, _, _)) in enumerate(FILES.items(), 1)
    ]
    return write_tables(tmp_path_factory.mktemp("workbooks"), {"workbooks": deliveries})


@pytest.mark.parametrize(
    "query", [bronze.ingest_workbooks, streams.stream_bronze_ingest]
)
def test_reads_cells_verbatim_and_skips_invalid_files(spark, data_dir, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(ALL_ROWS)


def test_bronze_ingest_preserves_cell_values(spark, data_dir):
    assert to_multiset(bronze.bronze_ingest_job(spark, data_dir)) == to_multiset(
        row[2:] for row in ALL_ROWS
    )


def test_audit_reports_status_row_count_and_duplicates(spark, data_dir):
    duplicate_of = {"../_copy:é.gz": "a b+%20.xlsx"}
    assert to_multiset(bronze.workbook_delivery_audit(spark, data_dir)) == to_multiset(
        (
            name,
            len(content),
            status,
            None if rows is None else len(rows),
            duplicate_of.get(name),
        )
        for name, (content, status, rows) in FILES.items()
    )


def test_normalizes_headers_and_flags_collisions_per_file(spark, data_dir):
    columns = [
        (1, " Invoice No ", "Invoice_No", True),
        (2, "invoice_no", "invoice_no", True),
        (4, "", "", False),
        (5, "Unit  Price", "Unit__Price", False),
        *[
            (position, text, text, False)
            for position, text in enumerate(["2025", "a", "b", "Notes"], 6)
        ],
    ]
    expected = [(file, *column) for file in list(FILES)[:2] for column in columns]
    assert to_multiset(bronze.bronze_normalize_names(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("header", [True, False])
def test_reads_table_from_custom_start_cell(spark, tmp_path, header):
    rows = [["title"], ["x", "id", "day"], ["x", "7", 45658, "x"]]
    (tmp_path / "report.xlsx").write_bytes(
        build_xlsx_package({"Data": build_sheet_xml(rows)})
    )
    layout = SheetLayout(
        "Data", "B2", header, columns=("id", "day"), date_columns=("day",)
    )
    expected = [
        ("report.xlsx", 2, "id", "day"),
        ("report.xlsx", 3, "7", "2025-01-01 00:00:00"),
    ]
    assert read_workbooks(spark, str(tmp_path), layout).collect() == expected[header:]


@pytest.mark.parametrize(
    "mistake", [{"start": "A"}, {"start": "1A"}, {"columns": ("id",)}]
)
def test_invalid_layout_is_rejected_at_construction(mistake):
    with pytest.raises(ValueError):
        SheetLayout(**mistake)


def test_reads_all_rows_of_large_sheet(spark, tmp_path):
    rows = [(str(i), "é" * (i % 50)) for i in range(25_000)]
    (tmp_path / "long.xlsx").write_bytes(build_workbook(rows))
    assert to_multiset(
        read_workbooks(spark, str(tmp_path)).select("InvoiceNo", "StockCode")
    ) == to_multiset(rows)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_full_rebuild_matches_python_reference(spark, request, cut_keys, tables):
    folder = request.getfixturevalue(tables)
    times_by_lead = defaultdict(lambda: defaultdict(list))
    for row in coerce_types(
        bronze.ingest_workbooks(spark, folder), LINE_TYPES
    ).collect():
        if row.InvoiceNo is not None:
            times_by_lead[row.InvoiceNo][row.StockCode] += filter(
                None, [row.InvoiceDate]
            )
    scores = [2 * len(events) for events in times_by_lead.values()]
    expected = []
    for lead, events in times_by_lead.items():
        event_times = sorted(
            max(timestamps) for timestamps in events.values() if timestamps
        )
        breaches = sum((b.date() - a.date()).days > 2 for a, b in pairwise(event_times))
        higher_scores = [score for score in scores if score > 2 * len(events)]
        ranks = len(higher_scores) + 1, len(set(higher_scores)) + 1
        expected.append(
            (lead, max(event_times, default=None), 2 * len(events), *ranks, breaches)
        )
    assert to_multiset(gold.full_rebuild_job(spark, folder)) == to_multiset(expected)
