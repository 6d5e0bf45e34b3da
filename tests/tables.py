"""Builders for small test input tables. All values are synthetic, including the malformed ones."""

import io
import itertools
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlake.queries.inputs import TABLE_SCHEMAS, table_path
from leadlake.schemas import DELETE, INSERT, LINE_COLUMNS, POSTIMAGE, PREIMAGE


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it requires no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_package(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML and the shared strings XML."""
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    relationships = [
        (f"r{i}", "worksheet", f"worksheets/part{i}.xml") for i in range(len(sheets))
    ]
    relationships.append(("strings", "sharedStrings", "/xl/strings.xml"))
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheet_entries}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for i, rows_xml in enumerate(sheets.values()):
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"worksheets/part{i}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), text)
    return buffer.getvalue()


def build_sheet_xml(rows) -> str:
    """Serialize rows to XML from cell A1, using inline strings and numeric cells and omitting None."""

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number: int, row) -> str:
        cells = "".join(
            build_cell_xml(f"{letter}{row_number}", v)
            for letter, v in zip("ABCDEFGHIJKL", row)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return "".join(
        build_row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
    )


def build_workbook(rows, header=LINE_COLUMNS) -> bytes:
    return build_xlsx_package({"Sheet1": build_sheet_xml([header, *rows])})


# One hot key accounts for a third of the rows; several IDs differ only in case, whitespace or a leading zero.
_LEAD_IDS = ["HOT"] * 9 + [
    "",
    "7",
    "07",
    "7 ",
    "C7",
    "c7",
    "é",
    "😀",
    "～",
    *"ABDEFGHIJ",
]
_STOCK_CODES = [
    None,
    "",
    "a",
    "B",
    "10",
    "9",
    "Ø",
    "😀",
    "～",
    *(f"P{i}" for i in range(14)),
]
_TEXTS = [None, "", " ", "NULL", 'a "b", c', "line\nbreak", "back\\slash", " padded "]
_COUNTRIES = [None, "", "Avel", "avel", "Avel "]
# Covers ties, a gap of exactly 48 hours, reporting date boundaries and both DST transitions.
_TIMESTAMPS = [
    None,
    *map(
        at,
        ["2024-03-10 02:30", "2024-08-31 23:59:59.999999", "2024-09-01", "2024-09-03"],
    ),
    *map(
        at,
        [
            "2024-09-05 00:00:00.000001",
            "2024-10-01",
            "2024-11-03 01:30",
            "2024-11-05 01:30",
        ],
    ),
    *map(
        at, ["2024-12-29 23:59", "2024-12-30", "2025-01-02 08:00", "2025-03-09 02:30"]
    ),
    *map(at, ["2025-06-01", "2025-09-01"]),
]
_TYPED_VALUES = [
    _TEXTS,
    [None, -3, 0, 1, 5, 6, 40, 2**31 - 1, -(2**31)],
    _TIMESTAMPS,
    [None, 0.0, -2.5, 1.005, 0.00005, 3.99995, 1e14, 1e300],
    [None, None, -7, -6, 0, 1, 2, 3, 4, 2**62],
    _COUNTRIES,
]
_RAW_VALUES = [
    _TEXTS,
    [
        None,
        "",
        "6",
        "5.9",
        "-2.7",
        "+7",
        "\t8 ",
        ".5",
        "1e3",
        "1,200",
        "６",
        "2147483648",
    ],
    [
        None,
        "",
        "tbc",
        "2025-02-30",
        "2025-03-09",
        "2025-03-09 02:30",
        " 2025-03-12T02:30:00.5Z ",
    ]
    + [
        "2025-03-09T04:30+02:00",
        "2025-11-02 01:30:00-0430",
        "3/9/25 2:30",
        "09.03.2025 02:30",
    ],
    [None, "", "2.50", "5E-1", " 3.", "2,5", "NaN", "1e999"],
    [None, "", "100", "101.0", "-007", "3.00E+05", "9" * 20],
    _COUNTRIES,
]
_VERSIONS = [0, 1, 2, 4, 8, 10, 11, 15]
_CHANGE_TYPES = [INSERT, INSERT, DELETE, PREIMAGE, POSTIMAGE]
_CHANGE_TYPES_PER_ID = (
    [[INSERT]] * 3 + [[DELETE], [PREIMAGE]] + [[PREIMAGE, POSTIMAGE]] * 9
)
_AGENTS = [None, "Agent-0", "Agent-1", "Agent--1"]
_STATUSES = ["NEW", "QUALIFIED"]
_FLAGS = [False, False, True]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables from low-cardinality values, so nulls, ties and duplicates are common."""
    rng = random.Random(seed)

    def random_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    def deduplicate(rows: list[tuple], *key_indices: int) -> list[tuple]:
        return list({tuple(row[i] for i in key_indices): row for row in rows}.values())

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    def to_change_feed(lines: list[tuple]) -> list[tuple]:
        commits = random_rows(len(lines), _CHANGE_TYPES, _VERSIONS)
        return [
            (*line, change_type, version, at("2024-12-01") + timedelta(weeks=version))
            for line, (change_type, version) in zip(lines, commits)
        ]

    raw_rows = random_rows(150, [None, *_LEAD_IDS], _STOCK_CODES[:6], *_RAW_VALUES)
    typed_rows = random_rows(500, _LEAD_IDS, _STOCK_CODES, *_TYPED_VALUES)
    export_dates = [date(2025, 3, 8), date(2025, 3, 9), date(2025, 3, 12)]
    arrival_times = [at(f"2025-01-0{day}") for day in range(1, 5)]
    late_rows = random_rows(90, _LEAD_IDS[:-5], _STOCK_CODES[:8], *_TYPED_VALUES)
    workbooks = [build_workbook(batch) for batch in itertools.batched(raw_rows, 40)]
    workbooks += [workbooks[0], workbooks[1][:200], build_xlsx_package({"Other": ""})]
    short_lived_rows = random_rows(
        30, [f"S{i}" for i in range(8)], [None], *_TYPED_VALUES
    )
    return {
        "workbooks": [
            (f"f{i}.xlsx", arrival_times[0], content)
            for i, content in enumerate(workbooks)
        ],
        "sheet_rows": [
            (*row, day) for day in export_dates for row in rng.choices(raw_rows, k=120)
        ],
        "bronze_changes": add_duplicates(to_change_feed(rng.choices(raw_rows, k=400))),
        "silver_lines": deduplicate(typed_rows[:200], 0, 1),
        "silver_changes": add_duplicates(
            deduplicate(
                to_change_feed(rng.choices(typed_rows[120:], k=400) + short_lived_rows),
                0,
                1,
                8,
                9,
            )
        ),
        "lead_current": deduplicate(
            random_rows(30, _LEAD_IDS, _STATUSES, _AGENTS, [1, 4], [0, 3], _TIMESTAMPS),
            0,
        ),
        "status_history": add_duplicates(
            random_rows(
                120,
                _LEAD_IDS[:-2],
                _STATUSES,
                _TIMESTAMPS[:11],
                _TIMESTAMPS,
                _FLAGS,
                _FLAGS,
                _STOCK_CODES[:6],
            )
        ),
        "agent_history": add_duplicates(
            random_rows(
                120,
                [*_LEAD_IDS[:-4], "J"],
                _AGENTS,
                _TIMESTAMPS[:11],
                _TIMESTAMPS,
                _FLAGS,
                _STOCK_CODES[:6],
            )
        ),
        "late_lines": [
            (*line, rng.choice(arrival_times)) for line in add_duplicates(late_rows)
        ],
        "paired_changes": add_duplicates(
            [
                (
                    *rng.choice(typed_rows[:30]),
                    change_type,
                    change_id // 12,
                    arrival_times[0],
                    change_id,
                )
                for change_id in range(300)
                for change_type in rng.choice(_CHANGE_TYPES_PER_ID)
            ]
        ),
    }
