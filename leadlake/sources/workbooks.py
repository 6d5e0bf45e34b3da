"""Batch and streaming Spark sources for Excel workbooks.

Workbooks are not splittable, so work is parallelized by file. The format limits a sheet to
1,048,576 rows, which bounds how much a task holds in memory at a time.
"""

import itertools
import json
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import LINE_COLUMNS, REJECTED_FILE
from leadlake.sources import xlsx
from leadlake.sources.folders import Folder, StoredFile
from leadlake.sources.streams import stream_files

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
NO_SHEET = "no_sheet"
UNREADABLE = "unreadable"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCAN_SCHEMA = "file_name string, verdict string, reason string, sheet_row int, cells array<string>"
_ROWS_PER_BATCH = 10_000
_STORED_FILE_SCHEMA = "name string, size bigint, modified bigint"
# Hidden files with other extensions, such as checksums and partial uploads, are not ingested.
_EXTENSIONS = (".xlsx", ".xlsm", ".xls")


@dataclass(frozen=True)
class SheetLayout:
    """The location of a table in a workbook. ``columns`` are matched by position from ``start``."""

    sheet: str = "Sheet1"
    start: str = "A1"
    header: bool = True
    columns: tuple[str, ...] = LINE_COLUMNS
    date_columns: tuple[str, ...] = ("InvoiceDate",)

    def __post_init__(self):
        # Validate on the driver: inside a task, these errors would make every file look unreadable.
        if not re.fullmatch(r"[A-Z]{1,3}[1-9]\d*", self.start):
            raise ValueError(f"{self.start!r} is not a cell address")
        if unknown := set(self.date_columns) - set(self.columns):
            raise ValueError(f"these date columns are not declared: {sorted(unknown)}")

    @property
    def first_row(self) -> int:
        """The sheet row number where the table starts, which is the header if there is one."""
        return int("".join(filter(str.isdecimal, self.start)))

    @property
    def first_data_row(self) -> int:
        """The number of the first sheet row below the header."""
        return self.first_row + self.header


def list_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Load a landing directory's files as ``file_name``, ``delivered_at`` and ``content``."""
    files = _to_workbook_schema(spark.read.load(path, "binaryFile"))
    source = Folder(spark, path)
    if skipped := _list_skipped_files(source):
        return files.union(
            _read_files(spark.createDataFrame(skipped, _STORED_FILE_SCHEMA), source)
        )
    return files


def stream_workbooks(
    spark: SparkSession, path: str, marker_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each new file once, with the same columns as ``list_workbooks``.

    Files that Spark skips enter the stream through the markers that ``write_skipped_file_markers``
    writes to ``marker_path``. It is called once here and should be rerun while the stream runs.
    """
    write_skipped_file_markers(spark, path, marker_path)
    files = stream_files(
        spark, path, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
    )
    markers = stream_files(
        spark, marker_path, _STORED_FILE_SCHEMA, files_per_batch, "json"
    )
    return _to_workbook_schema(files).union(_read_files(markers, Folder(spark, path)))


def write_skipped_file_markers(
    spark: SparkSession, path: str, marker_path: str
) -> None:
    """Write one marker per file that Spark skips, and a second if an empty one gains content."""
    marker_folder = Folder(spark, marker_path)
    marker_folder.create()
    for file in _list_skipped_files(Folder(spark, path)):
        name = f"{sha256(file.name.encode()).hexdigest()}-{'full' if file.size else 'empty'}"
        if not marker_folder.has(name):
            temp_name = f".draft-{uuid.uuid4().hex}"
            marker_folder.write_note(temp_name, json.dumps(file._asdict()))
            marker_folder.rename(temp_name, name)


def _list_skipped_files(folder: Folder) -> list[StoredFile]:
    """List the input files that Spark's scan skips: empty files and workbooks with hidden names."""
    return [
        file
        for file in folder.files()
        if (
            file.name.lower().endswith(_EXTENSIONS) if file.is_hidden else not file.size
        )
    ]


def _read_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Read the listed ``files`` from ``folder`` on the executors, into the workbook schema."""
    uri = folder.uri

    def read_bytes(name: str) -> bytes:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        with file_system.open_input_file(f"{root}/{name}") as stream:
            return stream.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                content = read_bytes(file["name"]) if file["size"] else b""
                yield pa.RecordBatch.from_pylist([{**file, "content": content}])

    return files.mapInArrow(
        read_partition, f"{_STORED_FILE_SCHEMA}, content binary"
    ).select(
        F.col("name").alias("file_name"),
        F.timestamp_millis("modified").alias("delivered_at"),
        "content",
    )


def _to_workbook_schema(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        "content",
    )


def scan_sheets(workbooks: DataFrame, layout: SheetLayout = SheetLayout()) -> DataFrame:
    """Parse each workbook once into a status row and its sheet rows.

    Each file yields one row with its ``verdict`` and a null ``sheet_row``, then one row of
    ``cells`` per sheet row. A file that fails partway yields only its status row and never fails
    the job. Pass the result to ``extract_data_rows``, ``extract_header_cells`` or
    ``rejected_files``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _scan_file(name.as_py(), content.as_py(), layout)

    return _repartition_workbooks(workbooks).mapInArrow(scan_partition, _SCAN_SCHEMA)


def _repartition_workbooks(workbooks: DataFrame) -> DataFrame:
    """Repartition batch input that has fewer partitions than cores.

    A few megabytes of workbooks fit in one input split but can keep every core busy.
    """
    files = workbooks.select("file_name", "content")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or files.rdd.getNumPartitions() >= parallelism:
        return files
    return files.repartition(parallelism, "file_name")


def _scan_file(name: str, content: bytes, layout: SheetLayout) -> list[pa.RecordBatch]:
    def build_batch(
        rows: dict, status: str = OK, reason: str | None = None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file_name": pa.repeat(name, len(rows)),
                "verdict": pa.repeat(status, len(rows)),
                "reason": pa.repeat(pa.scalar(reason, pa.string()), len(rows)),
                "sheet_row": pa.array(rows.keys(), pa.int32()),
                "cells": pa.array(rows.values(), pa.list_(pa.string())),
            }
        )

    status_row = {None: None}
    try:
        chunks = itertools.batched(_iter_table_rows(content, layout), _ROWS_PER_BATCH)
        return [
            build_batch(status_row),
            *[build_batch(dict(chunk)) for chunk in chunks],
        ]
    except xlsx.SheetNotFound as error:
        return [build_batch(status_row, NO_SHEET, str(error))]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise from the ZIP reader, the decompressor or the XML parser.
        return [build_batch(status_row, UNREADABLE, f"{type(error).__name__}: {error}")]


def _iter_table_rows(
    content: bytes, layout: SheetLayout
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the full header row, then the declared columns of each non-empty data row."""
    first_col = xlsx.parse_column_number(layout.start)
    first_row = layout.first_row
    first_data_row = layout.first_data_row
    declared_columns = range(first_col, first_col + len(layout.columns))
    date_columns = [
        first_col + layout.columns.index(name) for name in layout.date_columns
    ]
    for row_no, texts, numeric_columns in xlsx.sheet_rows(content, layout.sheet):
        if row_no >= first_data_row and not texts.keys().isdisjoint(declared_columns):
            for column_no in numeric_columns.intersection(date_columns):
                texts[column_no] = xlsx.serial_to_text(texts[column_no])
            yield row_no, [texts.get(column_no) for column_no in declared_columns]
        elif first_row <= row_no < first_data_row and texts:
            yield row_no, [
                texts.get(column_no) for column_no in range(first_col, max(texts) + 1)
            ]


def extract_data_rows(
    scanned_df: DataFrame, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Return ``file_name``, ``sheet_row`` and the declared columns as strings (null if missing)."""
    cells = [
        F.get("cells", index).alias(name) for index, name in enumerate(layout.columns)
    ]
    data_rows = scanned_df.where(F.col("sheet_row") >= layout.first_data_row)
    return data_rows.select("file_name", "sheet_row", *cells)


def extract_header_cells(
    scanned_df: DataFrame, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Return ``file_name``, ``column_no`` (A is 1) and ``raw_name`` per non-null header cell."""
    headers = scanned_df.where(F.col("sheet_row") < layout.first_data_row)
    cells = headers.select(
        "file_name", F.posexplode("cells").alias("offset", "raw_name")
    )
    column_no = F.col("offset") + xlsx.parse_column_number(layout.start)
    non_null_cells = cells.where(F.col("raw_name").isNotNull())
    return non_null_cells.select("file_name", column_no.alias("column_no"), "raw_name")


def rejected_files(scanned_df: DataFrame) -> DataFrame:
    """Return the files whose table could not be read, with their ``verdict`` and ``reason``."""
    return scanned_df.where(F.col("verdict") != OK).select(REJECTED_FILE.names)


def read_workbooks(
    spark: SparkSession, path: str, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Read the data rows of all workbooks in ``path``."""
    return extract_data_rows(scan_sheets(list_workbooks(spark, path), layout), layout)


def unpack_workbooks(workbooks: DataFrame, path: str) -> int:
    """Restore an archive table of workbooks to a landing directory and return the file count.

    Archived names are arbitrary, so each file is stored under a hash of its name plus a sanitized
    suffix; ``with_archived_names`` maps them back. Files appear atomically, even on task retries.
    """
    target = Folder(workbooks.sparkSession, path)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name.as_py()}")
            yield pa.record_batch({"files": [batch.num_rows]})

    renamed_df = workbooks.withColumn("file_name", _build_unpacked_name())
    file_counts = _repartition_workbooks(renamed_df).mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def with_archived_names(df: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Restore the archived ``file_name`` on rows read from unpacked ``workbooks``."""
    name_lookup = workbooks.select(
        "file_name", _build_unpacked_name().alias("_unpacked")
    )
    return df.withColumnRenamed("file_name", "_unpacked").join(
        name_lookup, "_unpacked"
    )[df.columns]


def _build_unpacked_name() -> Column:
    safe_suffix = F.regexp_replace(
        F.right("file_name", F.lit(64)), "[^A-Za-z0-9.]", "-"
    )
    return F.concat_ws("-", F.sha2("file_name", 256), safe_suffix)
