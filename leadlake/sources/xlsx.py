"""A minimal XLSX cell parser that runs on the executors during a workbook scan.

Supports shared strings, inline strings and numbers, which is all that the exports contain. Styles
and formulas are ignored; a formula cell yields its cached result. The module imports nothing else
from the package because it is serialized and sent to the executors with the task.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

# Day 0 of a spreadsheet's serial dates.
_SERIAL_EPOCH = datetime(1899, 12, 30)
_MAX_COLUMNS = 16_384
# XLSX escapes characters that are invalid in XML as UTF-16 code units.
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


class SheetNotFound(Exception):
    """Raised when a valid workbook has no sheet with the requested name."""


class SheetRow(NamedTuple):
    """A row's raw cell text by column number, and the columns that hold numeric cells."""

    number: int
    texts: dict[int, str]
    number_columns: set[int]


def parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB12``."""
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"no sheet has a cell {address}")
    return number


def serial_to_text(serial: str) -> str:
    """Format a serial date to the nearest second, returning invalid dates unchanged."""
    try:
        seconds = math.floor(float(serial) * 86_400 + 0.5)
        return (_SERIAL_EPOCH + timedelta(seconds=seconds)).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


def sheet_rows(content: bytes, sheet_name: str) -> Iterator[SheetRow]:
    """Yield the rows of a sheet, omitting cells without a value."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet_name)
        items = _iter_children(archive, strings_part, "{*}sst") if strings_part else []
        shared_strings = [_parse_rich_text(item) for item in items]
        row_no = 0
        for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            texts, numeric_columns, column_no = {}, set(), 0
            for cell in row:
                address, kind = cell.get("r"), cell.get("t", "n")
                column_no = parse_column_number(address) if address else column_no + 1
                if (text := _parse_cell_text(cell, kind, shared_strings)) is not None:
                    texts[column_no] = text
                    if kind == "n":
                        numeric_columns.add(column_no)
            yield SheetRow(row_no, texts, numeric_columns)


def _locate_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Return the archive paths of the named sheet and the shared strings table."""
    parts, strings_part = {}, None
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        parts[rel.get("Id")] = part
        if rel.get("Type").endswith("/sharedStrings"):
            strings_part = part
    for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if entry.get("name") == sheet_name:
            (rel_id,) = (value for name, value in entry.items() if name.endswith("}id"))
            return parts[rel_id], strings_part
    raise SheetNotFound(f"no sheet is named {sheet_name}")


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Incrementally yield the children of the element at ``path``, freeing them once read."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(16_384):
            parser.feed(chunk)
            if (parent := document.find(path)) is not None:
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _unescape(text: str | None) -> str:
    if not text or "_x" not in text:
        return text or ""
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _parse_rich_text(element: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, omitting phonetic hints."""
    return "".join(
        _parse_rich_text(child) if child.tag.endswith("}r") else _unescape(child.text)
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _parse_cell_text(
    cell: ElementTree.Element, kind: str, shared_strings: list[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and (child.text or kind == "str"):
            return (
                shared_strings[int(child.text)]
                if kind == "s"
                else _unescape(child.text)
            )
        if child.tag.endswith("}is"):
            return _parse_rich_text(child)
    return None
