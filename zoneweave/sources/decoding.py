"""Decode the bytes of a delivered file into numbered rows of raw cells.

Spark has no reader for workbooks or for CSV stored in a binary column, so this runs on executors.
It only extracts cell values; casting, filtering and validation are done in Spark.
"""

import csv
import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Maximum base-10 exponent of a spreadsheet number.
_MAX_EXPONENT = 308
# The CSV reader ends a record at a bare CR, so mask it with a surrogate that UTF-8 cannot contain.
_BARE_CR = re.compile(r"\r(?!\n)")
_HIDDEN_CR = "\ud800"


class UnreadableFileError(Exception):
    """Raised when a file cannot be decoded, with the reason as the message."""


class NumericCell(NamedTuple):
    """A numeric workbook cell stored as text. Integers have no decimal point or exponent."""

    text: str


def parse_csv_records(content: bytes) -> Iterator[list[str]]:
    """Parse the header and records of a UTF-8 CSV file (LF or CRLF), skipping empty lines."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise UnreadableFileError("not UTF-8") from error
    text = _BARE_CR.sub(_HIDDEN_CR, text)
    if not text.strip("\r\n"):
        raise UnreadableFileError("empty file")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    if _HIDDEN_CR not in text:
        return records
    return ([field.replace(_HIDDEN_CR, "\r") for field in record] for record in records)


def parse_sheet_rows(
    content: bytes, sheet: str | int
) -> dict[int, dict[int, str | NumericCell]]:
    """Parse a sheet, selected by name or index, into ``{row number: {column number: value}}``.

    Empty and error cells are omitted. The XLSX format limits a sheet to about a million rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _find_parts(archive, sheet)
            items = _iter_elements(archive, strings_part, "si") if strings_part else ()
            shared_strings = [_extract_text(item) for item in items]
            rows, row_number = {}, 0
            for row in _iter_elements(archive, sheet_part, "row"):
                row_number = int(row.get("r", row_number + 1))
                rows[row_number] = _parse_row_cells(row, shared_strings)
            return rows
    except _DAMAGE as error:
        raise UnreadableFileError(f"broken workbook ({error})") from error


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == name:
                yield element
                element.clear()


def _find_parts(archive: zipfile.ZipFile, sheet: str | int) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and, if present, the shared strings table."""
    parts_by_id, strings_part = {}, None
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.get("Id")] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for index, entry in enumerate(_iter_elements(archive, "xl/workbook.xml", "sheet")):
        attributes = {_local_name(key): value for key, value in entry.items()}
        if sheet in (index, attributes.get("name")):
            return parts_by_id[attributes["id"]], strings_part
    raise UnreadableFileError(f"no sheet {sheet!r}")


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | NumericCell]:
    cells, column_number = {}, 0
    for cell in row:
        address = cell.get("r")
        column_number = (
            _parse_column_number(address.rstrip(string.digits))
            if address
            else column_number + 1
        )
        if value := _parse_cell_value(cell, shared_strings):
            cells[column_number] = value
    return cells


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | NumericCell | None:
    cell_type, raw_value = cell.get("t", "n"), None
    for child in cell:
        name = _local_name(child.tag)
        if name == "is":
            return _extract_text(child)
        if name == "v":
            raw_value = child.text
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return (
        NumericCell(_normalize_whole_number(raw_value))
        if cell_type == "n"
        else raw_value
    )


def _normalize_whole_number(text: str) -> str:
    number = Decimal(text)
    in_range = number.is_finite() and number.adjusted() <= _MAX_EXPONENT
    return (
        str(int(number)) if in_range and number == number.to_integral_value() else text
    )


def _extract_text(element: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    return "".join(
        _extract_text(child) if _local_name(child.tag) == "r" else child.text or ""
        for child in element
        if _local_name(child.tag) in ("t", "r")
    )
