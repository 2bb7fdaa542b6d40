"""Helpers for building minimal XLSX workbooks in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """A raw XML fragment for a cell, from its attributes to the end of its content."""


def workbook(sheets: Mapping[str, Sequence[Sequence]], shared: bool = True) -> bytes:
    """Build an XLSX file, omitting None cells and numbering the sheet files in reverse order."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        columns = ["A", "B", "Z", "AA", "AB", "BA"]
        cells = (
            render_cell(f"{c}{row_num}", v)
            for c, v in zip(columns, values)
            if v is not None
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>' if values else ""

    parts, sheet_tags, rels = {}, [], []
    for index, (name, rows) in enumerate(sheets.items()):
        part_name = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_num, values) for row_num, values in enumerate(rows, start=1)
        )
        parts[part_name] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_tags.append(f'<sheet name={quoteattr(name)} r:id="s{index}"/>')
        rels.append(
            f'<Relationship Id="s{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part_name}"/>'
        )
    if shared:
        parts["texts.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        rels.append(
            f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
        )
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_tags)}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{''.join(rels)}</Relationships>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part_name, xml in parts.items():
            archive.writestr(f"xl/{part_name}", xml)
    return buffer.getvalue()
