"""Tests for source file ingestion. The files defined here, including corrupt ones, are synthetic."""

import html
import io
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_rows
from tests.workbooks import RawCell, workbook
from zoneweave import cli
from zoneweave.plans import ingest
from zoneweave.queries import deliveries as queries
from zoneweave.sources import deliveries
from zoneweave.sources.columns import MissingColumnsError
from zoneweave.sources.csv_files import read_csv
from zoneweave.sources.decoding import UnreadableFileError, parse_sheet_rows
from zoneweave.sources.tables import Tables

ERROR = RawCell('t="e"><v>#N/A</v>')
RICH_TEXT = RawCell(
    't="inlineStr"><is><r><t>A1</t></r><r><t>A </t></r><rPh><t>x</t></rPh></is>'
)
POSTAL_ROWS = [
    ["DAuid ", "CSD Name", " Postal Code ", "FSA"],
    [710100000001, "Town", "P1", " a&b "],
    [],
    [RawCell('t="n"><v>7.10100000002E+11</v>'), None, "P2", RICH_TEXT],
    [ERROR, "only a town", "", None],
    ["007", None, None, ERROR],
    [12.5, None, 3.0, RawCell('t="str"><f>A1</f><v>from formula</v>')],
]
BASELINE_HEADER = ["Sum of Pop", "DA_UID", "AgeGroup", "Sex"]
BASELINE_ROWS = [
    BASELINE_HEADER,
    [12.5, 1, 17, "M"],
    ["015", "2", "85+", "F"],
    [-5, 3, "0-17", "T"],
    ["12.5", 4, "0-17", "M"],
    [" 5", 4, "0-17", "M"],
    [5, 5, ERROR, "M"],
]
POPULATION_CSV = (
    'Sum of Pop,Name,DA_UID\r\n 5 ,"a,\n""b""",007\r\n\r\n1,2\r\n"1,205",c,\r\n-3,d, 8'
)
FILES = [
    ("shared.xlsm", "postal", workbook({"Lookup": POSTAL_ROWS, "Notes": [["x"]]})),
    ("inline.xlsx", "postal", workbook({"Lookup": POSTAL_ROWS}, shared=False)),
    (
        "misnamed.xlsx",
        "postal",
        workbook({"A": [["Postal  Code", "FSA", "DAUID"], [1, 2, 3]]}),
    ),
    ("truncated.xlsx", "postal", workbook({"Lookup": POSTAL_ROWS})[:300]),
    (
        "ages.xlsx",
        "baseline",
        workbook({"Notes": [["x"]], "DA x Age x Sex": BASELINE_ROWS}),
    ),
    ("no sheet.xlsx", "baseline", workbook({"Sheet1": BASELINE_ROWS})),
    (
        "late header.xlsx",
        "baseline",
        workbook({"DA x Age x Sex": [[], *BASELINE_ROWS]}),
    ),
    ("people.csv", "population", POPULATION_CSV.encode("utf-8-sig")),
    (
        "long.csv",
        "population",
        b"DA_UID,Name,Sum of Pop\n1," + b"x" * 200_000 + b",2\n",
    ),
    ("empty.csv", "population", b""),
    ("wide.csv", "population", "DA_UID,Sum of Pop\n1,2\n".encode("utf-16")),
    ("renamed.csv", "population", b"DA_UID,Population\n1,2\n"),
    ("letter.txt", "other", b"hello"),
]


@pytest.fixture(scope="module")
def files(table):
    return table("source_files", FILES)


def read_rejections(spark, rejected_dir):
    return dict(read_csv(spark, str(rejected_dir)).collect())


def test_ingests_postal_workbooks(spark, files, tmp_path):
    rows = [
        (2, "P1", " a&b ", "710100000001"),
        (4, "P2", "A1A ", "710100000002"),
        (6, None, None, "007"),
        (7, "3", "from formula", "12.5"),
    ]
    expected = [
        (file_name, *row)
        for file_name in ("shared.xlsm", "inline.xlsx")
        for row in rows
    ]
    assert collect_rows(ingest.run(files, "postal", tmp_path)) == Counter(expected)
    rejections = read_rejections(spark, tmp_path / "rejected/postal_codes")
    assert rejections.pop("truncated.xlsx").startswith("broken workbook")
    assert rejections == {"misnamed.xlsx": "missing columns: Postal_Code, DAuid"}


def test_ingests_baseline_workbooks(spark, files, tmp_path):
    rows = [
        (2, "1", "17", "M", 12.5),
        (3, "2", "85+", "F", 15.0),
        (4, "3", "0-17", "T", -5.0),
    ]
    ingested_df = ingest.run(files, "baseline", tmp_path)
    assert collect_rows(ingested_df) == Counter(("ages.xlsx", *row) for row in rows)
    rejections = read_rejections(spark, tmp_path / "rejected/area_baseline")
    assert rejections.keys() == {"no sheet.xlsx", "late header.xlsx"}


def test_ingests_population_files(spark, files, tmp_path):
    assert collect_rows(ingest.run(files, "population", tmp_path)) == Counter(
        [
            ("people.csv", 1, "007", 5),
            ("people.csv", 3, None, None),
            ("people.csv", 4, " 8", -3),
            ("long.csv", 1, "1", 2),
        ]
    )
    quarantined = spark.read.parquet(
        str(tmp_path / "quarantine/area_population")
    ).collect()
    assert quarantined == [("people.csv", 2, ["1", "2"], "2 fields instead of 3")]
    assert read_rejections(spark, tmp_path / "rejected/area_population") == {
        "empty.csv": "empty file",
        "wide.csv": "not UTF-8",
        "renamed.csv": "missing columns: Sum of Pop",
    }


def test_bare_carriage_return_does_not_split_record(table, tmp_path):
    content = b"Name,DA_UID,Sum of Pop\nx\ry,1\r1,10\r\nz,2,20\n"
    files_df = table("source_files", [("f", "population", content)])
    ingested_df = ingest.run(files_df, "population", tmp_path)
    assert collect_rows(ingested_df) == Counter(
        [("f", 1, "1\r1", 10), ("f", 2, "2", 20)]
    )


def test_rejects_zero_byte_file_in_directory(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "100% é.csv").write_text("DA_UID,Sum of Pop\n1,2\n")
    (input_dir / "no bytes.csv").touch()
    files_df = deliveries.read_files(spark, str(input_dir), "population")
    with pytest.raises(MissingColumnsError, match="no bytes.csv"):
        ingest.run(files_df, "population", tmp_path / "out", strict=True)
    assert ingest.run(files_df, "population", tmp_path / "out").count() == 1
    rejections = read_rejections(spark, tmp_path / "out/rejected/area_population")
    assert rejections == {f"file:{input_dir}/no bytes.csv": "empty file"}


@pytest.mark.parametrize(
    ("options", "unit"),
    [([], "usual"), (["--sheet", "2"], "year"), (["--sheet", "2016"], "year")],
)
def test_selects_index_sheet_by_default_name_or_position(
    spark, tmp_path, options, unit
):
    headers = list(deliveries.ONE_OFF_LAYOUTS["index"].fields)
    sheets = {
        "Notes": [["x"]],
        "OnMarg2021": [headers, ["usual"]],
        "2016": [headers, ["year"]],
    }
    (tmp_path / "index.xlsx").write_bytes(workbook(sheets))
    cli.main(
        ["ingest", f"{tmp_path}/index.xlsx", str(tmp_path), "--kind", "index", *options]
    )
    assert Tables(spark, tmp_path).area_index.first().da_id == unit


def test_column_report(files):
    report_df = deliveries.build_column_report(
        deliveries.decode(files, deliveries.LAYOUTS, with_rows=False)
    )
    status_counts = collect_rows(report_df, "file_name", "status")
    assert status_counts == {
        ("shared.xlsm", "present"): 3,
        ("inline.xlsx", "present"): 3,
        ("misnamed.xlsx", "present"): 1,
        ("misnamed.xlsx", "missing"): 2,
        ("truncated.xlsx", "unreadable"): 3,
        ("ages.xlsx", "present"): 4,
        ("no sheet.xlsx", "unreadable"): 4,
        ("late header.xlsx", "missing"): 4,
        ("people.csv", "present"): 2,
        ("long.csv", "present"): 2,
        ("empty.csv", "unreadable"): 2,
        ("wide.csv", "unreadable"): 2,
        ("renamed.csv", "present"): 1,
        ("renamed.csv", "missing"): 1,
    }


def test_strict_mode_fails_before_writing_and_reports_missing_columns(files, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="DAuid is missing in 1 file.* misnamed.xlsx"
    ):
        ingest.run(files, "postal", tmp_path, strict=True)
    assert not list(tmp_path.iterdir())


def test_ingests_workbook_directory_into_input_tables(spark, tmp_path):
    index_headers = list(deliveries.ONE_OFF_LAYOUTS["index"].fields)
    projection_headers = list(deliveries.ONE_OFF_LAYOUTS["projection"].fields)
    sheets = {
        "Projection_cleaned": [projection_headers, [2030, "North", 7, "W", 120]],
        "Index": [index_headers, [710100000001, 1, 2, None, 5]],
    }
    (tmp_path / "tool.xlsm").write_bytes(workbook(sheets))
    tables_dir = tmp_path / "inputs"
    for kind, sheet in (("projection", None), ("index", "Index")):
        ingest.run(
            deliveries.read_files(spark, f"{tmp_path}/*.xlsm", kind),
            kind,
            tables_dir,
            sheet,
        )
    tables = Tables(spark, tables_dir)
    assert tables.region_projections.collect() == [(2030, "North", "7", "W", 120)]
    assert tables.area_index.collect() == [("710100000001", 1, 2, None, 5)]


def test_corrupt_workbook_parses_unchanged_or_raises_unreadable_file_error():
    content = workbook({"Lookup": POSTAL_ROWS})
    outcomes = Counter()
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x5A]) + content[offset + 1 :]
        )
        try:
            outcomes[
                parse_sheet_rows(corrupted, 0) == parse_sheet_rows(content, 0)
            ] += 1
        except UnreadableFileError:
            outcomes["unreadable"] += 1
    assert outcomes.keys() == {True, "unreadable"}


def parse_workbook_with_regex(content):
    """Parse each sheet of a well-formed workbook into {(row, column): text} without an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        xml = parts["xl/" + targets[rel_id].removeprefix("/xl/")]
        cells = sheets[name] = {}
        for column, row, attrs, body in re.findall(
            r'(?s)<c r="(\D+)(\d+)"(.*?)>(.*?)</c>', xml
        ):
            value = extract_text(
                shared_strings[int(extract_text(body))] if '"s"' in attrs else body
            )
            if attrs in ("", ' t="n"') and float(value).is_integer():
                value = str(int(float(value)))
            if value and '"e"' not in attrs:
                cells[int(row), column] = value
    return sheets


def test_sample_workbooks_match_reference_parser(spark, sample_dir):
    expected = Counter()
    for file in pq.read_table(f"{sample_dir}/source_files.parquet").to_pylist():
        file_name, kind, content = file.values()
        if kind == "population" or not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        sheets = parse_workbook_with_regex(content)
        cells = sheets.get(
            next(iter(sheets)) if kind == "postal" else "DA x Age x Sex", {}
        )
        headers = {column: value for (row, column), value in cells.items() if row == 1}
        if kind == "postal":
            headers = {
                column: value.strip().replace(" ", "_")
                for column, value in headers.items()
            }
        required_columns = deliveries.LAYOUTS[kind].fields.keys()
        if required_columns <= set(headers.values()):
            expected.update(
                (file_name, row, headers[column], value)
                for (row, column), value in cells.items()
                if row > 1 and headers.get(column) in required_columns
            )
    assert (
        expected and collect_rows(queries.workbook_cells(spark, sample_dir)) == expected
    )


def parse_csv_with_regex(text):
    """Yield records from well-formed CSV text without using a CSV parser."""
    for line in re.findall(r'(?:"[^"]*"|[^"\r\n]|\r(?!\n))+', text):
        fields = re.findall(r'((?:"[^"]*"|[^",])*),', line + ",")
        yield [
            field[1:-1].replace('""', '"') if field[:1] == '"' else field
            for field in fields
        ]


def test_sample_csv_files_match_reference_parser(spark, sample_dir):
    expected = Counter()
    for file in pq.read_table(f"{sample_dir}/source_files.parquet").to_pylist():
        file_name, kind, content = file.values()
        text = content.decode("utf-8-sig", errors="replace")
        if kind != "population" or not text or "\N{REPLACEMENT CHARACTER}" in text:
            continue
        header, *records = parse_csv_with_regex(text)
        for record_number, fields in enumerate(records, start=1):
            if {"DA_UID", "Sum of Pop"} <= set(header) and len(fields) == len(header):
                da_id = fields[header.index("DA_UID")]
                raw_pop = fields[header.index("Sum of Pop")]
                population = (
                    int(raw_pop) if re.fullmatch(" *-?[0-9]{1,18} *", raw_pop) else None
                )
                expected[file_name, record_number, da_id or None, population] += 1
    assert (
        expected
        and collect_rows(queries.csv_population_ingest(spark, sample_dir)) == expected
    )
