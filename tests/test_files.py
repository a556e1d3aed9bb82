"""Tests for table file formats, lossless round trips and category column detection."""

import csv
import io
import random
import zipfile
from codecs import BOM_UTF8
from datetime import datetime

import pytest

from shelfsort.operators.keys import find_category_column
from shelfsort.plans.ingest import ingest
from shelfsort.sources.errors import MalformedFile
from shelfsort.sources.files import read_table, write_table
from shelfsort.sources.uploads import parse_uploads, explode_upload_records
from shelfsort.sources.xlsx import read_first_sheet, write_sheet
from tests.helpers import assert_rows_equal, frame
from tests.made_up import EDGE_CASE_NAMES

SCHEMA = "id bigint, name string, last string"

# Synthetic strings that exercise CSV and XML edge cases.
SPECIAL_CHARACTER_TEXTS = [
    "a\rb",
    "a\r\nb",
    "end\r",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#1",
    "_x0041_",
    "<&>",
    "007",
]
ROWS = [
    (i, text, text)
    for i, text in enumerate([*EDGE_CASE_NAMES, *SPECIAL_CHARACTER_TEXTS])
]


@pytest.mark.parametrize("name", ["t.parquet", "t.csv", "t.XLSX"])
def test_round_trip_preserves_all_values(spark, tmp_path, name):
    path = f"{tmp_path}/new/folder/{name}"
    write_table(frame(spark, SCHEMA, [(-1, "replaced", "")]), path)
    write_table(frame(spark, SCHEMA, ROWS).repartition(3), path)
    assert_rows_equal(read_table(spark, path, SCHEMA), ROWS)


@pytest.mark.parametrize("name", ["t.csv", "t.xlsx"])
def test_empty_table_preserves_header(spark, tmp_path, name):
    write_table(frame(spark, SCHEMA, []), f"{tmp_path}/{name}")
    empty_df = read_table(spark, f"{tmp_path}/{name}")
    assert empty_df.columns == ["id", "name", "last"] and empty_df.isEmpty()


def test_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="notes.txt"):
        write_table(spark.range(1), f"{tmp_path}/t.csv")
    assert (tmp_path / "t.csv" / "notes.txt").exists()


@pytest.mark.parametrize("schema", [None, "name string, units string"])
def test_reads_spreadsheet_exported_csv(spark, tmp_path, schema):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "a.csv").write_bytes(
        BOM_UTF8 + '"name",units\r\nThé,1\r\n\r\n'.encode()
    )
    (tmp_path / "t.csv" / "b.csv").write_bytes('name,units\n"緑茶\n",2\nMop\n'.encode())
    df = read_table(spark, f"{tmp_path}/t.csv", schema)
    assert df.columns == ["name", "units"]
    assert_rows_equal(df, [("Thé", "1"), ("緑茶\n", "2"), ("Mop", None)])


@pytest.mark.parametrize("record", ["Mop,1,surplus", "Mop,many"])
def test_rejects_csv_record_that_would_lose_data(spark, tmp_path, record):
    (tmp_path / "t.csv").write_text(f'name,units\nTea,N/A\n"a,\nb"\n\n{record}\n')
    with pytest.raises(MalformedFile, match=f"does not fit the columns:\\s+{record}"):
        read_table(spark, f"{tmp_path}/t.csv", "name string, units int")


def test_mixed_line_endings_preserve_values(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "Tea",
        " ",
        '5"',
        'a,"\r',
        "\r",
        "\r\n",
        "\n\n",
        "é" * 90,
        *SPECIAL_CHARACTER_TEXTS,
    ]

    def format_field(text):
        is_plain = text and not text.startswith('"') and not set(text) & set(",\r\n")
        if text is None or (is_plain and rng.random() < 0.8):
            return text or ""
        return '"' + text.replace('"', '""') + '"'

    rows = [(str(i), *rng.choices(texts, k=rng.randint(0, 2))) for i in range(90_000)]
    line_endings = ["\n", "\r\n", "\r\n\r\n", "\n\n"]
    lines = (
        ",".join(map(format_field, row)) + rng.choice(line_endings) for row in rows
    )
    (tmp_path / "t.csv").write_bytes(
        ("id,name,last\r\n" + "".join(lines) + "end,,x").encode()
    )
    expected_rows = [(*row, None, None)[:3] for row in [*rows, ("end", None, "x")]]
    assert_rows_equal(read_table(spark, f"{tmp_path}/t.csv"), expected_rows)


@pytest.mark.parametrize(
    "header, names",
    [
        (",Category", ["Unnamed: 0", "Category"]),
        ("Category,x,x,X", ["Category", "x", "x.1", "X.2"]),
        ('Category,"", ,', ["Category", "Unnamed: 1", "Unnamed: 2", "Unnamed: 3"]),
    ],
)
def test_blank_and_duplicate_headers_get_unique_names(spark, tmp_path, header, names):
    (tmp_path / "t.csv").write_text(f"{header}\r\n0,N/A\n", newline="")
    for _ in range(2):
        df, category_column = ingest(
            spark, f"{tmp_path}/t.csv", f"{tmp_path}/t.parquet"
        )
    assert (df.columns, category_column) == (names, "Category")
    assert_rows_equal(df, [("0", *[None] * (len(names) - 1))])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_all_blank_header_row_is_treated_as_header(spark, tmp_path, line_end):
    (tmp_path / "t.csv").write_text(
        line_end.join(["", ",", "1,Tea", "2,Mop"]), newline=""
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/t.csv"), [("1", "Tea"), ("2", "Mop")]
    )


def test_rejects_mismatched_headers_and_extra_value_after_empty_fields(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "a.csv").write_text("name,units\nMop,1,,,far\n")
    with pytest.raises(MalformedFile, match="does not fit the columns"):
        read_table(spark, f"{tmp_path}/t.csv")
    (tmp_path / "t.csv" / "a.csv").write_text("name,units\nMop,1,,,\n")
    with pytest.raises(ValueError, match="does not match the columns"):
        read_table(spark, f"{tmp_path}/t.csv", "units int, name string")
    (tmp_path / "t.csv" / "b.csv").write_text("units,name\n")
    with pytest.raises(ValueError, match="one common header"):
        read_table(spark, f"{tmp_path}/t.csv")


def test_csv_preserves_timestamp_microseconds(spark, tmp_path):
    timestamp_df = spark.sql("SELECT timestamp_ntz '2025-01-02 03:04:05.678901' AS at")
    write_table(timestamp_df, f"{tmp_path}/t.csv")
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/t.csv", "at timestamp_ntz"),
        timestamp_df.collect(),
    )


def test_csv_output_is_compatible_with_stdlib_reader(spark, tmp_path):
    write_table(frame(spark, SCHEMA, ROWS), f"{tmp_path}/t.csv")
    with open(
        next(tmp_path.glob("t.csv/part-*")), newline="", encoding="utf-8"
    ) as file:
        assert [row["last"] for row in csv.DictReader(file)] == [
            row[2] or "" for row in ROWS
        ]


def test_unions_workbooks_by_column_name_and_preserves_types(spark, tmp_path):
    timestamp = datetime(2025, 3, 4, 5, 6, 7)
    header = ["name", "units", "on", "mixed"]
    sheets = {
        "a.xlsx": [header, ["Tea", 1, timestamp, 5], [], ["Mop", 2, None, True]],
        "b.xlsx": [["name", "mixed", "units", None], ["Kite", "x", 0.5, False]],
    }
    (tmp_path / "in.xlsx").mkdir()
    for name, rows in sheets.items():
        (tmp_path / "in.xlsx" / name).write_bytes(write_sheet(rows))
    df = read_table(spark, f"{tmp_path}/in.xlsx").select(*header, "Unnamed: 3")
    expected_rows = [
        ("Tea", 1.0, timestamp, "5", None),
        ("Mop", 2.0, None, "True", None),
    ]
    assert_rows_equal(
        df, [*expected_rows, (None,) * 5, ("Kite", 0.5, None, "x", False)]
    )
    assert read_table(spark, f"{tmp_path}/in.xlsx/b.xlsx").count() == 1


def test_workbook_column_naming_matches_csv(spark, tmp_path):
    (tmp_path / "in.xlsx").mkdir()
    first_sheet = [[None, "note", "Note", "note"], [1, "a", "b", "c"]]
    (tmp_path / "in.xlsx" / "a.xlsx").write_bytes(write_sheet(first_sheet))
    single_file_df = read_table(spark, f"{tmp_path}/in.xlsx")
    assert single_file_df.columns == ["Unnamed: 0", "note", "Note.1", "note.2"]
    (tmp_path / "in.xlsx" / "b.xlsx").write_bytes(
        write_sheet([[*first_sheet[0][:1], "x", "NOTE"], [2]])
    )
    assert read_table(spark, f"{tmp_path}/in.xlsx").count() == 2
    (tmp_path / "in.xlsx" / "cut off.xlsx").write_bytes(write_sheet(first_sheet)[:-30])
    with pytest.raises(MalformedFile, match="cut off.xlsx: Cannot read the workbook"):
        read_table(spark, f"{tmp_path}/in.xlsx")


def test_reads_spreadsheet_exported_xlsx():
    # Synthetic workbook with shared strings, rich text, missing cells, a formula, an error cell
    # and a custom date format.
    parts = {
        "xl/workbook.xml": """<workbook xmlns="m" xmlns:r="r"><workbookPr date1904="1"/>
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="b" Type="x/worksheet" Target="/xl/first.xml"/>
            <Relationship Id="a" Type="x/worksheet" Target="second.xml"/>
            <Relationship Id="c" Type="x/sharedStrings" Target="texts.xml"/>
            <Relationship Id="d" Type="x/styles" Target="styles.xml"/></Relationships>""",
        "xl/texts.xml": """<sst xmlns="m"><si><t>Tea</t><rPh><t>hint</t></rPh></si>
            <si><r><t>Ice </t></r><r><t>Cream</t></r></si></sst>""",
        "xl/styles.xml": """<styleSheet xmlns="m"><numFmts>
            <numFmt numFmtId="164" formatCode="yyyy"/><numFmt numFmtId="165" formatCode="[Red]0"/>
            </numFmts><cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
        "xl/first.xml": """<worksheet xmlns="m"><sheetData>
            <row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
            <row><c s="1"><v>1.5</v></c><c s="2"><f>1+1</f><v>2</v></c>
            <c t="e"><v>#N/A</v></c></row></sheetData></worksheet>""",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    rows = list(read_first_sheet(content.getvalue()))
    assert rows == [["Tea", None, "Ice Cream"], [datetime(1904, 1, 2, 12), 2, None]]


def test_parses_large_upload_and_large_field_without_truncation(spark):
    field = 'say ""hi"",\n' * 50_000
    content = f'name\n"{field}"\nlone\rreturn\n"a"b""\n' + "x\r\n" * 100_000
    files_df = frame(spark, "file_name string, content string", [("a.csv", content)])
    numbered_records = (
        explode_upload_records(parse_uploads(files_df))
        .select("record_no", "cells")
        .collect()
    )
    records = [cells for _, cells in sorted(numbered_records)]
    assert records[:3] == [[field.replace('""', '"')], ["lone\rreturn"], ['ab""']]
    assert len(records) == 100_003


@pytest.mark.parametrize(
    "schema, untyped, chosen",
    [
        ("note string, name string, Category string", False, "Category"),
        ("a string, b string, c string", False, "a"),
        ("a string, b string, c string", True, "c"),
    ],
)
def test_finds_category_column_by_name_then_by_type(spark, schema, untyped, chosen):
    df = frame(spark, schema, [("-1e3", None, "Tea")])
    assert find_category_column(df, untyped=untyped) == chosen


def test_find_category_column_raises_without_text_column(spark):
    with pytest.raises(ValueError, match="holds text"):
        find_category_column(spark.range(1))
