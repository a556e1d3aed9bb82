"""Tests for CSV byte-range splits, encodings, type inference and row order, using synthetic files."""

import csv
import gzip
import io
import random
from functools import partial

import pytest

from shelfsort.sources.errors import BadEncoding, MalformedFile
from shelfsort.sources.files import read_table
from shelfsort.sources.lines import read_lines
from shelfsort.sources.listing import TextFiles
from shelfsort.tuning import BROADCAST_BYTES, RECORD_LINES
from tests.helpers import ConcurrentResults

# Raw CSV fields. Several resemble whole records or the end of a quoted field.
FIELDS = [
    "",
    "Tea",
    " ",
    '5"',
    'a""b',
    '""',
    '""""',
    '"\n"',
    '"\r\n\r\n"',
    '"a\n1,2,3\n""b"",c\n"',
    '",\n,"',
    '"x"y"',
    '"é\n緑"',
    '"end\r"',
    '"' + "long\n" * 40 + '"',
]

LINE_ENDINGS = ["\n", "\r\n", "\r", "\r\r\n", "\n\r"]


def read_ordered_rows(spark, path, **options):
    df = read_table(spark, str(path), with_order=True, **options)
    return [tuple(row[:-1]) for row in sorted(df.collect(), key=lambda row: row[-1])]


def replace_nulls_with_empty(rows):
    return [[cell or "" for cell in row] for row in rows]


@pytest.fixture
def divide(set_conf):
    """Return a function that makes Spark split even a tiny file into roughly N partitions."""
    set_conf("spark.sql.files.openCostInBytes", 1)
    return partial(set_conf, "spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    """Return a CSV file with quoted newlines and stray quotes, and its records per `csv.reader`."""
    rng = random.Random(3)
    records = (",".join([str(i), *rng.choices(FIELDS, k=2)]) for i in range(70))
    text = '\n"the\nid",a,b\n' + "".join(
        record + rng.choice(LINE_ENDINGS) for record in records
    )
    (path := tmp_path_factory.mktemp("csv") / "tangled 100%.csv").write_bytes(
        text.encode()
    )
    return path, list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]


@pytest.mark.parametrize("ranges, budget", [(1, 1 << 20), (7, 300), (60, 1 << 20)])
def test_records_are_independent_of_partitioning(
    spark, set_conf, divide, tangled, ranges, budget
):
    path, expected_rows = tangled
    divide(ranges)
    set_conf(BROADCAST_BYTES.name, budget)
    assert read_lines(spark, [str(path)], b"\n").rdd.getNumPartitions() >= ranges
    assert replace_nulls_with_empty(read_ordered_rows(spark, path)) == expected_rows


def test_reads_plain_and_compressed_files_in_name_order(spark, tmp_path):
    (folder := tmp_path / "t.csv").mkdir()
    (folder / "b.csv.gz").write_bytes(gzip.compress(b'_place\n"3\n"\n' + b"4\n" * 999))
    (folder / "a.csv").write_bytes(b'"_place"\r\n1\r\n"\n2"')
    (folder / "empty.csv").write_bytes(b"")
    assert read_ordered_rows(spark, folder) == list(
        zip(["1", "\n2", "3\n", *"4" * 999])
    )


MALFORMED_CASES = {
    "unclosed": (
        b'a,b\ntea,1\n"milk,2\nsoap,3\nbeer,4\n',
        MalformedFile,
        "line 3: A quote",
    ),
    "unclosed header": (b'"a,b\n', MalformedFile, "line 1: A quote"),
    "escaped quote": (b'a,b\n"x\ny",1\ntea,"1""', MalformedFile, "line 4: A quote"),
    "far surplus": (
        b"a,b\ntea,1" + b"," * 5000 + b"LOST\n",
        MalformedFile,
        "line 2: This record",
    ),
    "surplus token": (
        b'a,b\n"x\n",1\ntea,1,N/A\n',
        MalformedFile,
        "line 4: This record",
    ),
    "latin": (
        b"a,b\ntea,1\ncaf\xe9,2\n",
        BadEncoding,
        "line 3: The bytes are not valid utf-8",
    ),
    "surrogate": (b"a,b\n\xed\xa0\x80,1\n", BadEncoding, "line 2"),
    "false mark": (b"\xff\xfea,b\ntea,1", BadEncoding, "line 1: .* byte-order mark"),
    "other header": (
        b"a,b,c\n",
        MalformedFile,
        "line 1: The files need one common header",
    ),
}


@pytest.fixture(scope="module")
def refusals(spark, tmp_path_factory):
    folders = {
        case: tmp_path_factory.mktemp("in") / "t.csv" for case in MALFORMED_CASES
    }

    def read_case(case):
        folders[case].mkdir()
        (folders[case] / "a sound.csv").write_bytes(b"a,b\n" + b'"x\ny",1\n' * 2000)
        (folders[case] / "damaged one.csv").write_bytes(MALFORMED_CASES[case][0])
        read_table(spark, str(folders[case]))

    return ConcurrentResults(read_case, MALFORMED_CASES)


@pytest.mark.parametrize("case", MALFORMED_CASES)
def test_malformed_file_fails_fast_with_file_name_and_line(refusals, case):
    _, error_type, message = MALFORMED_CASES[case]
    with pytest.raises(error_type, match=f"damaged one.csv, {message}"):
        refusals[case]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_splits_cr_delimited_file_with_mixed_line_endings(
    spark, divide, tmp_path, encoding
):
    rng = random.Random(5)
    records = (",".join([*rng.choices(FIELDS[:-1], k=2), str(i)]) for i in range(60))
    text = (
        "a,b,c\r"
        + "x,y,z\r" * 400
        + "".join(record + rng.choice(LINE_ENDINGS) for record in records)
    )
    (path := tmp_path / "t.csv").write_bytes(text.encode(encoding))
    divide(9)
    assert [
        dialect.line_end for dialect in TextFiles.find(spark, [str(path)]).by_dialect
    ] == ["\r"]
    expected_rows = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    assert replace_nulls_with_empty(read_ordered_rows(spark, path)) == expected_rows


def test_rejects_quoted_field_exceeding_record_line_limit(spark, set_conf, tmp_path):
    set_conf(RECORD_LINES.name, 100)
    (tmp_path / "t.csv").write_text('name\n"Tea\n' + "Mop\n" * 99 + 'Nail 5"\n')
    with pytest.raises(
        MalformedFile, match="line 2: .* not within spark.shelfsort.recordLines"
    ):
        read_table(spark, f"{tmp_path}/t.csv")


# In UTF-16, adjacent bytes across the first three characters form a line feed in either byte order.
MULTIBYTE_TEXT = "\u0a15\u3000\u0a15上🍵"
ENCODING_CASES = {
    ("utf-8-sig", None): MULTIBYTE_TEXT,
    ("utf-8-sig", "cp1252"): "é",
    ("utf-16", None): "上🍵é",
    ("utf-16", "UTF-16"): MULTIBYTE_TEXT,
    ("utf-16-be", "utf-16-be"): MULTIBYTE_TEXT,
    ("cp1252", "Windows-1252"): bytes(range(128, 256)).decode("cp1252", "ignore"),
    ("latin-1", "ISO-8859-1"): "caf\xe9\x80\x85",
    ("koi8-r", "koi8-r"): "чай",
    ("shift_jis", "Shift_JIS"): "緑茶ソ表",
}


@pytest.fixture(scope="module")
def decodings(spark, tmp_path_factory):
    paths = {case: tmp_path_factory.mktemp("in") / "t.csv" for case in ENCODING_CASES}

    def read_case(case):
        text = ENCODING_CASES[case]
        paths[case].write_bytes(
            f'"a",b\r\n{text},1\r\n"\n{text}",{text}'.encode(case[0])
        )
        return read_ordered_rows(
            spark, paths[case], schema="a string, b string", encoding=case[1]
        )

    return ConcurrentResults(read_case, ENCODING_CASES)


@pytest.mark.parametrize("case", ENCODING_CASES, ids=str)
def test_decodes_losslessly_with_bom_or_explicit_encoding(decodings, case):
    text = ENCODING_CASES[case]
    assert decodings[case] == [(text, "1"), (f"\n{text}", text)]


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_handles_split_boundary_inside_utf16_character(
    spark, divide, tmp_path, encoding
):
    rows = [(str(i), f"{MULTIBYTE_TEXT * (i % 4)}\n" * (i % 3)) for i in range(30)]
    text = '\ufeff"the\nid",name\n' + "".join(
        f'{row_id},"{name}"\n' for row_id, name in rows
    )
    (tmp_path / "t.csv").write_bytes(text.encode(encoding))
    divide(13)
    assert read_ordered_rows(spark, tmp_path / "t.csv") == rows


@pytest.mark.parametrize(
    "content, encoding",
    [
        (b"a\n\x81\n", "windows-1252"),
        ("a\nb\n".encode("utf-16") + b"c", None),
        ("a\n\ud83c\n".encode("utf-16", "surrogatepass"), None),
        (b"a\n\x97\n", "shift_jis"),
        ("a,b\n1,2\n".encode("utf-16-le"), None),
    ],
)
def test_rejects_bytes_invalid_for_encoding(spark, tmp_path, content, encoding):
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(BadEncoding, match="t.csv, line"):
        read_table(spark, f"{tmp_path}/t.csv", encoding=encoding)


@pytest.mark.parametrize(
    "content, encoding, message",
    [
        (b"a\n", "klingon", "no encoding called"),
        ("a\n".encode("utf-32"), None, "convert it"),
        (b"", None, "no header"),
        (b"\xef\xbb\xbf\r\n\n", None, "no header"),
    ],
)
def test_rejects_unsupported_encodings_and_empty_files(
    spark, tmp_path, content, encoding, message
):
    (tmp_path / "t.csv").write_bytes(content)
    with pytest.raises(ValueError, match=message):
        read_table(spark, f"{tmp_path}/t.csv", encoding=encoding)


def test_infers_narrowest_lossless_type_per_column(spark, divide, tmp_path):
    # Per column: (common text, its parsed value, last record's text, its parsed value, inferred type).
    columns = [
        ("12", 12, "-9223372036854775808", -(2**63), "bigint"),
        ("12", 12, "N/A", None, "bigint"),
        ('"12"', 12.0, "-0.50", -0.5, "double"),
        ("0.30000000000000004", 0.1 + 0.2, "1.5e-7", 1.5e-7, "double"),
        ("1.5", 1.5, "nan", None, "double"),
        ("TRUE", True, "false", False, "boolean"),
        ("", None, "NA", "NA", "string"),
    ]
    string_fallbacks = [
        "void",
        "007",
        "+49",
        " 1",
        "1.",
        "1E5",
        "true",
        "1.0e999",
        "9223372036854775809",
    ]
    columns += [("12", "12", text, text, "string") for text in string_fallbacks]
    lossy_doubles = ["9007199254740993", "0.12345678901234567890", "1.0e-999"]
    columns += [("0.5", "0.5", text, text, "string") for text in lossy_doubles]
    common_fields, common_values, last_fields, last_values, expected_types = zip(
        *columns
    )
    records = [
        [f"c{i}" for i in range(len(columns))],
        *[common_fields] * 500,
        last_fields,
    ]
    (tmp_path / "t.csv").write_text("\n".join(map(",".join, records)))
    divide(8)

    df = read_table(spark, f"{tmp_path}/t.csv", infer_types=True)
    assert tuple(dtype for _, dtype in df.dtypes) == expected_types
    assert set(map(tuple, df.collect())) == {common_values, last_values}
