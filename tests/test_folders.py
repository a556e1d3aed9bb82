"""Tests for mixed-dialect folders and paths containing glob characters, using synthetic files."""

import gzip
import zlib

import pytest

from shelfsort import run_classification
from shelfsort.operators.model import TextModel
from shelfsort.plans.ingest import ingest
from shelfsort.sources.errors import MalformedFile
from shelfsort.sources.files import read_table, write_table
from shelfsort.sources.filesystem import Storage
from shelfsort.sources.listing import TextFiles
from shelfsort.sources.xlsx import write_sheet
from shelfsort.tuning import DRIVER_FILES
from tests.helpers import assert_rows_equal, frame
from tests.test_csv import MULTIBYTE_TEXT, read_ordered_rows

# File name -> (text, encoding, line ending). The second file's bytes are also valid UTF-8.
EXPORTS = {
    "a.csv": ("café", "utf-8-sig", "\r\n"),
    "b [1].csv": ("Ã©", "cp1252", "\n"),
    "c.csv": (MULTIBYTE_TEXT, "utf-16", "\r\n"),
    "d.csv.gz": ("thé", "utf-8-sig", "\n"),
    "e/deeper/f.csv": ("€ 5", "cp1252", "\r"),
    "g.csv.deflate": ("緑茶", "utf-16", "\r"),
}


def populate_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    files = {"empty.csv": b"", "_SUCCESS": b"x", ".old/h.csv": b"name\nhidden\n"}
    for name, (text, encoding, line_ending) in EXPORTS.items():
        content = line_ending.join(
            ['"name"', text, f'"{text}\n"', "", name, ""]
        ).encode(encoding)
        compress = {"gz": gzip.compress, "deflate": zlib.compress}.get(
            name.split(".")[-1], bytes
        )
        files[name] = compress(content)
    return populate_folder(tmp_path_factory.mktemp("in") / "t.csv", files)


@pytest.mark.parametrize("driver_files", [0, 100])
def test_detects_dialect_per_file(spark, set_conf, exports, driver_files):
    set_conf(DRIVER_FILES.name, driver_files)
    expected_rows = [
        (value,)
        for name, (text, *_) in EXPORTS.items()
        for value in (text, f"{text}\n", name)
    ]
    assert read_ordered_rows(spark, exports, encoding="windows-1252") == expected_rows


def test_above_file_limit_driver_opens_only_files_tasks_cannot_read(
    spark, set_conf, monkeypatch, exports
):
    opened_files = []
    original_read_head = Storage.read_head

    def spy_read_head(storage, path, size):
        opened_files.append(path.rpartition("/")[2])
        return original_read_head(storage, path, size)

    driver_listing = TextFiles.find(spark, [exports])
    monkeypatch.setattr(Storage, "read_head", spy_read_head)
    set_conf(DRIVER_FILES.name, 3)
    assert TextFiles.find(spark, [exports]) == driver_listing
    assert opened_files == ["g.csv.deflate"]


def test_supports_hadoop_only_filesystem(spark, set_conf, exports):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.exports.link./t.csv", f"file://{exports}")
    set_conf(DRIVER_FILES.name, 0)
    files_by_dialect = TextFiles.find(spark, ["viewfs://exports/t.csv"]).by_dialect
    assert list(files_by_dialect) == list(TextFiles.find(spark, [exports]).by_dialect)
    assert sum(map(len, files_by_dialect.values())) == len(EXPORTS)


def test_discovers_partition_columns(spark, tmp_path):
    shops = ["a/b: 100%", "c+d é", "%41", None]
    rows = [("Tea", i % 2, shop) for i, shop in enumerate(shops)]
    df = frame(spark, "name string, month int, shop string", rows)
    df.write.partitionBy("month", "shop").csv(
        path := f"{tmp_path}/year=1/t.csv", header=True
    )

    inferred_df = read_table(spark, path, "name string", infer_types=True)
    assert inferred_df.dtypes == [
        ("name", "string"),
        ("month", "bigint"),
        ("shop", "string"),
    ]
    assert_rows_equal(inferred_df, rows)
    populate_folder(tmp_path / "year=1/t.csv", {"loose.csv": b"name\nMop\n"})
    explicit_schema_df = read_table(spark, path, "name string, month int, shop string")
    assert_rows_equal(explicit_schema_df, [*rows, ("Mop", None, None)])
    with pytest.raises(MalformedFile, match="does not fit"):
        read_table(spark, path, "name string, month int, shop int")


def test_reads_workbooks_recursively(spark, tmp_path):
    files = {name: write_sheet([["name"], [name]]) for name in ("a.xlsx", "may/b.xlsx")}
    assert read_ordered_rows(
        spark, populate_folder(tmp_path / "t{1}.xlsx", files)
    ) == list(zip(files))


def test_literal_path_takes_precedence_over_glob(spark, tmp_path):
    populate_folder(tmp_path, {"e[1].csv": b"name\nTea\n", "e1.csv": b"name\nMop\n"})
    ingested_df, _ = ingest(
        spark, f"{tmp_path}/e[1].csv", f"{tmp_path}/out*[1].parquet"
    )
    assert_rows_equal(ingested_df, [("Tea",)])
    assert_rows_equal(read_table(spark, f"{tmp_path}/e*.csv"), [("Tea",), ("Mop",)])


def test_classification_runs_in_folder_with_glob_characters(spark, tmp_path):
    names = [
        f"{prefix} {i}"
        for prefix in ("Hair Shampoo", "Tea Juice Drink")
        for i in range(12)
    ]
    folder = populate_folder(
        tmp_path / "[2025] {a,b}", {"in.csv": "\n".join(["name", *names]).encode()}
    )
    summary = run_classification(
        spark,
        f"{folder}/in.csv",
        f"{folder}/out.parquet",
        artifacts_dir=f"{folder}/records",
    )
    assert_rows_equal(read_table(spark, summary.output_path).select("name"), zip(names))
    assert TextModel.load(spark, f"{folder}/records/model").is_trained


def test_rejects_output_path_matching_input_glob(spark, tmp_path):
    populate_folder(tmp_path, {"may.csv": b"name\nTea\n"})
    with pytest.raises(ValueError, match="overlaps the input"):
        run_classification(
            spark, f"{tmp_path}/*.csv", artifacts_dir=f"{tmp_path}/records"
        )


@pytest.mark.parametrize("name", ["t.csv", "*.parquet", "t.xlsx"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no file or folder"):
        read_table(spark, f"{tmp_path}/{name}")


def test_rejects_hidden_file_that_spark_would_skip(spark, tmp_path):
    with pytest.raises(ValueError, match="rename it"):
        read_table(
            spark, populate_folder(tmp_path, {"_t.csv": b"name\nTea\n"}) + "/_t.csv"
        )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    write_table(
        frame(spark, "n int", [(1,), (None,), (None,)]), path := f"{tmp_path}/t.csv"
    )
    assert_rows_equal(read_table(spark, path, "n int"), [(1,), (None,), (None,)])
