"""Tests for atomic table replacement, row order and file ingestion (synthetic data)."""

import csv
import itertools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfsort import run_classification
from shelfsort.plans.ingest import (
    Delivery,
    ingest,
    ingest_workbooks,
    publish_deliveries,
)
from shelfsort.queries.uploads import RANGE_LIST_SCHEMA, workbook_ingest
from shelfsort.sources.errors import MalformedFile
from shelfsort.sources.files import read_table, stage_table, write_table
from shelfsort.sources.filesystem import Storage
from shelfsort.sources.publishing import ConcurrentWriteError, VersionedTableDirectory
from shelfsort.sources.xlsx import read_first_sheet, write_sheet
from shelfsort.tuning import BROADCAST_BYTES
from tests.helpers import assert_rows_equal


def local(path):
    return Path(path.removeprefix("file:"))


def make_three_part_writer(text):
    def write(directory):
        local(directory).mkdir(parents=True)
        for i in range(3):
            (local(directory) / f"part-{i}-{text}").write_text(text)

    return write


def content(table_dir):
    paths = map(local, table_dir.locations())
    files = (path.glob("part-*") if path.is_dir() else [path] for path in paths)
    return sorted(file.read_text() for file in itertools.chain(*files))


def inject_rename_failure(monkeypatch, fail_at, file_by_file):
    """Fail rename number ``fail_at`` (0-based). ``file_by_file`` simulates object store moves."""
    original_rename = Storage.rename
    call_counter = itertools.count()

    def failing_rename(storage, path, target):
        if file_by_file and local(path).is_dir():
            local(target).mkdir()
            for file in sorted(local(path).iterdir()):
                (local(target) / file.name).write_bytes(file.read_bytes())
                failing_rename(storage, str(file), f"{target}/{file.name}")
        elif next(call_counter) == fail_at:
            raise OSError("The connection was lost.")
        else:
            original_rename(storage, path, target)

    monkeypatch.setattr(Storage, "rename", failing_rename)


@pytest.mark.parametrize(
    "file_by_file, fatal",
    [*itertools.product([False], range(5)), *zip([True] * 9, range(9))],
)
def test_publish_failure_at_any_step_leaves_complete_table(
    spark, tmp_path, monkeypatch, file_by_file, fatal
):
    table_dir = VersionedTableDirectory(spark, f"{tmp_path}/t.parquet")
    table_dir.publish(make_three_part_writer("old"))
    inject_rename_failure(monkeypatch, fatal, file_by_file)
    with pytest.raises(OSError):
        table_dir.publish(make_three_part_writer("new"))
    expected_content = ["new" if fatal else "old"] * 3
    assert content(table_dir) == expected_content

    table_dir.recover()
    assert (
        table_dir.locations() == [table_dir.path]
        and content(table_dir) == expected_content
    )
    table_dir.publish(make_three_part_writer("next"))
    assert content(table_dir) == ["next"] * 3
    table_dir.roll_back()
    assert content(table_dir) == expected_content


def test_table_is_readable_between_renames(spark, tmp_path, monkeypatch):
    write_table(spark.range(3), path := f"{tmp_path}/t.parquet")
    inject_rename_failure(monkeypatch, 3, file_by_file=False)
    with pytest.raises(OSError):
        write_table(read_table(spark, path).selectExpr("id + 10 AS id"), path)
    assert not Path(path).exists()
    assert_rows_equal(read_table(spark, path), [(10,), (11,), (12,)])


@pytest.mark.parametrize("name", ["t.parquet", "t.csv", "t.xlsx"])
def test_failed_write_keeps_old_table_and_leaves_no_temp_files(spark, tmp_path, name):
    write_table(spark.range(3), f"{tmp_path}/{name}")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        write_table(
            spark.range(99).filter("assert_true(id < 98) IS NULL"), f"{tmp_path}/{name}"
        )
    assert {path for path in tmp_path.rglob("*") if path.is_file()} <= paths_before
    assert all(path.exists() for path in paths_before)
    with pytest.raises(FileNotFoundError, match="not replaced any"):
        VersionedTableDirectory(spark, f"{tmp_path}/{name}").roll_back()


def test_malformed_input_leaves_output_and_artifacts_unchanged(spark, tmp_path):
    (source := tmp_path / "in.csv").write_text("name\nTea\n")
    ingest(spark, str(source), output := f"{tmp_path}/out.parquet")
    source.write_text("name\nTea,surplus\n")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(MalformedFile):
        ingest(spark, str(source), output)
    with pytest.raises(MalformedFile):
        run_classification(
            spark, str(source), output, artifacts_dir=f"{tmp_path}/records"
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_stale_concurrent_writer_does_not_overwrite_newer_table(spark, tmp_path):
    table_dir = VersionedTableDirectory(spark, f"{tmp_path}/t.parquet")
    with pytest.raises(ConcurrentWriteError), table_dir.staged(
        make_three_part_writer("slow")
    ):
        table_dir.publish(make_three_part_writer("fast"))
    assert content(table_dir) == ["fast"] * 3
    assert not list(tmp_path.rglob("*slow"))


def test_staged_tables_are_published_only_after_all_writes_succeed(spark, tmp_path):
    first_path, second_path = (
        f"{tmp_path}/{name}.parquet" for name in ("one", "other")
    )
    with pytest.raises(PySparkException), stage_table(spark.range(1), first_path):
        write_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), second_path)
    assert not list(tmp_path.rglob("part-*"))
    with stage_table(spark.range(1), first_path), stage_table(
        spark.range(2), second_path
    ):
        assert not list(tmp_path.glob("*.parquet"))
    assert [len(pq.read_table(path)) for path in (first_path, second_path)] == [1, 2]


def test_late_run_failure_keeps_previous_output_and_predictions(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("No space is left.")

    table_paths = [
        f"{tmp_path}/out.parquet",
        f"{tmp_path}/records/unique_category_predictions.parquet",
    ]
    for path in table_paths:
        VersionedTableDirectory(spark, path).publish(make_three_part_writer("old"))
    (source := tmp_path / "in.csv").write_text("name\nTea\n")
    monkeypatch.setattr("shelfsort.plans.run._save_model", raise_disk_full)
    with pytest.raises(OSError, match="No space"):
        run_classification(
            spark, str(source), table_paths[0], artifacts_dir=f"{tmp_path}/records"
        )
    assert [content(VersionedTableDirectory(spark, path)) for path in table_paths] == [
        ["old"] * 3
    ] * 2
    assert len(list(tmp_path.rglob("part-*"))) == 6


def test_only_valid_deliveries_replace_table(spark, tmp_path):
    def create_delivery(name, data, **options):
        (tmp_path / name).write_bytes(data)
        return Delivery(f"{tmp_path}/{name}", **options)

    deliveries = [
        create_delivery("1.csv", b"name\nTea\nN/A\n"),
        create_delivery("2.csv", b'name\n"Mop\n'),
        create_delivery("3.csv", b"name\nCaf\xe9\n"),
        create_delivery(
            "4.csv", b"name\nMop\n", prepare=lambda df: df.selectExpr("int(name)")
        ),
        create_delivery("5.csv", b"title\nMop\n"),
        create_delivery("6.csv", b"name\nCaf\xe9\n", encoding="cp1252"),
    ]
    table_path = f"{tmp_path}/t.parquet"
    history = [
        (result.status, pq.read_table(table_path)["name"].to_pylist())
        for result in publish_deliveries(spark, deliveries, table_path, "name string")
    ]
    initial_statuses = (
        "published",
        "malformed",
        "bad_encoding",
        "stopped",
        "malformed",
    )
    assert history == [
        *((status, ["Tea", None]) for status in initial_statuses),
        ("published", ["Café"]),
    ]


@pytest.mark.parametrize(
    "source, target, budget",
    [("csv", "parquet", 1 << 20), ("parquet", "csv", 400), ("xlsx", "xlsx", 400)],
)
def test_output_part_files_preserve_input_row_order(
    spark, set_conf, tmp_path, source, target, budget
):
    def read_first_column(directory):
        for part in sorted(Path(directory).glob("part-*")):
            if part.suffix == ".parquet":
                yield from pq.read_table(part)[0].to_pylist()
            elif part.suffix == ".csv":
                yield from (
                    int(row[0]) for row in list(csv.reader(part.open(newline="")))[1:]
                )
            else:
                yield from (
                    row[0] for row in list(read_first_sheet(part.read_bytes()))[1:]
                )

    name_expr = "CASE id % 4 WHEN 0 THEN 'Tea' WHEN 1 THEN ' ' WHEN 2 THEN 'Kite\\n' || id END AS name"
    input_df = spark.range(900, numPartitions=5).selectExpr(
        "hash(id DIV 2) AS _place", name_expr
    )
    write_table(input_df, path := f"{tmp_path}/in.{source}")
    set_conf(BROADCAST_BYTES.name, budget)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 2000)
    output = f"{tmp_path}/out.{target}"
    options = {
        "artifacts_dir": f"{tmp_path}/records",
        "infer_types": True,
        "keep_order": True,
    }
    run_classification(spark, path, output, **options)

    assert len(list(Path(output).glob("part-*"))) > 1
    assert list(read_first_column(output)) == list(read_first_column(path))
    assert read_table(spark, output).columns[:3] == ["_place", "name", "super_category"]


def test_workbooks_with_different_layouts_are_conformed_to_one_schema(spark, tmp_path):
    timestamp = datetime(2025, 3, 30, 1, 59, 59, 700_000)
    header = [
        "Category_Name",
        "price",
        "category_name",
        "sku",
        "listed_at",
        "sku",
        "active",
    ]
    records = [
        ["x", 2, " Tea ", "007", timestamp, "x", True],
        [],
        [None, 0.5, 1001.0, 7],
    ]
    records.append(["x", "", "NA"])
    files = [
        write_sheet([header, *records, [None, ""]]),
        write_sheet([["units", "category_name"], [3.0, "Mop"], ["many", None]]),
        write_sheet([header]),
        write_sheet([[], header, *records]),
        write_sheet([]),
        write_sheet([header, *records])[:-40],
        b"category_name\nTea\n",
        b"",
    ]
    workbooks_df = spark.createDataFrame(
        list(enumerate(files)), "file int, content binary"
    )
    paths = (f"{tmp_path}/table.parquet", f"{tmp_path}/quarantine.parquet")
    valid_df, quarantine_df = ingest_workbooks(
        workbooks_df, RANGE_LIST_SCHEMA, "category_name", *paths
    )
    nulls = (None,) * 6
    expected_rows = [
        (0, 1, "007", " Tea ", None, 2.0, datetime(2025, 3, 30, 2), True),
        (0, 2, *nulls),
        (0, 3, "7", "1001", None, 0.5, None, None),
        (0, 4, *nulls),
        (1, 1, None, "Mop", 3, None, None, None),
        (1, 2, *nulls),
    ]
    assert_rows_equal(valid_df, expected_rows)
    reasons = ["no_records", *["no_category_column"] * 2, *["unreadable"] * 3]
    assert_rows_equal(
        quarantine_df.select("file", "reason"), enumerate(reasons, start=2)
    )


def test_each_sample_workbook_is_fully_ingested_or_quarantined(spark, sample_tables):
    result_df = workbook_ingest(spark, sample_tables)
    schema_ddl = ", ".join(map(" ".join, result_df.dtypes))
    rows = result_df.collect()
    assert (
        schema_ddl
        == f"workbook_id bigint, record_no bigint, status string, {RANGE_LIST_SCHEMA}"
    )
    files = pq.read_table(f"{sample_tables}/category_workbooks.parquet").to_pylist()
    for file in files:
        file_rows = sorted(
            (row for row in rows if row[0] == file["workbook_id"]),
            key=lambda row: row[1],
        )
        if file_rows[0].status == "ok":
            header, *records = read_first_sheet(file["content"])
            assert [row.record_no for row in file_rows] == list(
                range(1, len(records) + 1)
            )
            for column in ("units", "price", "active"):
                cells = [dict(zip(header, record)).get(column) for record in records]
                assert [row[column] for row in file_rows] == [
                    None if type(c) is str else c for c in cells
                ]
        else:
            assert [row[1:2] + row[3:] for row in file_rows] == [(0, *[None] * 6)]
    assert sum(row.status == "ok" for row in rows) > len(files)
