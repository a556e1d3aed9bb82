"""Tests for job side outputs: quarantine tables and metrics."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfsort.queries import streams, uploads
from shelfsort.session import get_shared_folder
from shelfsort.streaming.inboxes import UploadIngestionJob
from shelfsort.streaming.monitors import DailyLabelCounts
from tests import brute_force as brute
from tests.helpers import assert_rows_equal


@pytest.fixture
def run(spark, odd_tables):
    """Provide a job runner that returns the rows and the single new folder with a given prefix."""

    def run_job(job, prefix):
        shared_dir = Path(urlparse(get_shared_folder(spark)).path)
        existing_folders = set(shared_dir.glob(f"{prefix}-*"))
        rows = job(spark, odd_tables).collect()
        (folder,) = set(shared_dir.glob(f"{prefix}-*")) - existing_folders
        return rows, str(folder)

    return run_job


@pytest.fixture(scope="module")
def rejected(expected):
    files = expected.table("category_files")
    status_rows = ((*file[:2], expected.uploads[file.file_id][0]) for file in files)
    return [row for row in status_rows if row[2] != "ok"]


def test_unreadable_uploads_are_quarantined_with_reason(spark, run, rejected):
    _, folder = run(uploads.csv_upload_cells, "rejected-uploads")
    assert_rows_equal(
        spark.read.parquet(folder), [row for row in rejected if "column" not in row[2]]
    )


def test_unclassifiable_uploads_are_quarantined(spark, run, rejected):
    _, folder = run(uploads.classify_csv_uploads, "uploads")
    assert_rows_equal(spark.read.parquet(f"{folder}/quarantine"), rejected)


def test_streaming_ingestion_quarantines_same_uploads_as_batch(
    spark, run, rejected, taxonomy
):
    _, folder = run(streams.stream_csv_uploads, "inbox")
    assert_rows_equal(
        UploadIngestionJob(spark, folder, taxonomy).quarantine.read(), rejected
    )


def test_rows_missing_event_time_or_name_are_quarantined_once(
    spark, run, expected, taxonomy
):
    _, folder = run(streams.stream_daily_label_counts, "daily-counts")
    expected_rows = {
        (row.row_id, "blank_name" if row.recorded_at else "no_event_time")
        for row in expected.rows
        if not (row.recorded_at and brute.key(row.category_name))
    }
    quarantine_df = DailyLabelCounts(spark, folder, taxonomy).quarantine.read()
    assert_rows_equal(quarantine_df.select("row_id", "reason"), expected_rows)
