"""Tests for failure recovery, idempotency and incremental loading in stores and streams."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfsort.operators.model import TrainingSet
from shelfsort.operators.replies import parse_answers, resolve_batch_status
from shelfsort.plans.annotate import open_answer_store
from shelfsort.plans.backfill import MonthlyBackfill
from shelfsort.plans.category_map import CategoryMap
from shelfsort.queries.decisions import final_decision
from shelfsort.queries.evaluation import truth_by_key
from shelfsort.queries.prototypes import build_frozen_scorer
from shelfsort.session import new_scratch_path
from shelfsort.sources.batch_table import BatchTable
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.filesystem import Storage
from shelfsort.streaming.inboxes import ReplyIngestionJob, UploadIngestionJob
from shelfsort.streaming.job import RECEIVED_EPOCH_SECONDS, deduplicate_deliveries
from shelfsort.streaming.monitors import AccuracyMonitor, DailyLabelCounts, KeyRegistry
from shelfsort.streaming.scoring import FrozenClassifier, ModelScorer
from tests import brute_force as brute
from tests import made_up
from tests.expected import truncate_to_month
from tests.helpers import assert_rows_equal


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects a failure before or after the next commit in a directory."""
    original_write_json = Storage.write_json

    def inject_failure(directory, after=False):
        def failing_write_json(storage, path, record):
            if after or not path.startswith(directory):
                original_write_json(storage, path, record)
            if path.startswith(directory):
                monkeypatch.setattr(Storage, "write_json", original_write_json)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Storage, "write_json", failing_write_json)

    return inject_failure


def write_input_file(input_catalog, table_name, file_stem, rows):
    table_dir = Path(input_catalog.path(table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    made_up.write_rows(table_dir / f"{file_stem}.parquet", table_name, rows)


def frozen_classifier(catalog, taxonomy):
    scorer = build_frozen_scorer(catalog, taxonomy)
    return lambda job_dir: FrozenClassifier(catalog.spark, job_dir, taxonomy, scorer)


def model_scorer(catalog, taxonomy):
    model_path = new_scratch_path(catalog.spark, "model")
    TrainingSet.of(
        truth_by_key(catalog.spark, catalog.folder), "true_label"
    ).fit().save(model_path)
    return lambda job_dir: ModelScorer(catalog.spark, job_dir, model_path)


def make_taxonomy_job_factory(job_cls):
    return lambda catalog, taxonomy: lambda job_dir: job_cls(
        catalog.spark, job_dir, taxonomy
    )


STREAMS = {
    "classifier": ("category_rows", frozen_classifier),
    "model": ("category_rows", model_scorer),
    "registry": ("category_rows", make_taxonomy_job_factory(KeyRegistry)),
    "daily counts": ("category_rows", make_taxonomy_job_factory(DailyLabelCounts)),
    "accuracy": ("labelled_categories", make_taxonomy_job_factory(AccuracyMonitor)),
    "uploads": ("category_files", make_taxonomy_job_factory(UploadIngestionJob)),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_independent_of_order_batching_and_restarts(
    spark, catalog, taxonomy, tmp_path, stop_once, name
):
    table_name, build_job_factory = STREAMS[name]
    make_job = build_job_factory(catalog, taxonomy)
    expected_rows = (
        make_job(f"{tmp_path}/whole").catch_up(catalog.stream(table_name)).collect()
    )

    input_catalog = Catalog(spark, f"{tmp_path}/inbox")
    job_dir = f"{tmp_path}/pieces"
    rows = made_up.generate_tables()[table_name]
    random.Random(3).shuffle(rows)
    write_input_file(input_catalog, table_name, "first", rows[::2])
    make_job(job_dir).catch_up(input_catalog.stream(table_name))
    write_input_file(input_catalog, table_name, "second", rows[1::2])
    stop_once(job_dir, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        make_job(job_dir).catch_up(input_catalog.stream(table_name))
    write_input_file(input_catalog, table_name, "empty", [])
    assert_rows_equal(
        make_job(job_dir).catch_up(input_catalog.stream(table_name, files_per_batch=1)),
        expected_rows,
    )


def test_deduplication_scans_only_batches_with_overlapping_time_range(spark, tmp_path):
    def create_batch_df(days):
        timestamp_expr = "timestamp_ntz '2025-01-01 00:00:00.5' + make_dt_interval(int(id)) AS received_at"
        return (
            spark.range(days.start, days.stop)
            .coalesce(1)
            .selectExpr("id AS row_id", timestamp_expr)
        )

    schema = "row_id bigint, received_at timestamp_ntz"
    history_table = BatchTable(
        spark, str(tmp_path), schema, indexed_by=RECEIVED_EPOCH_SECONDS
    )
    for days in (range(10), range(0), range(10, 20), range(50, 60)):
        history_table.write(create_batch_df(days))
    deduplicated_df = deduplicate_deliveries(
        create_batch_df(range(19, 22)), history_table
    )
    assert_rows_equal(deduplicated_df.select("row_id"), [(20,), (21,)])
    assert ["/batch-2-" in file for file in deduplicated_df.inputFiles()] == [True]


def test_replies_can_arrive_before_requests_and_be_superseded(
    spark, expected, tmp_path, stop_once
):
    input_catalog = Catalog(spark, f"{tmp_path}/inbox")
    job = ReplyIngestionJob(spark, f"{tmp_path}/job")
    requests = expected.table("annotation_requests")
    replies = expected.table("annotation_replies")

    def run_job():
        streams = input_catalog.stream("annotation_requests"), input_catalog.stream(
            "annotation_replies"
        )
        return job.catch_up(job.combine(*streams))

    write_input_file(input_catalog, "annotation_requests", "first", requests[::2])
    write_input_file(
        input_catalog,
        "annotation_replies",
        "first",
        [r for r in replies if r.attempt > 1],
    )
    initial_answers = set(map(tuple, run_job().collect()))
    write_input_file(input_catalog, "annotation_requests", "second", requests[1::2])
    write_input_file(
        input_catalog,
        "annotation_replies",
        "second",
        [r for r in replies if r.attempt < 3],
    )
    stop_once(job.answers.folder)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    assert initial_answers - set(expected.stream_annotation_replies())
    assert_rows_equal(run_job(), expected.stream_annotation_replies())
    malformed_replies = {
        r[:3] for r in replies if brute.extract_reply_json(r.response) is None
    }
    assert_rows_equal(job.quarantine.read(), malformed_replies)


def test_interrupted_backfill_resumes_without_reprocessing_months(
    spark, catalog, taxonomy, expected, tmp_path, stop_once
):
    input_df = catalog.table("category_rows")
    backfill = MonthlyBackfill(spark, str(tmp_path), taxonomy)
    backfill.run(input_df.filter("received_at < '2025-02-01'"))
    january_files = set(tmp_path.glob("rows/month=2025-01-01/*"))
    stop_once(backfill.store.folder)
    with pytest.raises(InterruptedError):
        backfill.run(input_df, months_scored_together=1)
    assert backfill.finished_months() == ["2025-01-01"]
    backfill.run(input_df)
    backfill.run(input_df)

    expected_by_key = {row[0]: row for row in expected.classify_monthly_backfill()}
    assert_rows_equal(backfill.store.read(), expected_by_key.values())
    assert (
        january_files and set(tmp_path.glob("rows/month=2025-01-01/*")) == january_files
    )
    expected_rows = [
        (
            *row,
            *expected_by_key.get(brute.key(row[3]), brute.NO_VOTE)[-3:],
            truncate_to_month(row.received_at),
        )
        for row in expected.rows
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rows"), expected_rows)


def test_answer_upsert_is_idempotent_and_order_independent(
    spark, catalog, expected, tmp_path, stop_once
):
    batches_df = resolve_batch_status(
        *map(catalog.table, ["annotation_requests", "annotation_replies"])
    )
    answers_df = parse_answers(batches_df, "received_at").checkpoint()
    store = open_answer_store(spark, str(tmp_path))
    store.write(answers_df.filter("month(received_at) = 3"))
    march_rows = store.read().collect()
    stop_once(store.folder)
    with pytest.raises(InterruptedError):
        store.write(answers_df)
    assert_rows_equal(store.read(), march_rows)
    for month in [2, 1] * 9:
        store.write(answers_df.filter(f"month(received_at) = {month}"))
    assert any("merged" in file for file in store.read().inputFiles())
    assert_rows_equal(
        store.read().drop("item_index"), expected.annotation_store_upsert()
    )


def test_category_map_merge_is_atomic_and_idempotent(
    spark, catalog, expected, tmp_path, stop_once
):
    category_map = CategoryMap(spark, str(tmp_path))
    category_map.import_sheet(catalog.table("reviewed_categories"))
    imported_rows = category_map.table.read().collect()
    decisions_df = final_decision(spark, catalog.folder).checkpoint()
    stop_once(category_map.folder)
    with pytest.raises(InterruptedError):
        category_map.merge(decisions_df)
    assert_rows_equal(category_map.table.read(), imported_rows)
    category_map.merge(decisions_df)
    category_map.merge(decisions_df)
    entries_df = category_map.table.read().drop("previous_label", "action")
    assert_rows_equal(entries_df, [row[:4] for row in expected.category_map_upsert()])
