"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators.model import TrainingSet
from shelfsort.queries.evaluation import truth_by_key
from shelfsort.queries.prototypes import build_frozen_scorer
from shelfsort.session import new_scratch_path
from shelfsort.sources.catalog import Catalog
from shelfsort.streaming.inboxes import ReplyIngestionJob, UploadIngestionJob
from shelfsort.streaming.monitors import AccuracyMonitor, DailyLabelCounts, KeyRegistry
from shelfsort.streaming.scoring import FrozenClassifier, ModelScorer


def stream_classify_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming rows and classify them using rules and a pre-fitted vocabulary."""
    catalog = Catalog(spark, data_dir)
    taxonomy = catalog.taxonomy()
    scorer = build_frozen_scorer(catalog, taxonomy)
    job = FrozenClassifier(
        spark, new_scratch_path(spark, "classifier"), taxonomy, scorer
    )
    return job.catch_up(catalog.stream("category_rows")).drop("received_at")


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming rows with a saved model trained on hand-labelled data."""
    job_dir = new_scratch_path(spark, "scorer")
    TrainingSet.of(truth_by_key(spark, data_dir), "true_label").fit().save(
        f"{job_dir}/model"
    )
    job = ModelScorer(spark, job_dir, f"{job_dir}/model")
    return job.catch_up(Catalog(spark, data_dir).stream("category_rows"))


def stream_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of all observed keys and flag those that need annotation."""
    catalog = Catalog(spark, data_dir)
    job = KeyRegistry(
        spark, new_scratch_path(spark, "registry"), catalog.rule_taxonomy()
    )
    return job.catch_up(catalog.stream("category_rows"))


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and spend by day and rule label, including rows arriving weeks late."""
    catalog = Catalog(spark, data_dir)
    job = DailyLabelCounts(
        spark, new_scratch_path(spark, "daily-counts"), catalog.rule_taxonomy()
    )
    return job.catch_up(catalog.stream("category_rows"))


def stream_annotation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the cleaned annotations for each batch as requests and replies arrive."""
    catalog = Catalog(spark, data_dir)
    job = ReplyIngestionJob(spark, new_scratch_path(spark, "replies"))
    requests_df = catalog.stream("annotation_requests")
    replies_df = catalog.stream("annotation_replies")
    return job.catch_up(job.combine(requests_df, replies_df))


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rule scorer's monthly accuracy against the target as hand labels arrive."""
    catalog = Catalog(spark, data_dir)
    job = AccuracyMonitor(
        spark, new_scratch_path(spark, "accuracy"), catalog.rule_taxonomy()
    )
    return job.catch_up(catalog.stream("labelled_categories"))


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and store the records of each incoming upload, then emit an ingestion receipt."""
    catalog = Catalog(spark, data_dir)
    job = UploadIngestionJob(
        spark, new_scratch_path(spark, "inbox"), catalog.taxonomy()
    )
    return job.catch_up(catalog.stream("category_files"))
