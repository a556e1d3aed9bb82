"""End-to-end runs with the self-trained model, each returning a run output or artifact."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import canonical_label
from shelfsort.functions.sql import aggregate, literal
from shelfsort.operators.evaluation import TARGET_ACCURACY
from shelfsort.plans.annotate import LoggedAnswers
from shelfsort.plans.run import RunSummary, TargetNotMet, run_classification
from shelfsort.session import create_literal_df, new_scratch_path, run_concurrently
from shelfsort.sources.artifacts import Artifacts
from shelfsort.sources.catalog import SCHEMAS, Catalog

_TRUE_LABEL_COLUMN = "true_super_category"
_OUTPUT_FILENAME = "classified.parquet"
_SUMMARY_SCHEMA = (
    "category_column string, input_rows bigint, unique_categories bigint, used_llm boolean, "
    "trained_ml_model boolean, source_counts map<string, bigint>, "
    "label_counts map<string, bigint>, val_accuracy double, val_f1_macro double, "
    "train_samples bigint, val_samples bigint"
)
_ACCURACY_GATE_SCHEMA = (
    "target_accuracy double, output_rows bigint, samples bigint, accuracy double, failed boolean, "
    "eval_written boolean, summary_written boolean"
)


def classify_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline: classify all rows with rules, prototypes and a self-trained model."""
    return spark.read.parquet(
        _run(Catalog(spark, data_dir), "category_rows").output_path
    )


def classify_table_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with logged annotations to label low-confidence keys and train the model."""
    return spark.read.parquet(
        _run_with_annotations(Catalog(spark, data_dir)).output_path
    )


def unique_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotated run's audit trail: each key's votes, seed label and final decision."""
    summary = _run_with_annotations(Catalog(spark, data_dir))
    return spark.read.parquet(
        Artifacts.latest(spark, summary.artifacts_dir).predictions_path()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main run's summary for monitoring: input sizes, counts and model metrics."""
    summary = _run(Catalog(spark, data_dir), "category_rows")
    record = Artifacts.latest(spark, summary.artifacts_dir).read("run_summary")
    return create_literal_df(spark, [record | record["model_metrics"]], _SUMMARY_SCHEMA)


def classify_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hand-labelled table and return confusion counts by source, with metrics."""
    summary = _run(
        Catalog(spark, data_dir),
        "labelled_categories",
        label_column=_TRUE_LABEL_COLUMN,
        target_accuracy=TARGET_ACCURACY,
    )
    samples_df = spark.read.parquet(summary.output_path).dropna(
        subset=[_TRUE_LABEL_COLUMN, "super_category"]
    )
    group_exprs = [
        f"{canonical_label(_TRUE_LABEL_COLUMN)} AS true_label",
        "super_category",
        "super_category_source",
    ]
    return aggregate(samples_df, group_exprs, "count(*) AS n_rows").selectExpr(
        "*",
        f"{summary.eval_metrics['samples']}L AS samples",
        *(
            f"{literal(summary.eval_metrics[name])} AS {name}"
            for name in ("accuracy", "f1_macro")
        ),
        f"{summary.target_met} AS target_met",
    )


def classify_enforced_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outputs of labelled runs that enforce a lenient and a strict accuracy target."""
    catalog = Catalog(spark, data_dir)
    runs = (
        partial(_run_with_accuracy_target, catalog, target)
        for target in (0.3, TARGET_ACCURACY)
    )
    return create_literal_df(
        spark, run_concurrently(spark, runs), _ACCURACY_GATE_SCHEMA
    )


def reclassify_reviewed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify a labelled table, backing up its existing labels and evaluating against them."""
    summary = _run(
        Catalog(spark, data_dir), "reviewed_categories", label_column="super_category"
    )
    return spark.read.parquet(summary.output_path)


def _run(
    catalog: Catalog, table: str, folder: str | None = None, **options: Any
) -> RunSummary:
    folder = folder or new_scratch_path(catalog.spark, "run")
    return run_classification(
        catalog.spark,
        catalog.path(table),
        f"{folder}/{_OUTPUT_FILENAME}",
        artifacts_dir=folder,
        schema=SCHEMAS[table],
        taxonomy=catalog.taxonomy(),
        **options,
    )


def _run_with_annotations(catalog: Catalog) -> RunSummary:
    logged_answers = LoggedAnswers(
        catalog.table("annotation_requests"), catalog.table("annotation_replies")
    )
    return _run(catalog, "category_rows", answers=logged_answers)


def _run_with_accuracy_target(catalog: Catalog, target: float) -> dict[str, Any]:
    folder = new_scratch_path(catalog.spark, "run")
    gate_options = {
        "label_column": _TRUE_LABEL_COLUMN,
        "target_accuracy": target,
        "enforce_target": True,
    }
    try:
        _run(catalog, "labelled_categories", folder, **gate_options)
        failed = False
    except TargetNotMet:
        failed = True
    artifacts = Artifacts.latest(catalog.spark, folder)
    eval_metrics = artifacts.read("eval_metrics")
    return (eval_metrics or {}) | {
        "target_accuracy": target,
        "output_rows": catalog.spark.read.parquet(
            f"{folder}/{_OUTPUT_FILENAME}"
        ).count(),
        "failed": failed,
        "eval_written": eval_metrics is not None,
        "summary_written": artifacts.read("run_summary") is not None,
    }
