"""Evaluate retailer-provided and predicted labels against human-labelled ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import LABELS, label_slug
from shelfsort.functions.sql import literal
from shelfsort.operators import diagnostics
from shelfsort.operators.annotation import attach_answers
from shelfsort.operators.configs import valid_thresholds
from shelfsort.operators.decision import assign_final_labels
from shelfsort.operators.evaluation import (
    count_true_labels,
    evaluate,
    majority_vote_labels,
    compute_per_label_metrics,
    with_target_met,
)
from shelfsort.plans.scoring import score_keys
from shelfsort.queries.annotation import get_latest_answers
from shelfsort.session import new_scratch_path
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.files import write_and_reload

_TRUE_LABEL_COLUMN = "true_super_category"
_CLAIMED_LABEL_COLUMN = "claimed_super_category"


def evaluate_label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write accuracy, macro-F1 and support for retailer-provided labels."""
    support_exprs = (
        f"coalesce(support[{literal(label)}], 0) AS support_{label_slug(label)}"
        for label in LABELS
    )
    metrics_df = evaluate(
        _read_labelled_categories(spark, data_dir),
        _TRUE_LABEL_COLUMN,
        _CLAIMED_LABEL_COLUMN,
    )
    return write_and_reload(
        metrics_df.selectExpr("* EXCEPT (support)", *support_exprs),
        new_scratch_path(spark, "metrics"),
    )


def eval_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of retailer-provided labels for each super-category."""
    return compute_per_label_metrics(
        _read_labelled_categories(spark, data_dir),
        _TRUE_LABEL_COLUMN,
        _CLAIMED_LABEL_COLUMN,
    )


def accuracy_gate_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each retailer's own labels meet the accuracy target."""
    return with_target_met(
        evaluate(
            _read_labelled_categories(spark, data_dir),
            _TRUE_LABEL_COLUMN,
            _CLAIMED_LABEL_COLUMN,
            by=["retailer"],
        )
    )


def truth_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text, duplicate and conflicting manual labels per key by majority vote."""
    return majority_vote_labels(_read_labelled_categories(spark, data_dir))


def eval_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cascade's confusion matrix, counting both rows and category names."""
    return diagnostics.confusion(
        assign_final_labels(_score_labelled_keys(spark, data_dir))
    )


def top_misclassified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 misclassified names per true label by accuracy impact, with causes."""
    return diagnostics.top_misclassifications(
        assign_final_labels(_score_labelled_keys(spark, data_dir)), count=20
    )


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer and both cascades against the same ground truth."""
    votes = attach_answers(
        _score_labelled_keys(spark, data_dir), get_latest_answers(spark, data_dir)
    )
    return diagnostics.compare_scorers(votes)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how accuracy varies with confidence for each decision source."""
    votes = attach_answers(
        _score_labelled_keys(spark, data_dir), get_latest_answers(spark, data_dir)
    )
    return diagnostics.calibration_report(assign_final_labels(votes))


def config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cascade's accuracy for every valid config, for threshold tuning."""
    thresholds_df = valid_thresholds(Catalog(spark, data_dir).table("run_configs"))
    votes = _score_labelled_keys(spark, data_dir)
    return diagnostics.sweep_settings(
        votes, get_latest_answers(spark, data_dir), thresholds_df
    )


def _read_labelled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("labelled_categories")


def _score_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_keys(
        count_true_labels(_read_labelled_categories(spark, data_dir)),
        Catalog(spark, data_dir).taxonomy(),
    )
