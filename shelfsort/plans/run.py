"""End-to-end run: classify a table, write output and artifacts, and check the accuracy target."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import permutations
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import OTHER
from shelfsort.grocery import GROCERY
from shelfsort.operators.keys import KEY, find_category_column, require_column
from shelfsort.operators.model import METRIC_COLUMNS
from shelfsort.operators.reports import count_by_label_and_source
from shelfsort.plans.annotate import AnswerSource, LiveAnswers
from shelfsort.plans.classify import VOTE_COLUMNS, Classification, classify
from shelfsort.session import collect_bounded, run_concurrently
from shelfsort.settings import Settings
from shelfsort.sources.artifacts import Artifacts
from shelfsort.sources.files import (
    check_replaceable,
    default_output_path,
    infer_format,
    read_table,
    stage_table,
    with_missing_as_null,
)
from shelfsort.sources.filesystem import Storage
from shelfsort.taxonomy import Taxonomy

_MAX_COUNTED_GROUPS = 100_000


class TargetNotMet(RuntimeError):
    """Raised when the accuracy of a labelled run is below the enforced target."""

    def __init__(self, accuracy: float, target: float):
        super().__init__(
            f"Accuracy {accuracy:.4f} is below the target of {target:.4f}."
        )
        self.accuracy = accuracy
        self.target = target


@dataclass(frozen=True)
class RunSummary:
    """Summary of a completed run. Source and label counts refer to rows, not keys."""

    input_path: str
    output_path: str
    artifacts_dir: str
    category_column: str
    input_rows: int
    unique_categories: int
    used_llm: bool
    trained_ml_model: bool
    source_counts: dict[str, int]
    label_counts: dict[str, int]
    model_metrics: dict[str, float]
    eval_metrics: dict[str, Any]
    target_accuracy: float | None
    target_met: bool | None


def load_settings(
    spark: SparkSession,
    config_path: str | None,
    llm_batch_size: int | None = None,
    llm_model: str | None = None,
) -> Settings:
    """Load settings from a YAML file, or use the defaults. The LLM arguments override either."""
    yaml_text = Storage(spark).read_text(config_path) if config_path else None
    return Settings.from_yaml(yaml_text, llm_batch_size, llm_model)


def run_classification(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    *,
    artifacts_dir: str,
    config: str | Settings | None = None,
    category_column: str | None = None,
    schema: str | None = None,
    encoding: str | None = None,
    infer_types: bool = False,
    keep_order: bool = False,
    taxonomy: Taxonomy = GROCERY,
    dictionary: DataFrame | None = None,
    answers: AnswerSource | None = None,
    label_column: str | None = None,
    target_accuracy: float | None = None,
    enforce_target: bool = False,
) -> RunSummary:
    """Classify the table at ``input_path`` and write the result, by default next to the input.

    Arguments and input files are validated before anything is written. The output and predictions
    tables replace those of a previous run only after both are staged and the model is saved. The
    summary is written last, so its presence marks the run as complete.

    Args:
        config: A Settings instance, or the path to a YAML file that overrides the defaults.
        category_column: The column to classify; detected by name or type if None.
        schema: The input schema as a DDL string, for CSV and Parquet.
        encoding: CSV input encoding. Not needed for UTF-8 or files with a byte-order mark.
        infer_types: Infer column types for CSV without a schema, where the cast is lossless.
        keep_order: Preserve the input row order, at the cost of one shuffle.
        dictionary: A keyword table of any size that replaces the rule scorer's keywords.
        answers: Enables the annotator. Live answers are cached in ``artifacts_dir``, so later
            runs using that directory only request keys without an answer.
        label_column: A column of ground-truth labels to evaluate against.
        enforce_target: Raise :class:`TargetNotMet` if accuracy is below the target, after
            everything except the summary has been written.
    """
    settings = config if isinstance(config, Settings) else load_settings(spark, config)
    output_path = output_path or default_output_path(input_path)
    _validate_paths(spark, input_path, output_path, artifacts_dir)
    df = read_table(
        spark,
        input_path,
        schema,
        encoding=encoding,
        infer_types=infer_types,
        with_order=keep_order,
    )
    order_by = df.columns[-1] if keep_order else None
    df, category_column = _prepare_input(
        df, input_path, schema, category_column, label_column
    )

    artifacts = Artifacts.begin(spark, artifacts_dir, settings)
    if isinstance(answers, LiveAnswers) and not answers.store:
        answers = replace(answers, store=artifacts.answers_path)
    result = classify(
        df,
        taxonomy,
        settings,
        category_column=category_column,
        label_column=label_column,
        dictionary=dictionary,
        answers=answers,
        annotation_folder=artifacts.annotation_path,
    )
    suffix = "parquet" if infer_format(output_path) == "parquet" else "csv"
    staged_output = stage_table(result.rows, output_path, order_by=order_by)
    staged_predictions = stage_table(
        _sort_votes(result), artifacts.predictions_path(suffix)
    )
    with ExitStack() as stack:
        actions = [
            partial(stack.enter_context, staged_output),
            partial(stack.enter_context, staged_predictions),
            partial(_save_model, result, artifacts),
            partial(_evaluate, result, taxonomy, artifacts),
            partial(_count_decisions, result),
        ]
        _, _, model_metrics, eval_metrics, counts = run_concurrently(
            spark, actions, len(actions)
        )

    target_met = None
    if eval_metrics and target_accuracy is not None:
        target_met = eval_metrics["accuracy"] >= target_accuracy
        if enforce_target and not target_met:
            raise TargetNotMet(eval_metrics["accuracy"], target_accuracy)
    summary = RunSummary(
        input_path=input_path,
        output_path=output_path,
        artifacts_dir=artifacts_dir,
        category_column=category_column,
        input_rows=result.input_rows,
        used_llm=result.used_annotator,
        trained_ml_model=result.model.is_trained,
        model_metrics=model_metrics,
        eval_metrics=eval_metrics,
        target_accuracy=target_accuracy,
        target_met=target_met,
        **counts,
    )
    artifacts.write("run_summary", asdict(summary))
    return summary


def _validate_paths(
    spark: SparkSession, input_path: str, output_path: str, artifacts: str
) -> None:
    """Reject unknown output formats and output paths that would overwrite other data."""
    infer_format(output_path)
    storage = Storage(spark)
    input_uri, output_uri, artifacts_uri = (
        storage.qualify(path).rstrip("/") + "/"
        for path in (input_path, output_path, artifacts)
    )
    path_pairs = [*permutations((input_uri, output_uri)), (artifacts_uri, output_uri)]
    matches_input_glob = PurePosixPath(output_uri).match(
        input_uri
    ) and not storage.exists(input_path)
    if matches_input_glob or any(
        child.startswith(parent) for child, parent in path_pairs
    ):
        raise ValueError(
            f"The output {output_path} overlaps the input or holds the artifacts."
        )
    check_replaceable(spark, output_path)


def _prepare_input(
    df: DataFrame,
    path: str,
    schema: str | None,
    column: str | None,
    label_column: str | None,
) -> tuple[DataFrame, str]:
    """Return the prepared input and its category column name.

    Manually entered files use many different missing-value tokens, so for non-Parquet input these
    are converted to null in the category and label columns.
    """
    if label_column:
        require_column(df, label_column, "label")
    if infer_format(path) == "parquet":
        return df, find_category_column(df, column)
    cleaned_df = with_missing_as_null(df, *df.columns)
    column = find_category_column(cleaned_df, column, untyped=schema is None)
    return with_missing_as_null(df, column, label_column), column


def _sort_votes(result: Classification) -> DataFrame:
    votes = result.keys.selectExpr(f"{KEY} AS _{KEY}", *VOTE_COLUMNS)
    return votes.orderBy(f"_{KEY}")


def _save_model(result: Classification, artifacts: Artifacts) -> dict[str, float]:
    if not result.model.is_trained:
        return {}
    result.model.save(artifacts.model_path)
    metrics = result.model_metrics.selectExpr(*METRIC_COLUMNS).first().asDict()
    artifacts.write("model_metrics", metrics)
    return metrics


def _evaluate(
    result: Classification, taxonomy: Taxonomy, artifacts: Artifacts
) -> dict[str, Any]:
    if result.evaluation is None:
        return {}
    labels = (*taxonomy.labels, OTHER)
    metrics = result.evaluation.first().asDict()
    metrics["per_label_support"] = dict.fromkeys(labels, 0) | metrics.pop("support")
    artifacts.write("eval_metrics", metrics)
    return metrics


def _count_decisions(result: Classification) -> dict[str, Any]:
    counts_df = count_by_label_and_source(result.keys)
    groups = collect_bounded(counts_df, _MAX_COUNTED_GROUPS, "labels")
    groups.sort(key=lambda group: (-group.n_rows, group.group_value))
    source_groups = [group for group in groups if group.grouped_by == "source"]
    label_groups = [group for group in groups if group.grouped_by == "label"]
    return {
        "unique_categories": sum(group.n_keys for group in label_groups),
        "source_counts": {group.group_value: group.n_rows for group in source_groups},
        "label_counts": {group.group_value: group.n_rows for group in label_groups},
    }
