"""Evaluate predictions against ground truth, and aggregate manual labels to one per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsort.functions.labels import LABELS, canonical_label
from shelfsort.functions.numbers import arg_max, safe_divide
from shelfsort.functions.sql import aggregate, literal, quote_identifier
from shelfsort.functions.text import name_to_key
from shelfsort.operators.keys import KEY, require_column
from shelfsort.session import create_literal_df

TARGET_ACCURACY = 0.9


def evaluate(
    df: DataFrame,
    truth_col: str,
    prediction_col: str = "super_category",
    by: Sequence[str] = (),
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Canonicalize two label columns and compare them with :func:`compute_metrics`."""
    require_column(df, truth_col, "label")
    require_column(df, prediction_col, "prediction")
    label_exprs = (
        canonical_label(quote_identifier(name), labels)
        for name in (truth_col, prediction_col)
    )
    return compute_metrics(df, *label_exprs, by)


def compute_metrics(
    df: DataFrame,
    truth_expr: str,
    prediction_expr: str,
    by: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Compute ``samples``, ``accuracy``, ``f1_macro`` and the ``support`` map for each group.

    Rows where ``truth_expr`` or ``prediction_expr`` is null do not count as samples. Macro-F1
    averages over the labels that occur in either. All metrics are 0 if there are no samples.
    """
    return aggregate(
        _aggregate_label_counts(
            _label_pairs(df, truth_expr, prediction_expr, by, weight_expr), by
        ),
        by,
        "coalesce(sum(support), 0) AS samples",
        f"{safe_divide('sum(n_correct)', 'sum(support)')} AS accuracy",
        "coalesce(avg(try_divide(2 * n_correct, support + n_predicted)), 0D) AS f1_macro",
        "map_from_entries(collect_list(if(support > 0, (label, support), NULL))) AS support",
    )


def compute_per_label_metrics(
    df: DataFrame, truth_col: str, prediction_col: str
) -> DataFrame:
    """Compute counts, precision, recall and F1 per super-category, including unseen ones."""
    pairs_df = _label_pairs(
        df,
        *(
            canonical_label(quote_identifier(name))
            for name in (truth_col, prediction_col)
        ),
    )
    padding_rows = ({"truth": label, "predicted": label, "n": 0} for label in LABELS)
    padding_df = create_literal_df(
        df.sparkSession, padding_rows, "truth string, predicted string, n bigint"
    )
    return (
        _aggregate_label_counts(pairs_df.unionByName(padding_df), ())
        .filter("label IS NOT NULL")
        .selectExpr(
            "*",
            f"{safe_divide('n_correct', 'n_predicted')} AS label_precision",
            f"{safe_divide('n_correct', 'support')} AS label_recall",
            f"{safe_divide('2 * n_correct', 'support + n_predicted')} AS f1",
        )
    )


def with_target_met(scores_df: DataFrame, target: float = TARGET_ACCURACY) -> DataFrame:
    """Replace ``support`` by ``target_met``: whether the unrounded accuracy reaches ``target``."""
    return scores_df.selectExpr(
        "* EXCEPT (support)", f"accuracy >= {literal(target)} AS target_met"
    )


def count_true_labels(
    labelled_df: DataFrame,
    column: str = "category_name",
    truth_col: str = "true_super_category",
) -> DataFrame:
    """Return one row per non-blank key with ``truth_rows``, its row count per true label.

    The counts are in label order. Predictions are also per key, so they can be evaluated without
    joining back to the input rows.
    """
    keyed_df = labelled_df.selectExpr(
        f"{name_to_key(quote_identifier(column))} AS {KEY}",
        f"{canonical_label(quote_identifier(truth_col))} AS truth",
    )
    count_exprs = ", ".join(f"count_if(truth = {literal(label)})" for label in LABELS)
    return aggregate(keyed_df, [KEY], f"array({count_exprs}) AS truth_rows").filter(
        f"{KEY} <> ''"
    )


def explode_true_labels(keys_df: DataFrame) -> DataFrame:
    """Explode ``truth_rows`` into one row per observed ``true_label`` with its ``n_rows``."""
    inline_expr = (
        f"inline(arrays_zip({literal(LABELS)}, truth_rows)) AS (true_label, n_rows)"
    )
    return keys_df.selectExpr("* EXCEPT (truth_rows)", inline_expr).filter("n_rows > 0")


def majority_vote_labels(labelled_df: DataFrame) -> DataFrame:
    """Pick each key's ``true_label`` by majority of distinct examples; label order breaks ties."""
    examples_df = labelled_df.selectExpr(
        "example_id", "category_name", "true_super_category"
    )
    return count_true_labels(
        examples_df.filter("true_super_category IS NOT NULL").distinct()
    ).selectExpr(
        KEY,
        f"{arg_max('truth_rows', literal(LABELS))} AS true_label",
        "aggregate(truth_rows, 0L, (total, n) -> total + n) AS n_votes",
        "array_max(truth_rows) AS n_agreeing",
        "size(array_remove(truth_rows, 0L)) AS n_labels",
    )


def _label_pairs(
    df: DataFrame,
    truth_expr: str,
    prediction_expr: str,
    by: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Select weighted label pairs. Rows with a null label get weight 0 to preserve their group."""
    pairs_df = df.selectExpr(
        *by,
        f"{truth_expr} AS truth",
        f"{prediction_expr} AS predicted",
        f"{weight_expr} AS n",
    )
    return pairs_df.selectExpr(
        "* EXCEPT (n)", "if(truth IS NULL OR predicted IS NULL, 0L, n) AS n"
    )


def _aggregate_label_counts(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    stacked_df = pairs_df.selectExpr(
        *by,
        "stack(2, truth, n, 0L, if(truth = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (label, support, n_predicted, n_correct)",
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("support", "n_predicted", "n_correct")
    )
    return aggregate(stacked_df, [*by, "label"], *sum_exprs)
