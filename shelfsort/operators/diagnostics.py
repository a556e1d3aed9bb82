"""Error analysis of the classifier against ground-truth labels.

All functions take one row per key with its ``truth_rows``, as produced by ``count_true_labels``.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from shelfsort.functions.labels import LABELS
from shelfsort.functions.numbers import safe_divide
from shelfsort.functions.sql import aggregate
from shelfsort.operators.annotation import ANSWER_COLUMNS, mask_non_candidate_answers
from shelfsort.operators.decision import DECISION_COLUMNS, assign_final_labels
from shelfsort.operators.evaluation import explode_true_labels, compute_metrics
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import measured
from shelfsort.operators.ordering import top_n_per_group
from shelfsort.session import create_literal_df, materialize, materialize_with_metrics

_TRIALS_PER_BLOCK = 256


def confusion(decisions_df: DataFrame) -> DataFrame:
    """Return the confusion matrix as row and key counts, with 0 for pairs that never occur."""
    label_cols = ["true_label", "super_category"]
    padded_df = _add_missing_groups(
        explode_true_labels(decisions_df), label_cols, list(product(LABELS, LABELS))
    )
    counts_df = aggregate(
        padded_df,
        label_cols,
        "coalesce(sum(n_rows), 0) AS n_rows",
        f"count({KEY}) AS n_keys",
    )
    share_expr = safe_divide("n_rows", "sum(n_rows) OVER (PARTITION BY true_label)")
    return counts_df.selectExpr("*", f"{share_expr} AS share_of_true")


def calibration_report(decisions_df: DataFrame) -> DataFrame:
    """Compute mean confidence and accuracy per decision source and confidence bin of width 0.1."""
    bin_expr = (
        "int(least(9, bigint(round(super_category_confidence * 10000)) DIV 1000))"
    )
    return aggregate(
        explode_true_labels(decisions_df),
        ["super_category_source", f"{bin_expr} AS confidence_bin"],
        "sum(n_rows) AS n_rows",
        "sum(n_rows * super_category_confidence) / sum(n_rows) AS mean_confidence",
        "sum(if(true_label = super_category, n_rows, 0)) / sum(n_rows) AS accuracy",
    )


def top_misclassifications(decisions_df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` keys with the most misclassified rows for each true label.

    Each key is reported with its predicted label, decision source and matched rule terms.
    """
    misclassified_df = explode_true_labels(decisions_df).filter(
        "true_label <> super_category"
    )
    return top_n_per_group(
        misclassified_df, "true_label", f"n_rows DESC, {KEY}", count
    ).selectExpr(
        "true_label",
        "place",
        KEY,
        "n_rows",
        "super_category",
        "super_category_source",
        "rule_terms",
    )


def compare_scorers(votes_df: DataFrame) -> DataFrame:
    """Compute accuracy and macro-F1 for each scorer, and the cascade with and without the LLM."""
    annotated_df = assign_final_labels(votes_df).selectExpr(
        f"* EXCEPT ({', '.join(ANSWER_COLUMNS + DECISION_COLUMNS)})",
        "llm_label AS answer",
        "super_category AS annotated",
    )
    scorer_cols = {
        "rule": "rule_label",
        "semantic": "semantic_label",
        "llm": "answer",
        "cascade": "super_category",
        "cascade_annotated": "annotated",
    }
    stack_args = ", ".join(
        f"'{scorer}', {label_col}" for scorer, label_col in scorer_cols.items()
    )
    stacked_df = explode_true_labels(assign_final_labels(annotated_df)).selectExpr(
        "true_label",
        "n_rows",
        f"stack({len(scorer_cols)}, {stack_args}) AS (scorer, label)",
    )
    padded_df = _add_missing_groups(
        stacked_df, ["scorer"], [(scorer,) for scorer in scorer_cols]
    )
    return compute_metrics(padded_df, "true_label", "label", ["scorer"], "n_rows").drop(
        "support"
    )


def sweep_settings(
    votes_df: DataFrame, answers_df: DataFrame, trials_df: DataFrame
) -> DataFrame:
    """Evaluate the thresholds of each ``config_id`` in ``trials_df`` and flag the most accurate.

    The scorers run once. Only the cascade is re-evaluated, and only for each distinct combination
    of votes, which is joined to the trials in blocks.
    """
    trials_df, trial_metrics = materialize_with_metrics(trials_df, "count(*) AS trials")
    n_blocks = trial_metrics["trials"] // _TRIALS_PER_BLOCK + 1
    trial_blocks_df = trials_df.selectExpr(
        "struct(*) AS trial", f"pmod(hash(config_id), {n_blocks}) AS block"
    )
    truth_sums = ", ".join(f"sum(truth_rows[{i}])" for i in range(len(LABELS)))
    distinct_votes_df = aggregate(
        votes_df.join(
            answers_df.selectExpr(KEY, "llm_label", "llm_confidence"), KEY, "left"
        ),
        list(
            map("_".join, product(("rule", "semantic", "llm"), ("label", "confidence")))
        ),
        "count(*) AS keys",
        f"array({truth_sums}) AS truth_rows",
    )
    replicated_df = distinct_votes_df.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    ).hint("rebalance")
    trial_votes_df = replicated_df.join(measured(trial_blocks_df), "block")
    outcomes_df = materialize(
        aggregate(
            assign_final_labels(
                mask_non_candidate_answers(trial_votes_df, "trial"), "trial"
            ),
            ["trial.config_id AS config_id", "super_category"],
            "sum(if(is_candidate, keys, 0)) AS candidates",
            f"array({truth_sums}) AS truth_rows",
        )
    )
    padded_df = explode_true_labels(outcomes_df).unionByName(
        trials_df, allowMissingColumns=True
    )
    scores_df = compute_metrics(
        padded_df, "true_label", "super_category", ["config_id"], "n_rows"
    )
    candidate_counts_df = aggregate(
        outcomes_df, ["config_id"], "sum(candidates) AS candidates"
    )
    report_df, report_metrics = materialize_with_metrics(
        scores_df.join(candidate_counts_df, "config_id", "left"),
        "min_by(config_id, (-accuracy, config_id)) AS best",
    )
    return report_df.selectExpr(
        "config_id",
        "coalesce(candidates, 0) AS n_candidates",
        "samples",
        "accuracy",
        "f1_macro",
        f"config_id = {report_metrics['best'] or 0} AS is_best",
    )


def _add_missing_groups(
    df: DataFrame, columns: list[str], groups: list[tuple]
) -> DataFrame:
    """Append a null-padded row for each of ``groups`` so that every group is reported."""
    dtypes = dict(df.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in columns)
    padding_df = create_literal_df(
        df.sparkSession, (dict(zip(columns, g)) for g in groups), schema
    )
    return df.unionByName(padding_df, allowMissingColumns=True)
