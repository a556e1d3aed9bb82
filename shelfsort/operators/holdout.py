"""Check that there are enough labelled keys to train on, and build the train/validation split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, quoted_column_names, literals
from shelfsort.operators.keys import KEY
from shelfsort.operators.ordering import with_random_position

MIN_LABELLED_KEYS = 12
MIN_LABELLED_KEYS_FOR_HOLDOUT = 20
HOLDOUT_FRACTION = 0.2
TRAINING_MODES = ("holdout", "fit_all")
IS_TRAINABLE = f"train_mode IN ({literals(TRAINING_MODES)})"


def compute_label_stats(
    keys_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    holdout: bool = True,
    min_seeds: int = MIN_LABELLED_KEYS,
) -> DataFrame:
    """Count the seeds (keys with a non-null label) and choose a training mode for each group.

    ``train_mode`` is ``too_few``, ``one_label``, ``holdout`` or ``fit_all``. ``class_weights`` is
    aligned with the sorted ``labels`` and gives every label the same total weight across the
    ``train_samples``. ``seed_chars`` is the total length of the seed text in bytes.
    """
    label_counts_df = aggregate(
        keys_df,
        [*by, label_col],
        f"count({label_col}) AS seeds",
        f"sum(if({label_col} IS NULL, 0, octet_length({KEY}))) AS chars",
    )
    stats_df = aggregate(
        label_counts_df,
        by,
        f"sort_array(collect_list(if(seeds > 0, ({label_col} AS label, seeds), NULL))) AS counts",
        "coalesce(sum(seeds), 0) AS n_seeds",
        "coalesce(sum(chars), 0) AS seed_chars",
    )
    can_hold_out = f"{holdout} AND n_seeds >= {MIN_LABELLED_KEYS_FOR_HOLDOUT} AND smallest_label >= 2"
    return stats_df.selectExpr(
        "* EXCEPT (counts)",
        "counts.label AS labels",
        "size(counts) AS n_labels",
        "coalesce(array_min(counts.seeds), 0) AS smallest_label",
        f"{can_hold_out} AS holds_out",
        f"""CASE WHEN n_seeds < {min_seeds} THEN 'too_few' WHEN n_labels < 2 THEN 'one_label'
            WHEN holds_out THEN 'holdout' ELSE 'fit_all' END AS train_mode""",
        f"transform(counts.seeds, n -> n - if(holds_out, {_holdout_size_expr('n')}, 0)) AS train_sizes",
        "aggregate(train_sizes, 0L, (total, n) -> total + n) AS train_samples",
        "transform(train_sizes, n -> train_samples / (n_labels * n)) AS class_weights",
    )


def with_split(
    keys_df: DataFrame, label_col: str, seed: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Add a stratified ``split``: ``train``, ``validation``, or null for unlabelled keys.

    ``keys_df`` must have ``holds_out`` from :func:`compute_label_stats`. Where it is true, each
    label's keys are shuffled using ``seed`` and the first 20% are held out. If ``seed`` is None,
    nothing is held out.
    """
    if seed is None:
        return keys_df.selectExpr(
            "*", f"if({label_col} IS NULL, NULL, 'train') AS split"
        )
    is_held_out = f"holds_out AND position < {_holdout_size_expr('stratum_keys')}"
    return with_random_position(keys_df, [*by, label_col], seed).selectExpr(
        *quoted_column_names(keys_df),
        f"if({label_col} IS NULL, NULL, if({is_held_out}, 'validation', 'train')) AS split",
    )


def class_weight_expr(label_col: str) -> str:
    """Return SQL for a training key's weight, from its group's ``labels`` and ``class_weights``."""
    return f"if(split = 'train', class_weights[int(array_position(labels, {label_col})) - 1], NULL)"


def _holdout_size_expr(size_expr: str) -> str:
    return f"greatest(1, bigint(round({size_expr} * {HOLDOUT_FRACTION})))"
