"""Combine the scorers' predictions into seed labels for the model and into the final label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.sql import (
    literal,
    quote_identifier,
    unpack,
    unique_column_name,
)
from shelfsort.functions.text import name_to_key
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.settings import DEFAULT_SETTINGS, Settings

DECISION_COLUMNS = (
    "super_category",
    "super_category_confidence",
    "super_category_source",
)
WEAK_SOURCES = ("rule_low_conf", "fallback_other")

# Fixed confidence values used by the decision cascade.
FIRM_OTHER_CONFIDENCE = 0.9
SEMANTIC_ALLOWANCE = 0.05
WEAK_RULE_CONFIDENCE = 0.45
FALLBACK_CONFIDENCE = 0.35

_SCORERS_AGREE = f"semantic_label = rule_label AND rule_label <> '{OTHER}'"
_MAX_SCORER_CONFIDENCE = "greatest(rule_confidence, semantic_confidence)"


def threshold_expr(settings: Settings | str, name: str) -> str:
    """Return a setting as a SQL literal, or as a field if ``settings`` names a struct column."""
    return (
        f"{settings}.{name}"
        if isinstance(settings, str)
        else literal(getattr(settings, name))
    )


def with_seed_labels(
    votes_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``seed_label``, ``seed_confidence`` and ``is_seed`` as pseudo-labels for training.

    In order of precedence, use the LLM annotation if present, a semantic prediction that clearly
    beats the rules, or the rule prediction. If both scorers agree, use the higher confidence.
    """
    margin = threshold_expr(settings, "semantic_override_margin")
    semantic_overrides_rule = (
        f"semantic_label <> '{OTHER}'"
        f" AND semantic_confidence >= {threshold_expr(settings, 'semantic_seed_min_confidence')}"
        f" AND (rule_label = '{OTHER}' OR semantic_confidence >= rule_confidence + {margin})"
    )
    steps = [
        ("llm", "llm_label IS NOT NULL", "llm_label", "llm_confidence"),
        ("semantic", semantic_overrides_rule, "semantic_label", "semantic_confidence"),
        ("rule_semantic", _SCORERS_AGREE, "rule_label", _MAX_SCORER_CONFIDENCE),
        ("rule", "true", "rule_label", "rule_confidence"),
    ]
    seed_expr = unpack(
        _build_cascade_expr(votes_df, steps), "seed_label", "seed_confidence", "_source"
    )
    is_seed = (
        f"seed_confidence >= {threshold_expr(settings, 'model_seed_min_confidence')}"
    )
    return votes_df.selectExpr("*", seed_expr).selectExpr(
        "* EXCEPT (_source)", f"{is_seed} AS is_seed"
    )


def assign_final_labels(
    votes_df: DataFrame, settings: Settings | str = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the final label, its confidence and the source that decided it.

    ``votes_df`` must have the rule and semantic columns; ``llm_*`` and ``ml_*`` are optional.
    To apply per-row thresholds, pass the name of a struct column as ``settings``.
    """
    llm_threshold, rule_threshold, model_threshold, semantic_threshold = (
        threshold_expr(settings, f"{scorer}_final_confidence")
        for scorer in ("llm", "rule", "model", "semantic")
    )
    is_excluded = f"rule_label = '{OTHER}' AND rule_confidence >= {literal(FIRM_OTHER_CONFIDENCE)}"
    has_consensus = f"{_SCORERS_AGREE} AND {_MAX_SCORER_CONFIDENCE} >= least({rule_threshold}, {semantic_threshold})"
    is_semantic_confident = (
        f"semantic_label <> '{OTHER}' AND semantic_confidence >= {semantic_threshold}"
        f" AND semantic_confidence >= rule_confidence - {literal(SEMANTIC_ALLOWANCE)}"
    )
    rule_condition_prefix = f"rule_label <> '{OTHER}' AND rule_confidence >="
    is_weak_rule_match = f"{rule_condition_prefix} {literal(WEAK_RULE_CONFIDENCE)}"
    fallback_confidence = f"greatest({literal(FALLBACK_CONFIDENCE)}, rule_confidence)"
    steps = [
        ("llm", f"llm_confidence >= {llm_threshold}", "llm_label", "llm_confidence"),
        ("rule", is_excluded, "rule_label", "rule_confidence"),
        ("rule_semantic", has_consensus, "rule_label", _MAX_SCORER_CONFIDENCE),
        ("semantic", is_semantic_confident, "semantic_label", "semantic_confidence"),
        (
            "rule",
            f"{rule_condition_prefix} {rule_threshold}",
            "rule_label",
            "rule_confidence",
        ),
        ("ml", f"ml_confidence >= {model_threshold}", "ml_label", "ml_confidence"),
        ("rule_low_conf", is_weak_rule_match, "rule_label", "rule_confidence"),
        ("fallback_other", "true", literal(OTHER), fallback_confidence),
    ]
    return votes_df.selectExpr(
        "*", unpack(_build_cascade_expr(votes_df, steps), *DECISION_COLUMNS)
    )


def join_labels_to_rows(
    df: DataFrame,
    key_labels_df: DataFrame,
    column: str,
    within: str | None = None,
    values: tuple[str, ...] = DECISION_COLUMNS,
) -> DataFrame:
    """Join each key's ``values`` columns back to the input rows; blank names get nulls.

    ``key_labels_df`` must have ``n_rows`` and one row per key of ``df[column]`` (and per ``within``
    group, if given). All input rows and columns are preserved, except columns that ``values``
    overwrite. A column that differs from one of those only in case would be ambiguous in Spark,
    so it is renamed with an ``_original`` suffix.
    """
    output_cols: list[str] = []
    for name in df.columns:
        if name.lower() in values and name not in values:
            name = unique_column_name(f"{name}_original", df.columns + output_cols)
        output_cols.append(name)
    key_col = unique_column_name(f"_{KEY}", output_cols)
    join_keys = [within, key_col] if within else [key_col]
    lookup_df = key_labels_df.withColumnRenamed(KEY, key_col).selectExpr(
        *join_keys, "n_rows", *values
    )
    keyed_df = df.selectExpr(
        "*", f"nullif({name_to_key(quote_identifier(column))}, '')"
    ).toDF(*output_cols, key_col)
    return (
        Lookup.store(lookup_df, join_keys, uses="n_rows")
        .attach(keyed_df.drop(*values), *values)
        .drop(key_col)
    )


def _build_cascade_expr(
    votes_df: DataFrame, steps: list[tuple[str, str, str, str]]
) -> str:
    """Build a CASE from ``(source, condition, label, confidence)`` steps; skip missing scorers."""
    missing_scorers = {
        scorer for scorer in ("llm", "ml") if f"{scorer}_label" not in votes_df.columns
    }
    when_clauses = (
        f"WHEN {condition} "
        f"THEN ({label} AS label, {confidence} AS confidence, '{source}' AS source)"
        for source, condition, label, confidence in steps
        if source not in missing_scorers
    )
    return f"CASE {' '.join(when_clauses)} END"
