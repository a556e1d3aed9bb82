"""Rule-based scorer: exclusions, keyword weights and substring adjustments.

Keys are scored independently, so with a small dictionary the scorer is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.numbers import arg_max, top_two_margin, round4
from shelfsort.functions.sql import quoted_column_names, literal, unpack
from shelfsort.functions.text import (
    has_substring,
    has_word,
    normalize_text,
    token_count,
)
from shelfsort.operators.keys import KEY
from shelfsort.operators.keywords import with_keyword_hits
from shelfsort.taxonomy import Exclusion, Taxonomy

RULE_COLUMNS = ("rule_label", "rule_confidence", "rule_terms")
NO_MATCH_CONFIDENCE = 0.2

# Confidence grows with the top score and its margin. Low-scoring single-token keys get a lower cap.
_CONFIDENCE_EXPR = f"""least(
    0.45D + least(0.3D, _best / 8) + least(0.24D, {top_two_margin("scores")} / 5),
    if({token_count("normal_text")} = 1 AND _best <= 1, 0.62D, 0.99D))"""


def normalize(keys: DataFrame) -> DataFrame:
    """Add ``normal_text``, the normalized key that rules match against, and its token count."""
    return keys.selectExpr(
        "*",
        f"{normalize_text(KEY)} AS normal_text",
        f"{token_count('normal_text')} AS n_tokens",
    )


def find_excluded_keys(keys: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the keys forced to Other by an exclusion, with its ``reason`` and ``confidence``."""
    with_exclusions = normalize(keys).selectExpr(
        *quoted_column_names(keys),
        unpack(_first_exclusion_expr(taxonomy), "reason", "confidence"),
    )
    return with_exclusions.filter("reason IS NOT NULL")


def with_rule_scores(
    keys: DataFrame, taxonomy: Taxonomy, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add ``normal_text``, ``hits``, ``exclusion`` and ``scores`` (an array in label order).

    Excluded keys score 0 for every label.
    """
    scores = ", ".join(
        _label_score_expr(taxonomy, i) for i in range(len(taxonomy.labels))
    )
    zeros = f"array_repeat(0D, {len(taxonomy.labels)})"
    return (
        with_keyword_hits(keys, taxonomy, dictionary)
        .selectExpr("*", f"{_first_exclusion_expr(taxonomy)} AS exclusion")
        .selectExpr("*", f"if(exclusion IS NULL, array({scores}), {zeros}) AS scores")
    )


def with_rule_vote(
    keys: DataFrame, taxonomy: Taxonomy, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add ``rule_label``, ``rule_confidence`` and ``rule_terms`` (keywords or exclusion reason).

    If given, ``dictionary`` replaces the taxonomy's keywords. It can be of any size.
    """
    scored = with_rule_scores(keys, taxonomy, dictionary)
    return vote_from_scores(
        scored, literal([*taxonomy.labels, OTHER]), quoted_column_names(keys)
    )


def vote_from_scores(
    scored: DataFrame, labels_expr: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and the rule vote from the output of :func:`with_rule_scores`.

    ``labels_expr`` is a SQL array of the labels, in the same order as the scores.
    """
    top_label = arg_max("scores", labels_expr)
    vote = f"""CASE
        WHEN {KEY} = '' THEN ('{OTHER}' AS label, 0D AS confidence)
        WHEN exclusion IS NOT NULL THEN ('{OTHER}' AS label, exclusion.confidence AS confidence)
        WHEN _best > 0 THEN ({top_label} AS label, {round4("_confidence")} AS confidence)
        ELSE ('{OTHER}' AS label, {literal(NO_MATCH_CONFIDENCE)} AS confidence) END"""
    terms = "array_join(transform(hits, hit -> hit.label || ':' || hit.keyword), '; ')"
    return (
        scored.selectExpr(
            "*", "array_max(scores) AS _best", f"{_CONFIDENCE_EXPR} AS _confidence"
        )
        .selectExpr(
            "*", f"coalesce(exclusion.reason, if(_best > 0, {terms}, '')) AS rule_terms"
        )
        .selectExpr(
            *keep_cols, unpack(vote, "rule_label", "rule_confidence"), "rule_terms"
        )
    )


def _first_exclusion_expr(taxonomy: Taxonomy) -> str:
    """Return SQL for the first matching exclusion's ``reason`` and ``confidence``, or null."""
    null_struct = "CAST(NULL AS struct<reason string, confidence double>)"
    cases = " ".join(
        f"WHEN {_exclusion_condition(rule)} "
        f"THEN ({literal(rule.reason)} AS reason, {literal(float(rule.confidence))} AS confidence)"
        for rule in taxonomy.exclusions
        if rule.terms
    )
    return f"CASE {cases} ELSE {null_struct} END" if cases else null_struct


def _exclusion_condition(rule: Exclusion) -> str:
    if rule.match == "word":
        return has_word("normal_text", rule.terms)
    name = f"upper({KEY})" if rule.match == "upper_name" else f"lower({KEY})"
    return f"array_contains({literal(rule.terms)}, {name})"


def _label_score_expr(taxonomy: Taxonomy, label_index: int) -> str:
    """Return SQL that sums a label's keyword weights as doubles and applies adjustments in order."""
    weight = f"if(hit.label_pos = {label_index}, hit.weight, 0D)"
    score = f"aggregate(hits, 0D, (total, hit) -> total + {weight})"
    for rule in taxonomy.adjustments:
        if rule.label != taxonomy.labels[label_index]:
            continue
        condition = has_substring("normal_text", rule.any_of)
        if rule.also_any_of:
            condition += f" AND {has_substring('normal_text', rule.also_any_of)}"
        operator, identity = ("+", "0D") if rule.kind == "add" else ("*", "1D")
        score = f"({score} {operator} if({condition}, {literal(float(rule.amount))}, {identity}))"
    return score
