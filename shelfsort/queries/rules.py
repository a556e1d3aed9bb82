"""Queries for each stage of the rule scorer and for keyword dictionary maintenance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import literal
from shelfsort.grocery import GROCERY
from shelfsort.operators.dictionaries import (
    keyword_usage,
    propagate_labels,
    suggest_keywords,
)
from shelfsort.operators.evaluation import majority_vote_labels
from shelfsort.operators.keys import KEY
from shelfsort.operators.keywords import with_keyword_hits
from shelfsort.operators.large_taxonomies import with_rule_vote_from_tables
from shelfsort.operators.prototypes import explode_by_label
from shelfsort.operators.rules import (
    RULE_COLUMNS,
    find_excluded_keys,
    normalize,
    with_rule_vote,
    with_rule_scores,
)
from shelfsort.queries.inputs import unique_keys
from shelfsort.settings import DEFAULT_SETTINGS
from shelfsort.sources.catalog import Catalog


def compute_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key with its row count and rule vote, using the default dictionary."""
    return with_rule_vote(
        unique_keys(spark, data_dir), Catalog(spark, data_dir).rule_taxonomy()
    )


def rule_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each key for keyword matching."""
    return normalize(unique_keys(spark, data_dir)).drop("n_rows")


def rule_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals, catch-all names and pet goods, which map to Other regardless of keywords."""
    return find_excluded_keys(unique_keys(spark, data_dir), GROCERY).drop("n_rows")


def rule_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole-word keyword matches for each key, including plurals."""
    hits_df = with_keyword_hits(
        unique_keys(spark, data_dir), Catalog(spark, data_dir).rule_taxonomy()
    )
    return (
        hits_df.selectExpr(KEY, "inline_outer(hits)")
        .filter("weight > 0")
        .drop("label_pos")
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each key against each label using keyword weights, boosts and damping."""
    taxonomy = Catalog(spark, data_dir).rule_taxonomy()
    scored_df = with_rule_scores(unique_keys(spark, data_dir), taxonomy)
    return explode_by_label(scored_df, taxonomy.labels, "scores", "score")


def rule_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's rule label, confidence and matched keywords."""
    return compute_rule_votes(spark, data_dir).selectExpr(KEY, *RULE_COLUMNS)


def rule_classify_large_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule votes by joining against a large user-supplied dictionary table."""
    dictionary_df = Catalog(spark, data_dir).dictionary("large")
    votes_df = with_rule_vote(
        unique_keys(spark, data_dir), replace(GROCERY, keywords=()), dictionary_df
    )
    return votes_df.selectExpr(KEY, *RULE_COLUMNS)


def rule_classify_custom_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule votes for the aisle taxonomy, reading labels, keywords and rules from tables."""
    votes_df = with_rule_vote_from_tables(
        unique_keys(spark, data_dir), Catalog(spark, data_dir).aisles()
    )
    return votes_df.selectExpr(KEY, *RULE_COLUMNS)


def keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default keyword coverage and precision to find unused, redundant or noisy entries."""
    catalog = Catalog(spark, data_dir)
    ground_truth_df = majority_vote_labels(catalog.table("labelled_categories"))
    keys_df = unique_keys(spark, data_dir)
    return keyword_usage(
        catalog.dictionary("core"), keys_df, ground_truth_df, catalog.rule_taxonomy()
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new dictionary keywords from hand-labelled names that no rule matches."""
    catalog = Catalog(spark, data_dir)
    ground_truth_df = majority_vote_labels(catalog.table("labelled_categories"))
    return suggest_keywords(with_rule_vote(ground_truth_df, catalog.rule_taxonomy()))


def keyword_bootstrapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate high-confidence rule labels to other keys via words associated with one label."""
    is_confident = (
        f"rule_confidence >= {literal(DEFAULT_SETTINGS.model_seed_min_confidence)}"
    )
    votes_df = compute_rule_votes(spark, data_dir)
    return propagate_labels(
        votes_df.selectExpr(KEY, f"if({is_confident}, rule_label, NULL) AS label")
    )
