"""Keyword dictionary maintenance: measure existing entries and suggest missing keywords."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.sql import aggregate, literal
from shelfsort.functions.text import content_words
from shelfsort.operators.corpus import DOC_ID_COL, Corpus
from shelfsort.operators.keys import KEY
from shelfsort.operators.keywords import with_keyword_hits
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.rules import NO_MATCH_CONFIDENCE
from shelfsort.session import materialize_with_metrics
from shelfsort.taxonomy import Taxonomy


def keyword_usage(
    entries_df: DataFrame, keys_df: DataFrame, truth_df: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute each taxonomy entry's coverage of ``keys_df`` and its precision on ``truth_df``."""
    combined_df = keys_df.unionByName(
        truth_df.selectExpr(KEY, "true_label"), allowMissingColumns=True
    )
    hits_df = with_keyword_hits(combined_df, taxonomy).selectExpr(
        "n_rows", "true_label", "size(hits) = 1 AS is_sole", "inline_outer(hits)"
    )
    usage_df = aggregate(
        hits_df,
        ["keyword_id"],
        "count(n_rows) AS n_keys",
        "sum(n_rows) AS n_rows",
        "count_if(is_sole AND n_rows IS NOT NULL) AS n_sole_keys",
        "count(true_label) AS n_labelled_keys",
        "avg(double(true_label = label)) AS hit_precision",
    )
    count_cols = ("n_keys", "n_rows", "n_sole_keys", "n_labelled_keys")
    return entries_df.join(usage_df, "keyword_id", "left").fillna(0, count_cols)


def suggest_keywords(
    votes_df: DataFrame, min_keys: int = 3, min_percent: int = 80
) -> DataFrame:
    """Return words that predict a single ``true_label`` among the keys that no rule matched."""
    unmatched_df = votes_df.filter(
        f"rule_label = '{OTHER}' AND rule_confidence = {literal(NO_MATCH_CONFIDENCE)}"
    )
    words_df = find_discriminative_words(
        unmatched_df, "true_label", min_keys, min_percent
    )
    return words_df.filter(f"label <> '{OTHER}'")


def find_discriminative_words(
    keys_df: DataFrame, label_col: str, min_keys: int, min_percent: int
) -> DataFrame:
    """Return words found in at least ``min_keys`` keys, ``min_percent`` of which share a label."""
    words_df = keys_df.selectExpr(
        f"{label_col} AS label", f"explode({content_words(KEY)}) AS word"
    )
    word_counts_df = aggregate(
        aggregate(words_df, ["word", "label"], "count(*) AS n"),
        ["word"],
        "max_by(label, n) AS label",
        "sum(n) AS n_keys",
        "max(n) AS n_agreeing",
    )
    return word_counts_df.filter(
        f"n_keys >= {min_keys} AND n_agreeing * 100 >= n_keys * {min_percent}"
    )


def propagate_labels(
    keys_df: DataFrame, max_steps: int = 10, min_keys: int = 5, min_percent: int = 90
) -> DataFrame:
    """Iteratively fill the null ``label`` of keys whose discriminative words all agree.

    Stops at convergence or after ``max_steps``. ``labelled_round`` is the iteration that labelled a
    key, or 0 for input labels. Each iteration materializes only the keys unlabelled at its start.
    """
    initial_df = Corpus.of(keys_df.selectExpr(KEY, "label")).stored.selectExpr(
        "*", "0 AS labelled_round"
    )
    step_dfs = [initial_df]
    for step in range(1, max_steps + 1):
        labelled_df = reduce(DataFrame.unionByName, step_dfs).filter(
            "label IS NOT NULL"
        )
        word_lookup = Lookup.store(
            find_discriminative_words(labelled_df, "label", min_keys, min_percent),
            ["word"],
        )
        unlabelled_df = step_dfs[-1].filter("label IS NULL").selectExpr(DOC_ID_COL, KEY)
        words_df = unlabelled_df.selectExpr(
            DOC_ID_COL, f"explode({content_words(KEY)}) AS word"
        )
        inferred_labels_df = aggregate(
            word_lookup.attach(words_df, "label").filter("label IS NOT NULL"),
            [DOC_ID_COL],
            "if(min(label) = max(label), min(label), NULL) AS label",
        )
        updated_df, metrics = materialize_with_metrics(
            unlabelled_df.join(inferred_labels_df, DOC_ID_COL, "left"),
            "count(label) AS labelled",
        )
        step_dfs.append(updated_df.selectExpr("*", f"{step} AS labelled_round"))
        if metrics["labelled"] == 0:
            break
    labelled_dfs = [step_df.filter("label IS NOT NULL") for step_df in step_dfs[:-1]]
    return reduce(DataFrame.unionByName, labelled_dfs, step_dfs[-1]).selectExpr(
        KEY, "label", "if(label IS NULL, NULL, labelled_round) AS labelled_round"
    )
