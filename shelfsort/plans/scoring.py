"""Deterministic rule and prototype scoring shared by most jobs, without the model or annotator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.grocery import GROCERY
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.decision import assign_final_labels, join_labels_to_rows
from shelfsort.operators.keys import count_keys, find_category_column
from shelfsort.operators.prototypes import with_prototype_vote
from shelfsort.operators.rules import with_rule_vote
from shelfsort.settings import DEFAULT_SETTINGS, Settings
from shelfsort.taxonomy import Taxonomy


def score_keys(
    keys: DataFrame | Corpus,
    taxonomy: Taxonomy = GROCERY,
    within: str | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Add prototype and rule vote columns to distinct keys."""
    return with_rule_vote(
        with_prototype_vote(keys, taxonomy, within), taxonomy, dictionary
    )


def classify_without_model(
    df: DataFrame,
    taxonomy: Taxonomy = GROCERY,
    settings: Settings = DEFAULT_SETTINGS,
    category_column: str | None = None,
) -> DataFrame:
    """Add label, confidence and source columns to ``df`` using only rules and prototypes."""
    column = find_category_column(df, category_column)
    decisions = assign_final_labels(
        score_keys(count_keys(df, column), taxonomy), settings
    )
    return join_labels_to_rows(df, decisions, column)
