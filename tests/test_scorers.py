"""Tests for the rule and prototype scorer APIs: known examples, plans and persisted state."""

import csv
from dataclasses import asdict, replace
from pathlib import Path

import pytest

from shelfsort import GROCERY, Taxonomy, keywords_from_lists
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.decision import assign_final_labels
from shelfsort.operators.keys import count_keys
from shelfsort.operators.keywords import DICTIONARY_SCHEMA, MAX_INLINE_KEYWORDS
from shelfsort.operators.prototypes import PrototypeScorer, fit_prototype_vocabulary
from shelfsort.operators.rules import with_rule_vote
from shelfsort.plans.scoring import score_keys
from shelfsort.session import create_literal_df
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, create_keys_df


def test_built_in_taxonomy_matches_known_results(spark):
    with open(
        Path(__file__).with_name("grocery_examples.csv"), encoding="utf-8"
    ) as file:
        header, *examples = csv.reader(file)
    expected_rows = [
        [float(cell) if cell[:2] == "0." else cell for cell in row] for row in examples
    ]
    decisions_df = assign_final_labels(
        score_keys(create_keys_df(spark, [row[0] for row in examples]))
    )
    assert_rows_equal(decisions_df.select(header), expected_rows)


def test_empty_text_scores_as_other_with_zero_confidence(spark):
    assert_rows_equal(
        score_keys(create_keys_df(spark, [""])),
        [("", "Other", 0.0, 0.0, "Other", 0.0, "")],
    )


def test_joined_and_inline_dictionaries_give_same_votes(spark, taxonomy, expected):
    dictionary_df = create_literal_df(
        spark, map(asdict, taxonomy.keywords), DICTIONARY_SCHEMA
    )
    keys_df = create_keys_df(spark, expected.keys)
    assert_rows_equal(
        with_rule_vote(keys_df, taxonomy, dictionary_df),
        with_rule_vote(keys_df, taxonomy).collect(),
    )


def test_keyword_list_above_inline_limit_is_fully_matched(spark, catalog, expected):
    large_taxonomy = catalog.rule_taxonomy("large")
    assert len(large_taxonomy.keywords) > MAX_INLINE_KEYWORDS
    expected_rows = [
        (key, *brute.rule_vote(key, large_taxonomy)) for key in expected.keys
    ]
    assert_rows_equal(
        with_rule_vote(create_keys_df(spark, expected.keys), large_taxonomy),
        expected_rows,
    )


@pytest.mark.parametrize(
    "sparse",
    [
        replace(GROCERY, keywords=(), definitions={}),
        Taxonomy(
            labels=("Tools",),
            keywords=keywords_from_lists({"Tools": ["saw", "tea chest"]}),
        ),
    ],
    ids=["no texts", "one label"],
)
def test_scoring_supports_sparse_taxonomies(spark, sparse):
    keys = ["Saws", "Tea Chest", "Pet", "?"]
    prototypes = brute.PrototypeClassifier(keys, sparse)
    expected_rows = [
        (key, *prototypes.vote(key), *brute.rule_vote(key, sparse)) for key in keys
    ]
    assert_rows_equal(score_keys(create_keys_df(spark, keys), sparse), expected_rows)


def test_very_long_name_is_scored_without_truncation(spark):
    name = " ".join(f"item{i % 9000}" for i in range(40_000)) + " toothpaste"
    keys = [name, "Bread"]
    prototypes = brute.PrototypeClassifier(keys, GROCERY)
    expected_rows = [
        (key, *prototypes.vote(key), *brute.rule_vote(key, GROCERY)) for key in keys
    ]
    assert_rows_equal(score_keys(create_keys_df(spark, keys)), expected_rows)
    assert_rows_equal(
        Corpus.of(create_keys_df(spark, [name])).grams(), brute.grams(name).items()
    )


def test_scorer_load_raises_without_fitted_vocabulary(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No fitted vocabulary"):
        PrototypeScorer.load(spark, str(tmp_path))


def test_tight_budget_caps_vocabulary_size_with_small_error(
    catalog, taxonomy, expected
):
    corpus = Corpus.of(count_keys(catalog.table("category_rows")))
    budget = (
        fit_prototype_vocabulary(corpus, taxonomy)
        .filter("loadings IS NOT NULL OR df > 3")
        .count()
    )
    scorer = PrototypeScorer.fit_within_budget(corpus, taxonomy, budget + 1)
    assert scorer.vocabulary.table.count() <= budget
    errors = [
        abs(approx - exact)
        for row in scorer.similarities(corpus).collect()
        for approx, exact in zip(
            row.similarities, expected.prototypes.cosines(row[0]).values()
        )
    ]
    assert 1e-9 < max(errors) < 0.05
    assert sum(error < 0.01 for error in errors) >= 0.98 * len(errors)
