"""Tests for taxonomies, dictionaries and config grids too large to collect (synthetic data)."""

import random
from dataclasses import asdict

import pyarrow as pa
import pytest

from shelfsort import Adjustment, Exclusion, Settings, Taxonomy, keywords_from_lists
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.diagnostics import sweep_settings
from shelfsort.operators.evaluation import count_true_labels
from shelfsort.operators.keywords import DICTIONARY_SCHEMA
from shelfsort.operators.large_taxonomies import (
    build_prototype_index,
    find_nearest_prototypes,
    with_rule_vote_from_tables,
)
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.rules import with_rule_vote
from shelfsort.operators.terms import WHOLE_WORDS, generate_candidate_spans
from shelfsort.plans.scoring import score_keys
from shelfsort.queries.annotation import get_latest_answers
from shelfsort.queries.decisions import final_decision
from shelfsort.session import create_literal_df
from shelfsort.settings import THRESHOLD_FIELDS
from shelfsort.taxonomy import TaxonomyTables
from shelfsort.tuning import BROADCAST_BYTES, HEAD_LABELS, LISTED_KEYWORDS
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, frame, create_keys_df

RNG = random.Random(11)
WORDS = [
    "".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(1, 7))) for _ in range(1500)
]


def phrase(num_words):
    return RNG.choice(" -").join(RNG.choices(WORDS, k=num_words))


def terms(count):
    return tuple(word[-RNG.randint(1, 5) :] for word in RNG.choices(WORDS, k=count))


KEYS = sorted({phrase(RNG.randint(1, 4)).title() for _ in range(120)} | {"緑茶"})
LABELS = tuple(f"Aisle {number}" for number in RNG.sample(range(2000), 2000))
TAXONOMY = Taxonomy(
    LABELS,
    {label: phrase(2) for label in LABELS},
    keywords_from_lists({label: [phrase(1), phrase(2)] for label in LABELS[:1800]}),
    tuple(
        (
            Exclusion("word", (phrase(1),), RNG.random(), "stop_word")
            if i % 9
            else Exclusion("lower_name", (KEYS[i].lower(),), RNG.random(), "stop_name")
        )
        for i in range(100)
    ),
    tuple(
        Adjustment(
            kind,
            RNG.choice(LABELS[::20]),
            RNG.uniform(-1, 2),
            terms(2),
            terms(num_extra),
        )
        for kind in ("add", "multiply") * 225
        for num_extra in (0, 4)
    ),
)


@pytest.fixture(scope="module")
def tables(spark):
    labels = [
        {"label": label, "label_pos": i, "definition": TAXONOMY.definitions[label]}
        for i, label in enumerate(LABELS)
    ]
    rules = list(map(asdict, TAXONOMY.adjustments))
    rules += [
        {"kind": rule.reason, "any_of": rule.terms, "amount": rule.confidence}
        for rule in TAXONOMY.exclusions
    ]
    rules_with_ids = [rule | {"rule_id": i} for i, rule in enumerate(rules)]
    datasets = labels, list(map(asdict, TAXONOMY.keywords)), rules_with_ids
    return TaxonomyTables(
        *(spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in datasets)
    )


def test_rule_votes_match_brute_force_with_2000_labels_and_1000_rules(spark, tables):
    expected_rows = [(key, *brute.rule_vote(key, TAXONOMY)) for key in KEYS]
    assert {"stop_word", "stop_name"} < {vote[-1] for vote in expected_rows}
    assert_rows_equal(
        with_rule_vote_from_tables(create_keys_df(spark, KEYS), tables), expected_rows
    )


def compute_expected_nearest_labels(keys, taxonomy, top_k):
    prototypes = brute.PrototypeClassifier(keys, taxonomy)
    for key in keys:
        ranked = sorted(
            prototypes.cosines(key).items(), key=lambda item: -round(item[1], 12)
        )
        yield from (
            (key, rank, *item)
            for rank, item in enumerate(ranked[:top_k], 1)
            if item[1] > 0
        )


@pytest.mark.parametrize("head, count, budget", [(32, 3, 1 << 26), (2, 5, 50_000)])
def test_nearest_prototypes_match_brute_force_with_2000_labels(
    spark, tables, set_conf, head, count, budget
):
    set_conf(HEAD_LABELS.name, head)
    set_conf(BROADCAST_BYTES.name, budget)
    nearest_df = find_nearest_prototypes(create_keys_df(spark, KEYS), tables, count)
    assert_rows_equal(
        nearest_df, compute_expected_nearest_labels(KEYS, TAXONOMY, count)
    )


def test_words_shared_by_all_prototypes_do_not_cause_cross_join(spark, tables):
    rng = random.Random(12)
    definitions = [
        f"{' '.join(rng.sample(WORDS, 4))} and assorted goods" for _ in LABELS
    ]
    definitions[5:45] = [definitions[0]] * 40
    reference_taxonomy = Taxonomy(LABELS, dict(zip(LABELS, definitions)))
    keys = [
        f"{left} and {right} goods" for left, right in zip(WORDS[:80], WORDS[80:])
    ] + definitions[:1]
    rows = zip(LABELS, range(len(LABELS)), definitions)
    labels_df = frame(spark, "label string, label_pos int, definition string", rows)
    taxonomy = TaxonomyTables(labels_df, tables.keywords.limit(0), tables.rules)
    corpus = Corpus.of(create_keys_df(spark, keys))
    assert_rows_equal(
        find_nearest_prototypes(corpus, taxonomy, count=3),
        compute_expected_nearest_labels(keys, reference_taxonomy, 3),
    )

    label_lookup = Lookup.store(
        labels_df.selectExpr("*", "label_pos AS label_no"), ["label_no"]
    )
    scores_df, _ = build_prototype_index(
        corpus, label_lookup, taxonomy.keywords
    ).partial_scores(corpus, 3)
    assert scores_df.count() < 0.25 * len(keys) * len(LABELS)


def test_uncollected_default_dictionary_gives_same_decisions(
    catalog, expected, set_conf
):
    set_conf(LISTED_KEYWORDS.name, 3)
    assert not catalog.taxonomy().keywords
    assert_rows_equal(
        final_decision(catalog.spark, catalog.folder), expected.final_decision()
    )


def test_long_and_non_ascii_keywords_match_with_few_candidate_spans(spark):
    long_keyword = " ".join(f"w{i}" for i in range(400))
    keywords = ["tea", "tea chest", long_keyword, "é" * 400, "緑茶"]
    taxonomy = Taxonomy(("Drinks",), keywords=keywords_from_lists({"Drinks": keywords}))
    keys = [
        f"{long_keyword}s, tea",
        long_keyword[:-1],
        "緑茶 " + "é" * 400,
        "filler " * 1000 + "tea chests",
    ]
    dictionary_df = create_literal_df(
        spark, map(asdict, taxonomy.keywords), DICTIONARY_SCHEMA
    )
    expected_rows = [(key, *brute.rule_vote(key, taxonomy)) for key in keys]
    assert_rows_equal(
        with_rule_vote(create_keys_df(spark, keys), taxonomy, dictionary_df),
        expected_rows,
    )
    corpus = Corpus.of(create_keys_df(spark, keys))
    assert (
        generate_candidate_spans(
            corpus, frame(spark, "term string", zip(keywords)), WHOLE_WORDS
        ).count()
        < 10
    )


def test_sweep_evaluates_more_than_10000_configs(spark, catalog, taxonomy, expected):
    default_exprs = (
        f"{getattr(Settings(), name)}D AS {name}" for name in THRESHOLD_FIELDS
    )
    configs_df = spark.range(10_001).selectExpr("id AS config_id", *default_exprs)
    votes_df = score_keys(
        count_true_labels(catalog.table("labelled_categories")), taxonomy
    )
    _, *metrics, _ = min(expected.config_sweep())
    expected_rows = [
        (config_id, *metrics, config_id == 0) for config_id in range(10_001)
    ]
    assert_rows_equal(
        sweep_settings(votes_df, get_latest_answers(spark, catalog.folder), configs_df),
        expected_rows,
    )
