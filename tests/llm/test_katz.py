"""Test the Katz backoff model against a recursive reference, and check that it is normalized."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfsort.llm import KatzModel
from shelfsort.llm.counting import KEYS_PER_BUCKET
from shelfsort.llm.katz import good_turing_discounts
from tests.helpers import ConcurrentResults
from tests.llm import brute_force as brute
from tests.llm.helpers import table
from tests.llm.made_up import DOC_SCHEMA

MINIMAL_DOC_SCHEMA = "doc_id bigint, text string"
TRAINING_FILTER = "row % 4 = 0 AND coalesce(length(text), 0) < 9000"
LETTERS = "abcdefgh"


def is_training(row):
    return row.row % 4 == 0 and len(row.text or "") < 9000


def fit_and_score(train_df, docs, order):
    model = KatzModel.fit(train_df, order)
    return model, model.score(docs).collect()


@pytest.fixture(scope="module")
def results(spark, cramped, docs, rows):
    rng = random.Random(4)
    constrained_docs = table(cramped, DOC_SCHEMA, rows)
    small_bucket_docs = table(spark.newSession(), DOC_SCHEMA, rows)
    small_bucket_docs.sparkSession.conf.set(KEYS_PER_BUCKET.name, 1500)
    texts = [" ".join(rng.choices(LETTERS, range(1, 9), k=i % 9)) for i in range(40)]
    test_texts = [
        f"{first} {second}"
        for first in ["", *LETTERS]
        for second in ["", "?", *LETTERS]
    ]
    cases = {
        1: (docs.filter(TRAINING_FILTER), docs, 1),
        2: (docs.filter(TRAINING_FILTER), docs, 2),
        3: (constrained_docs.filter(TRAINING_FILTER), constrained_docs, 3),
        4: (small_bucket_docs.filter(TRAINING_FILTER), small_bucket_docs, 4),
        "letters": (
            *(
                table(spark, MINIMAL_DOC_SCHEMA, enumerate(split))
                for split in (texts, test_texts)
            ),
            2,
        ),
        "untrained": (docs.limit(0), docs, 2),
        "empty": (docs.limit(0), docs.limit(0), 2),
    }
    return ConcurrentResults(lambda case: fit_and_score(*cases[case]), cases)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(results, rows, order):
    model, actual = results[order]
    summary = model.summary
    assert order < 4 or summary.bits > 4
    train_texts = [row.text for row in rows if is_training(row)]
    reference = brute.ReferenceKatzModel(train_texts, order, summary.discounts)
    for length, discounts in enumerate(summary.discounts):
        counters = (
            c for context, c in reference.followers.items() if len(context) == length
        )
        count_of_counts = Counter(
            count for counter in counters for count in counter.values()
        )
        assert discounts == good_turing_discounts(count_of_counts, 5)

    vocab = reference.followers[()]
    assert (summary.tokens, summary.vocabulary) == (vocab.total(), len(vocab))
    expected = []
    for row in rows:
        counts = [vocab[token] for _, token in reference.events(row.text)]
        base = sum(
            math.log10((count + 1) / (summary.tokens + len(vocab) + 1))
            for count in counts
        )
        score = reference.score(row.text)
        expected.append((row.doc_id, len(counts), sum(map(bool, counts)), base, score))

    def sort_scores(scores):
        return sorted(scores, key=lambda row: (str(row[:3]), row[4]))

    actual = actual + model.training_scores.collect()
    expected += [want for row, want in zip(rows, expected) if is_training(row)]
    for got, want in zip(sort_scores(actual), sort_scores(expected), strict=True):
        assert got[:3] == want[:3] and got[3:] == pytest.approx(want[3:], rel=1e-9)


def test_probabilities_sum_to_one_for_every_context(results):
    """Solve the sum-to-one constraints for P(end | unknown word) and check its known value."""
    model, scores = results["letters"]
    summary = model.summary
    probs = [10**row.score for row in sorted(scores)]
    width = len(LETTERS) + 2
    pair_probs = [probs[i : i + width] for i in range(0, len(probs), width)]
    # With x[w] = 1 / P(end | w): P(first | start) = P(first) x[first] = sum of P(first w) x[w].
    coefficients = [pair_probs[0][1:]]
    constants = [1 - pair_probs[0][0]]
    for i, (p_single, *p_pairs) in enumerate(pair_probs[1:], 1):
        coefficients.append(
            [prob - p_single * (j == i) for j, prob in enumerate(p_pairs)]
        )
        constants.append(-p_single)
    p_end_given_unknown = 1 / np.linalg.solve(coefficients, constants)[0]
    assert p_end_given_unknown == pytest.approx(
        (40 - summary.discounts[0][-1]) / summary.tokens
    )


def test_good_turing_discounted_mass_equals_singleton_count():
    freqs = {1: 2000, 2: 600, 3: 300, 4: 180, 5: 120, 6: 85, 7: 60}
    discounts = good_turing_discounts(freqs, 5)
    assert sum(
        discounts[count] * freqs[count] for count in range(1, 6)
    ) == pytest.approx(freqs[1])
    assert 1 - discounts[1] == pytest.approx(
        (1200 / 2000 - 510 / 2000) / (1 - 510 / 2000)
    )
    assert len(good_turing_discounts(freqs | {5: 900}, 5)) < len(discounts)
    assert good_turing_discounts({2: 7}, 5)[1] == 0.5


def test_untrained_model_treats_all_words_as_unknown(results, rows):
    _, actual = results["untrained"]
    assert [row[2:] for row in actual] == [(0, 0.0, 0.0)] * len(rows)
    assert results["empty"][1] == []


def test_load_raises_when_directory_has_no_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete model"):
        KatzModel.load(spark, str(tmp_path))
