"""Tests for approximate nearest-neighbour search on labelled names, compared with brute force."""

import random

import pytest

from shelfsort.operators.neighbours import find_nearest_labelled
from shelfsort.queries.prototypes import approx_nearest_labelled_name
from tests import brute_force as brute
from tests.expected import ReferenceData
from tests.helpers import frame, traffic


def assert_high_recall(result_df, true_labels, queries):
    space = brute.TfidfSpace([*true_labels, *queries])
    vectors = {key: space.vector(key) for key in [*true_labels, *queries]}
    rows = result_df.collect()
    similarities = {row.category_key: row.similarity for row in rows}
    assert len(similarities) == len(rows) and similarities.keys() <= set(queries)
    for key, neighbour, label, similarity in rows:
        assert label == true_labels[neighbour]
        assert (
            0.7
            <= similarity
            == pytest.approx(brute.dot(vectors[key], vectors[neighbour]))
        )
    best_cosines = {
        key: max(brute.dot(vectors[key], vectors[other]) for other in true_labels)
        for key in queries
    }
    hits = [
        similarities.get(key, 0) >= best - 0.05
        for key, best in best_cosines.items()
        if best >= 0.75
    ]
    assert len(hits) >= 10 and sum(hits) >= 0.9 * len(hits)


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_finds_most_close_neighbours(spark, request, tables):
    reference = ReferenceData(request.getfixturevalue(tables))
    result_df = approx_nearest_labelled_name(spark, reference.folder)
    assert_high_recall(
        result_df, reference.truth, reference.keys.keys() - reference.truth.keys()
    )


def test_splitting_near_duplicate_buckets_preserves_recall(spark):
    true_labels = {
        f"sparkling natural mountain mineral water {n * 37}": "Drinks"
        for n in range(150)
    }
    true_labels |= {"green" + " " * n + "tea": "Drinks" for n in range(1, 60)}
    true_labels |= {f"code {n * 7919:x}": "Other" for n in range(400)}
    queries = [key.upper() for key in list(true_labels)[::5]]
    queries += [
        f"sparkling natural mountain mineral water {letter}" for letter in "abcdefghij"
    ]
    rows = [*true_labels.items(), *((key, None) for key in queries)]
    keys_df = frame(spark, "category_key string, truth string", rows)
    assert_high_recall(
        find_nearest_labelled(keys_df, "truth", bucket_size=8), true_labels, queries
    )


def test_recall_holds_in_dense_cluster_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr("shelfsort.operators.neighbours._PAIRS_PER_SLICE", 16)
    rng = random.Random(1)
    words = [f"{rng.getrandbits(24):06x}" for _ in range(22)]
    names = list(
        dict.fromkeys(" ".join(sorted(rng.sample(words, 5))) for _ in range(1500))
    )
    true_labels = dict.fromkeys(names[200:], "Food")
    queries = names[:200]
    space = brute.TfidfSpace(names)
    vectors = [space.vector(name) for name in names]
    best_cosines = [
        max(brute.dot(query, other) for other in vectors[200:])
        for query in vectors[:40]
    ]
    assert sum(0.75 <= cosine <= 0.85 for cosine in best_cosines) >= 36
    keys_df = frame(
        spark,
        "category_key string, truth string",
        ((n, true_labels.get(n)) for n in names),
    )
    assert_high_recall(
        find_nearest_labelled(keys_df, "truth", bucket_size=4), true_labels, queries
    )


def test_unsplittable_hash_bucket_is_searched_exhaustively(spark, monkeypatch):
    monkeypatch.setattr("shelfsort.operators.neighbours._DEPTHS", (3,))
    prefix = " ".join(f"{i * 7919:x}" for i in range(300))
    true_labels = {f"{prefix} {letter * 3}": "Food" for letter in "ghijklmnop"}
    rows = [*true_labels.items(), *((key.upper(), None) for key in true_labels)]
    keys_df = frame(spark, "category_key string, truth string", rows)
    nearest_df = find_nearest_labelled(keys_df, "truth", bucket_size=2)
    assert sorted(row[:2] for row in nearest_df.collect()) == [
        (key.upper(), key) for key in true_labels
    ]


def test_scoring_does_not_shuffle_one_vector_per_pair(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    prefix = " ".join(f"{i * 7919:x}" for i in range(100))
    true_labels = {f"{prefix} {'go ' * (i % 3)}x{i}": "Food" for i in range(60)}
    queries = [f"{prefix} {'go ' * (i % 4)}y{i}" for i in range(60)]
    rows = [*true_labels.items(), *((key, None) for key in queries)]
    keys_df = frame(spark, "category_key string, truth string", rows)
    with traffic(spark) as io_bytes:
        assert_high_recall(
            find_nearest_labelled(keys_df, "truth"), true_labels, queries
        )
    assert 0 < io_bytes["shuffled"] < 2 * len(prefix) * len(true_labels) * len(queries)
