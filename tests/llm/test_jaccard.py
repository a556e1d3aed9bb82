"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import pytest

from shelfsort.llm import (
    drop_near_duplicates,
    jaccard,
    similar_pairs,
    similarity_groups,
)
from shelfsort.llm.components import connected_components
from shelfsort.llm.scratch import ScratchSpace
from tests.llm import brute_force as brute
from tests.llm.helpers import collect_cases, verify_retained_rows, table
from tests.llm.made_up import DOC_SCHEMA, apply_random_edits, generate_prose

MINIMAL_DOC_SCHEMA = "doc_id bigint, text string"


def build_shingle_sets(rows, width):
    return [
        brute.shingles(brute.words(brute.ascii_lower(row.text)), width) for row in rows
    ]


@pytest.fixture(scope="module")
def dense(rows):
    """Return short, small-vocabulary documents with many pairs at or near the threshold."""
    rng = random.Random(6)
    texts = (" ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in rows)
    return [row._replace(text=text) for row, text in zip(rows, texts)]


@pytest.fixture(scope="module")
def results(spark, cramped, docs, dense):
    return collect_cases(
        rows=lambda: similarity_groups(docs, 3, 0.9),
        dense=lambda: similarity_groups(
            table(cramped, DOC_SCHEMA, dense), 1, 0.75, fragments=3
        ),
        kept=lambda: drop_near_duplicates(docs),
        empty=lambda: drop_near_duplicates(docs.limit(0)),
    )


@pytest.mark.parametrize(
    "case, width, similarity", [("rows", 3, 0.9), ("dense", 1, 0.75)]
)
def test_similarity_groups_match_brute_force(request, results, case, width, similarity):
    rows = request.getfixturevalue(case)
    shingle_sets = build_shingle_sets(rows, width)
    expected = []
    for row, shingles, group in zip(
        rows, shingle_sets, brute.groups(shingle_sets, similarity)
    ):
        ids = {rows[member].doc_id for member in group} - {None}
        expected.append((row.doc_id, len(shingles), min(ids, default=None), len(group)))
    assert sorted(map(tuple, results[case]), key=str) == sorted(expected, key=str)
    assert len({size for *_, size in expected}) > 3


def test_deduplication_keeps_one_row_per_group(results, rows):
    retained_ids = set(verify_retained_rows(results["kept"], rows))
    for group in brute.groups(build_shingle_sets(rows, 5), 0.8):
        (row_id,) = group & retained_ids
        assert rows[row_id].doc_id == min(
            {rows[i].doc_id for i in group} - {None}, default=None
        )
    assert results["empty"] == []


def test_deduplicates_heavily_skewed_input(cramped):
    rng = random.Random(9)
    other_rows = [(i, generate_prose(rng, 30)) for i in range(1, 200)] + [
        (None, None)
    ] * 2
    duplicates = [(0, generate_prose(rng, 30)), (None, generate_prose(rng, 30))]
    rows = (
        other_rows
        + duplicates[:1] * 100
        + duplicates[1:] * 2
        + [(500, duplicates[0][1])] * 2
    )
    actual = drop_near_duplicates(
        table(cramped, MINIMAL_DOC_SCHEMA, rows, partitions=5)
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(other_rows + duplicates)


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark, dense):
    edges, members = similar_pairs(
        table(spark, MINIMAL_DOC_SCHEMA, ((r.row, r.text) for r in dense)), 1, 0.6
    )
    set_ids = dict(members.collect())
    shingle_sets = build_shingle_sets(dense, 1)
    expected = {
        (*sorted([set_ids[i], set_ids[j]], reverse=True), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a != b and 5 * len(a & b) >= 3 * len(a | b)
    }
    assert len(set(set_ids.values())) == len(set(map(frozenset, shingle_sets)))
    assert len(expected) > 100 and sorted(map(tuple, edges.collect())) == sorted(
        expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    counts, verify = [], jaccard._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


def test_templated_pages_are_grouped_exactly_with_few_comparisons(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(jaccard, "_TILE_MEMBERS", 8)
    rng = random.Random(10)
    template = generate_prose(rng, 1286).split()
    slot_values = []
    for _ in range(160):
        base, keep_prob = rng.choice(slot_values or [[0] * 40]), rng.choice([0, 0, 0.4])
        slot_values.append(
            [x if rng.random() < keep_prob else rng.randrange(6) for x in base]
        )
    # Document lengths straddle 1,282 words, the point at which the sketch width doubles.
    template[9 : 40 * 30 : 30] = ["slot{}"] * 40
    texts = [
        " ".join(template[: rng.randint(1278, 1286)]).format(*args)
        for args in slot_values
    ]
    groups = brute.groups([brute.shingles(brute.words(text), 3) for text in texts], 0.9)
    actual = sorted(
        similarity_groups(
            table(spark, MINIMAL_DOC_SCHEMA, enumerate(texts)), 3, 0.9
        ).collect()
    )
    assert [row[2:] for row in actual] == [(min(group), len(group)) for group in groups]
    assert 20 < len(set(map(min, groups))) < 150
    assert sum(compared) < 0.05 * math.comb(len(texts), 2)


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rng = random.Random(7)
    original = generate_prose(rng, 120)
    cluster_df = table(
        spark,
        MINIMAL_DOC_SCHEMA,
        ((i, apply_random_edits(rng, original, 1)) for i in range(1500)),
    )
    assert {row[2:] for row in similarity_groups(cluster_df).collect()} == {(0, 1500)}
    assert sum(compared) < 12 * 1500


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]
    with ScratchSpace(spark) as scratch:
        edges_df = table(spark, "node bigint, root bigint", edges).select(
            "node", "root"
        )
        roots = dict(connected_components(edges_df, scratch).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
