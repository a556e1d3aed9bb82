"""Test source mixing against a single-process fair queueing simulation."""

from collections import Counter
from itertools import accumulate, cycle

import pytest

from shelfsort.llm import mixed_rows, plan_mix
from shelfsort.llm.columns import DOC_KEY
from shelfsort.llm.queries import plan_default_mix
from tests.expected import group_pairs
from tests.llm import brute_force as brute
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table
from tests.llm.made_up import DOC_SCHEMA

ADDED_COLUMNS = ["size", "source_size", "target", "taken", "mix_offsets"]
WEIGHTS = [
    ("hot", 1.0),
    ("hot", 2.0),
    (None, 1.0),
    ("b", -1.0),
    ("B", None),
    ("absent", 9.0),
]


@pytest.fixture(scope="module")
def results(spark, cramped, docs, rows):
    weights = table(spark, "source string, weight double", WEIGHTS)
    short_docs = docs.filter("length(text) < 9000").dropDuplicates(["doc_id"])
    return collect_cases(
        usual=lambda: plan_default_mix(docs),
        cramped=lambda: plan_default_mix(
            table(cramped, DOC_SCHEMA, rows[::-1], partitions=5)
        ),
        draws=lambda: docs.selectExpr("row", f"xxhash64(0L, {DOC_KEY})"),
        stream=lambda: mixed_rows(
            plan_mix(short_docs, weights, budget=0.3, max_epochs=3, seed=1)
        ),
        starved=lambda: plan_mix(docs, weights, budget=5),
        empty=lambda: plan_default_mix(docs.limit(0)),
    )


@pytest.mark.parametrize("case", ["usual", "cramped"])
def test_plan_matches_fair_queueing_within_budget(results, rows, case):
    sizes = [len(brute.words(row.text)) for row in rows]
    hashes = dict(results["draws"])
    queues = group_pairs((row.source, row.row) for row in rows)
    totals = {source: sum(sizes[i] for i in ids) for source, ids in queues.items()}
    weights = dict(zip([*sorted(queues.keys() - {None}), None], cycle([3, 1, 2])))
    targets = brute.compute_mix_targets(totals, weights, 1.5 * sum(sizes), epochs=2)
    assert {target == 2 * totals[source] for source, target in targets.items()} == {
        True,
        False,
    }

    schedule = []
    for rank, source in enumerate(weights):
        entries = (
            sorted(
                group_pairs((hashes[i], i) for i in queues[source] if sizes[i]).items()
            )
            * 2
        )
        ends = accumulate(sum(sizes[i] for i in ids) for _, ids in entries)
        schedule += [
            (end / targets[source], rank, ids) for end, (_, ids) in zip(ends, entries)
        ]
    offsets, offset = group_pairs([]), 0
    for *_, ids in sorted(schedule):
        n_words = sum(sizes[i] for i in ids)
        for i in ids if offset + n_words <= 1.5 * sum(sizes) else []:
            offsets[i].append(offset)
        offset += n_words

    for i, row in enumerate(verify_and_sort_rows(results[case], rows, ADDED_COLUMNS)):
        assert (row.size, row.source_size) == (sizes[i], totals[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert (row.taken, row.mix_offsets) == (sizes[i] * len(offsets[i]), offsets[i])


def test_every_prefix_of_mix_matches_target_proportions(results):
    totals = Counter()
    max_size = max(row.size for row in results["stream"])
    for row in results["stream"]:
        assert row.mix_offset == totals.total()
        totals[row.source] += row.size
        assert abs(totals["hot"] / 3 - totals[None]) <= max_size
    assert set(totals) == {"hot", None}
    assert all(
        abs(totals[row.source] - row.target) <= max_size for row in results["stream"]
    )


def test_oversized_budget_selects_all_rows_with_positive_weight(results):
    assert all(
        row.taken == row.size * (row.source in ("hot", None))
        for row in results["starved"]
    )
    assert results["empty"] == []
