"""Test the containment search against a brute-force check of every item in every document."""

import pytest

from shelfsort.llm import decontaminate, find_leaks, flag_leaks
from tests.llm import brute_force as brute
from tests.llm import made_up
from tests.llm.helpers import (
    collect_cases,
    verify_and_sort_rows,
    verify_retained_rows,
    table,
)

ADDED_COLUMNS = ["contaminated", "n_items", "item_id", "containment", "n_short_items"]
BENCHMARK_ITEMS = made_up.make_benchmark_items()


@pytest.fixture(scope="module")
def results(spark, cramped, docs, rows):
    items = table(spark, made_up.ITEM_SCHEMA, BENCHMARK_ITEMS)
    constrained_dfs = table(cramped, made_up.DOC_SCHEMA, rows), table(
        cramped, made_up.ITEM_SCHEMA, BENCHMARK_ITEMS
    )
    # Synthetic items: a one-word answer, and a question in a script written without spaces.
    edge_case_items = table(
        spark, made_up.ITEM_SCHEMA, enumerate(["Yes.", "绿茶和红茶哪个含GABA更多？"])
    )
    texts = [
        "She said yes at last.",
        "有人问绿茶和红茶哪个含gaba更多但是没人知道",
        "红茶和绿茶",
    ]
    edge_case_docs = table(spark, "doc_id bigint, text string", enumerate(texts))
    return collect_cases(
        awkward=lambda: flag_leaks(edge_case_docs, edge_case_items),
        flags=lambda: flag_leaks(docs, items),
        pairs=lambda: find_leaks(*constrained_dfs, shingle_words=2, containment=0.3),
        clean=lambda: decontaminate(docs, items),
        no_items=lambda: decontaminate(docs, items.limit(0)),
        empty=lambda: flag_leaks(docs.limit(0), items),
    )


def test_contamination_flags_match_brute_force(results, rows):
    actual = verify_and_sort_rows(results["flags"], rows, ADDED_COLUMNS)
    for row in actual:
        matches = list(
            brute.find_contaminating_items(row.text, BENCHMARK_ITEMS, 5, 0.8)
        )
        leaks = [match[:2] for match in matches if not match[2]]
        leaks.sort(key=lambda leak: (-leak[1], leak[0] is not None, leak[0]))
        assert row[-5:-1] == (bool(leaks), len(leaks), *(leaks or [(None, None)])[0])
        assert row.n_short_items == len(matches) - len(leaks)
    assert {0.8, 1.0} < {row.containment for row in actual}
    assert max(actual, key=lambda row: len(row.text or "")).contaminated


def test_finds_all_pairs_at_low_threshold_without_broadcast_joins(results, rows):
    texts = {(row.doc_id, row.text) for row in rows}
    expected = [
        (doc_id, *leak)
        for doc_id, text in texts
        for leak in brute.find_contaminating_items(text, BENCHMARK_ITEMS, 2, 0.3)
    ]
    assert sorted(map(tuple, results["pairs"]), key=str) == sorted(expected, key=str)


def test_reports_short_items_separately_and_matches_unspaced_scripts(results):
    actual = [
        (row.contaminated, row.n_short_items) for row in sorted(results["awkward"])
    ]
    assert actual == [(False, 1), (True, 0), (False, 0)]


def test_decontaminate_keeps_only_clean_rows(results, rows):
    clean_ids = sorted(row.row for row in results["flags"] if not row.contaminated)
    assert verify_retained_rows(results["clean"], rows) == clean_ids
    assert len(results["no_items"]) == len(rows) and results["empty"] == []
