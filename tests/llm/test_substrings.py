"""Repeated passage removal, checked against a brute-force count of every sliding window."""

from collections import Counter

import pytest

from shelfsort.llm import remove_repeated_passages
from tests.llm import brute_force as brute
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table
from tests.llm.made_up import DOC_SCHEMA

ADDED_COLUMNS = ["n_words", "n_removed", "removed_spans", "kept_text"]
MINIMAL_DOC_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def results(spark, cramped, docs, rows):
    layout_rows = [
        (1, "keep\tthis\n\na b c\n  and  that\n"),
        (2, " a  b\nc"),
        (3, "A b c"),
    ]
    return collect_cases(
        usual=lambda: remove_repeated_passages(docs),
        cramped=lambda: remove_repeated_passages(
            table(cramped, DOC_SCHEMA, rows), 2, 1
        ),
        layout=lambda: remove_repeated_passages(
            table(spark, MINIMAL_DOC_SCHEMA, layout_rows), 3
        ),
        unique=lambda: remove_repeated_passages(
            table(spark, MINIMAL_DOC_SCHEMA, [(1, "a b"), (2, None)])
        ),
        empty=lambda: remove_repeated_passages(docs.limit(0)),
    )


@pytest.mark.parametrize("case, window", [("usual", 35), ("cramped", 2)])
def test_removes_exactly_the_words_in_repeated_windows(results, rows, case, window):
    counts = Counter(
        ngram
        for row in rows
        for ngram in brute.sliding_windows(brute.words(row.text), window)
    )
    actual = verify_and_sort_rows(results[case], rows, ADDED_COLUMNS)
    for row in actual:
        words = brute.words(row.text)
        removed = brute.find_repeated_positions(words, window, counts)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed
        )
        assert brute.words(row.kept_text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert removed or row.kept_text == row.text
    assert any(len(row.removed_spans) > 1 for row in actual)


def test_preserves_whitespace_and_matches_case_sensitively(results):
    text_by_id = {row.doc_id: row.kept_text for row in results["layout"]}
    assert text_by_id == {1: "keep\tthis\n\nand  that\n", 2: "", 3: "A b c"}


def test_unique_and_empty_inputs_are_unchanged(results):
    assert {row.kept_text for row in results["unique"]} == {"a b", None}
    assert results["empty"] == []
