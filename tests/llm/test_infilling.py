"""Test fill-in-the-middle against string slicing, and the wavelet matrix against naive counts."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsort.llm import Sentinels, fill_in_middle, restored_text
from shelfsort.llm.wavelet import WaveletMatrix
from tests.llm import made_up
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table

ADDED_COLUMNS = [
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
]

UNIT_PATTERNS = {
    "character": r"(?s).",
    "word": r"(?as)(?=.)\S*[^\S\n]*\n?",
    "line": r"(?s)(?=.)[^\n]*\n?",
}

CASES = {
    "character": {},
    "word": {"unit": "word", "percent": 100, "suffix_first_percent": 50, "seed": 7},
    "line": {
        "unit": "line",
        "percent": 100,
        "sentinels": Sentinels("⟦pre⟧", "⟦suf⟧", "'$\\"),
    },
}

# Synthetic texts containing sentinels, or fragments that could form one when concatenated.
SENTINEL_EDGE_CASES = [
    "a <P> b",
    "<S>",
    "x<M>",
    "<<<",
    "P><S",
    "<M",
    "M>S>P>",
    "<p>",
    "⟦suf⟧",
    "🍵",
]


@pytest.fixture(scope="module")
def texts(rows):
    edge_cases = enumerate(SENTINEL_EDGE_CASES * 9, len(rows))
    return rows + [made_up.Doc(i, i, text, "en", "b") for i, text in edge_cases]


@pytest.fixture(scope="module")
def results(spark, texts):
    docs = table(spark, made_up.DOC_SCHEMA, texts)

    def make_case(options):
        restored = restored_text(options.get("sentinels", Sentinels()))
        return lambda: fill_in_middle(docs, **options).withColumn("restored", restored)

    cases = {name: make_case(options) for name, options in CASES.items()}
    return collect_cases(**cases, empty=lambda: fill_in_middle(docs.limit(0)))


def compute_expected_infill(
    doc,
    unit="character",
    percent=90,
    suffix_first_percent=20,
    seed=1,
    sentinels=Sentinels(),
):
    text = doc.text or ""
    doc_key = "" if doc.doc_id is None else doc.doc_id
    digest = hashlib.sha256(f"{seed}:{doc_key}".encode()).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[unit], text)
    has_sentinel = any(sentinel in text for sentinel in vars(sentinels).values())
    if not text or has_sentinel or hashes[2] % 100 >= percent:
        return len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hashes[3] % 100 < suffix_first_percent else "psm"
    parts = {"p": sentinels.prefix + prefix, "s": sentinels.suffix + suffix}
    output = parts[form[0]] + parts[form[1]] + sentinels.middle + middle
    return len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("case", CASES)
def test_splits_match_string_slicing_and_round_trip(results, texts, case):
    actual = verify_and_sort_rows(results[case], texts, ADDED_COLUMNS)
    assert [row[-len(ADDED_COLUMNS) :] for row in actual] == [
        compute_expected_infill(d, **CASES[case]) for d in texts
    ]
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


@pytest.mark.parametrize("marks", ["a,a,b", "<>,><,m", "aba,s,m", ",s,m"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))


@given(
    st.lists(st.integers(0, 7), max_size=200),
    st.sets(st.integers(0, 7), min_size=1),
    st.data(),
)
def test_rank_and_select_match_naive_counts(symbols, targets, data):
    start = data.draw(st.integers(0, len(symbols)))
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 3)
    ends = np.arange(start, len(symbols) + 1)
    starts = np.full(len(ends), start)
    max_ends = np.full(len(ends), len(symbols))
    counts = [sum(symbol in targets for symbol in symbols[start:end]) for end in ends]
    assert matrix.count(targets, starts, ends).tolist() == counts
    positions = matrix.select(list(targets), starts, max_ends, np.array(counts))
    assert positions.tolist() == [start + counts.index(count) for count in counts]
