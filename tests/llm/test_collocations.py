"""Test dynamic itemset counting and collocation scores against brute-force phrase counts."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from shelfsort.llm import find_collocations, frequent_phrases
from shelfsort.llm.collocations import score_phrases
from tests.helpers import ConcurrentResults, frame
from tests.llm import brute_force as brute
from tests.llm import made_up
from tests.llm.helpers import collect_cases, table

MIN_COUNT = 5

# Synthetic edge cases: count threshold, subsumption ratio, overlaps, delimiters and languages.
PLANTED_PHRASES = [
    *[(f"Just Enough {i}", "en") for i in range(MIN_COUNT)],
    *[(f"too few {i}", "en") for i in range(MIN_COUNT - 1)],
    *[(f"new york {'city' if i < 8 else i}", "en") for i in range(10)],
    *[(f"hong\tkong {'bay' if i < 7 else i}", "en") for i in range(10)],
    *[
        (f"cut{delimiter}here {i}", "en")
        for delimiter in ".,;:!?\n\x0b\x0c\r"
        for i in range(2)
    ],
    *[("ha " * 9, lang) for lang in (None, "und", "", "two words")],
    ("É é 绿茶 🍵, " * 6, "zh"),
    (".", "no words"),
]


@pytest.fixture(scope="module")
def texts(rows):
    return rows + [
        made_up.Doc(i, i, *pair, "b")
        for i, pair in enumerate(PLANTED_PHRASES, len(rows))
    ]


@pytest.fixture(scope="module")
def counts(texts):
    ngram_counts = Counter()
    for doc in texts:
        lang = "und" if doc.lang is None else doc.lang
        for segment in re.split("[.,;:!?\n-\r]", brute.ascii_lower(doc.text or "")):
            words = re.findall("[^ \t]+", segment)
            for n in range(1, 5):
                ngram_counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(n)))
                )
    return ngram_counts


@pytest.fixture(scope="module")
def results(spark, cramped, texts):
    docs = table(spark, made_up.DOC_SCHEMA, texts)
    constrained_docs = table(cramped, made_up.DOC_SCHEMA, texts, partitions=3)
    return collect_cases(
        phrases=lambda: frequent_phrases(docs, MIN_COUNT, 4, shards=2).phrases,
        cramped=lambda: frequent_phrases(constrained_docs, MIN_COUNT, 4).phrases,
        all=lambda: find_collocations(docs, MIN_COUNT, shards=1),
        top=lambda: find_collocations(docs, MIN_COUNT, top=7),
        empty=lambda: find_collocations(docs.limit(0)),
        wordless=lambda: find_collocations(docs.filter("text IS NULL OR text = '.'")),
    )


def compute_expected_collocations(counts):
    candidates = {
        key: n for key, n in counts.items() if n >= MIN_COUNT and len(key[1]) > 1
    }
    totals, subsumed = Counter(), set()
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, words), count in candidates.items():
        spans = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        subphrases = [(lang, span) for span in spans if span != words]
        subsumed.update(key for key in subphrases if 100 * count >= 80 * counts[key])
    for (lang, words), count in candidates.items():
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [2_000_000 * count // sum(split) for split in splits]
        if (lang, words) not in subsumed:
            weakest_split = splits[scores.index(min(scores))]
            yield lang, " ".join(words), count, *weakest_split, min(scores), totals[
                lang
            ]


@pytest.mark.parametrize("case", ["phrases", "cramped"])
def test_frequent_phrase_counts_are_exact(results, counts, case):
    expected = [
        (lang, " ".join(ngram), len(ngram), n) for (lang, ngram), n in counts.items()
    ]
    assert sorted(map(tuple, results[case])) == sorted(
        r for r in expected if r[3] >= MIN_COUNT
    )


def test_collocations_match_brute_force(results, counts):
    assert sorted(map(tuple, results["all"])) == sorted(
        compute_expected_collocations(counts)
    )
    phrases = {row.phrase for row in results["all"]}
    assert {"just enough", "new york city", "hong kong", "É é 绿茶 🍵"} <= phrases
    assert not {"too few", "new york", "cut here"} & phrases


def test_top_k_per_language_breaks_ties_by_byte_order(results, counts):
    ordered = sorted(
        compute_expected_collocations(counts),
        key=lambda row: (-row[5], -row[2], row[1].encode()),
    )
    ranks, expected = Counter(), []
    for lang, phrase, *_ in ordered:
        ranks[lang] += 1
        expected += [(lang, ranks[lang], phrase)] * (ranks[lang] <= 7)
    assert sorted((row.lang, row.rank, row.phrase) for row in results["top"]) == sorted(
        expected
    )


@pytest.mark.parametrize("case", ["empty", "wordless"])
def test_input_without_words_returns_no_collocations(results, case):
    assert results[case] == []


def test_phrase_lengths_are_counted_in_shared_scans(spark):
    rng = random.Random(4)
    rows = [(f"one two three four. w{rng.getrandbits(40)}", "en") for _ in range(200)]
    docs = frame(spark, "text string, lang string", rows)
    by_shards = ConcurrentResults(
        lambda shards: frequent_phrases(docs, 10, 4, shards), [1, 4]
    )
    # Counting each length separately would take four passes, or 16 scans with four shards.
    assert (by_shards[1].scans, by_shards[4].scans) == (4, 8)
    assert sorted(row["count"] for row in by_shards[4].phrases.collect()) == [200] * 10


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    rows = [
        ("a", 1, large_count + 1),
        ("b", 1, large_count + 2),
        ("a b", 2, large_count),
    ]
    phrases = frame(spark, "phrase string, n_words int, count bigint", rows)
    (actual,) = score_phrases(
        phrases.selectExpr("'en' AS lang", "*"), Fraction(4, 5)
    ).collect()
    assert actual.score == 2_000_000 * large_count // (2 * large_count + 3) == 999_999
