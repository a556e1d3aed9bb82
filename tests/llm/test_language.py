"""Test language identification against unhashed naive Bayes and on held-out texts."""

import math
from collections import Counter

import pytest

from shelfsort.llm import LanguageClassifier
from tests.llm.helpers import collect_cases, verify_and_sort_rows, table

ADDED_COLUMNS = ["lang_pred", "score"]
TRAINING_EXAMPLES = [
    ("xx", "Abba ab"),
    ("xx", "baa"),
    ("yy", "Ébé be"),
    (None, "zzz"),
    ("zz", None),
]
TEST_TEXTS = ["ab", "É", "b", "q", "be ab"]


@pytest.fixture(scope="module")
def results(spark, docs):
    def fit_and_predict(examples, texts, **options):
        train_df = table(spark, "lang string, text string", examples)
        model = LanguageClassifier.fit(train_df, **options)
        return model.predict(table(spark, "text string", zip(texts)))

    return collect_cases(
        usual=lambda: LanguageClassifier.fit(docs.filter("row % 2 = 0")).predict(docs),
        tiny=lambda: fit_and_predict(TRAINING_EXAMPLES, TEST_TEXTS, bits=20),
        tied=lambda: fit_and_predict([("b", "same"), ("a", "same")], ["same"]),
        untrained=lambda: fit_and_predict([], ["text"]),
        empty=lambda: fit_and_predict(TRAINING_EXAMPLES, []),
    )


def test_classifies_held_out_texts_and_marks_non_alphabetic_as_undetermined(
    results, rows
):
    for row in verify_and_sort_rows(results["usual"], rows, ADDED_COLUMNS):
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        elif row.lang and ". " in row.text:
            assert row.lang_pred == row.lang
        else:
            assert row.lang_pred in ("en", "de") and 0.5 <= row.score <= 1


def test_probabilities_match_naive_bayes(results):
    def extract_ngrams(text):
        padded = f"  {text.lower()}  "
        return [padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)]

    def compute_joint_likelihood(lang, text):
        texts = [example for label, example in TRAINING_EXAMPLES if label == lang]
        counts = Counter(
            ngram for example in texts for ngram in extract_ngrams(example)
        )
        probs = (
            (counts[ngram] + 0.5) / (counts.total() + 2**19)
            for ngram in extract_ngrams(text)
        )
        return len(texts) * math.prod(probs)

    assert len(results["tiny"]) == len(TEST_TEXTS)
    for row in results["tiny"]:
        joint = {
            lang: compute_joint_likelihood(lang, row.text) for lang in ("xx", "yy")
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            joint[row.lang_pred] / sum(joint.values()), abs=1e-4
        )


def test_handles_ties_and_empty_inputs(results):
    assert [row[-2:] for row in results["tied"]] == [("a", 0.5)]
    assert [row[-2:] for row in results["untrained"]] == [("und", 0.0)]
    assert results["empty"] == []


@pytest.mark.parametrize(
    "examples", [TRAINING_EXAMPLES, []], ids=["trained", "untrained"]
)
def test_save_and_load_preserves_predictions(spark, tmp_path, examples):
    model = LanguageClassifier.fit(
        table(spark, "lang string, text string", examples), 2, bits=10
    )
    model.save(spark, str(tmp_path))
    loaded = LanguageClassifier.load(spark, str(tmp_path))
    test_df = table(spark, "text string", zip(TEST_TEXTS))
    assert sorted(loaded.predict(test_df).collect()) == sorted(
        model.predict(test_df).collect()
    )


def test_hash_bits_shrink_to_fit_many_languages_within_weight_limit(spark, monkeypatch):
    monkeypatch.setattr("shelfsort.llm.language._MAX_WEIGHTS", 1 << 20)
    examples = [(str(i), chr(20_000 + i) * 9) for i in range(176)]
    train_df = table(spark, "lang string, text string", examples)
    model = LanguageClassifier.fit(train_df)
    assert model.bits == 12
    assert model.predict(train_df).filter("lang = lang_pred").count() == 176
