"""Test the quality filter's text statistics, verdicts and robust covariance estimates."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from shelfsort.llm import QualityModel, QualityRules
from shelfsort.llm.quality import FEATURES
from shelfsort.llm.robust import chi_square_quantile, fit_mcd
from shelfsort.llm.text_statistics import STATISTICS
from tests.llm import brute_force as brute
from tests.llm.helpers import (
    collect_cases,
    verify_and_sort_rows,
    verify_retained_rows,
    table,
)
from tests.llm.made_up import DOC_SCHEMA, Doc

ADDED_COLUMNS = [*STATISTICS, "base_failed", "kept", "distance"]
COVARIANCE = np.array([[1.0, 0.8], [0.8, 1.0]])


@pytest.fixture(scope="module")
def points():
    """Return a Gaussian sample, and a copy with 20% replaced by a tight cluster of outliers."""
    rng = np.random.default_rng(1)
    clean = rng.multivariate_normal([3, -2], COVARIANCE, 5000)
    outliers = rng.normal([8, -7], 0.1, (1000, 2))
    return {"clean": clean, "tainted": np.vstack([clean[:4000], outliers])}


@pytest.fixture(scope="module")
def results(spark, cramped, docs, rows, points):
    def fit_and_evaluate(df):
        return QualityModel.fit(df).judge(df)

    point_rows = [(name, x) for name, sample in points.items() for x in sample.tolist()]
    vectors = table(spark, "stratum string, x array<double>", point_rows).select(
        "stratum", "x"
    )
    german = [row.text for row in rows if row.lang == "de"]
    examples = [(text.replace(" ", " | "), "tables") for text in german] + [
        (german[0], "tables")
    ]
    examples += [(text, "essays") for text in german] + [(examples[0][0], "essays")]
    source_rows = [
        Doc(i, i, text, "de", source) for i, (text, source) in enumerate(examples)
    ]
    return collect_cases(
        usual=lambda: fit_and_evaluate(docs),
        cramped=lambda: fit_and_evaluate(table(cramped, DOC_SCHEMA, rows)),
        filtered=lambda: QualityModel.fit(docs).filter(docs),
        sources=lambda: fit_and_evaluate(table(spark, DOC_SCHEMA, source_rows)),
        untrained=lambda: QualityModel.fit(docs.limit(0)).judge(docs),
        estimates=lambda: fit_mcd(vectors, [0.01, 0.01], 0.75, tolerance=1e-4),
    )


def test_statistics_and_base_rules_match_brute_force(results, rows):
    for row in verify_and_sort_rows(results["usual"], rows, ADDED_COLUMNS):
        counts = brute.compute_text_statistics(row.text)
        assert tuple(row[name] for name in STATISTICS[:5]) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not row.base_failed or (row.kept, row.distance) == (False, None)


def test_rejects_junk_and_keeps_prose_of_any_length(results):
    valid_rows = [row for row in results["usual"] if not row.base_failed]
    junk_rows = [row for row in valid_rows if " | " in row.text or "!! " in row.text]
    assert len(junk_rows) == 2 and not any(row.kept for row in junk_rows)
    assert all(
        row.kept for row in valid_rows if row.text.islower() and row not in junk_rows
    )
    assert max(valid_rows, key=lambda row: row.n_words).kept


def test_outliers_are_detected_per_source(results):
    rejected = {
        (row.source, "|" in row.text) for row in results["sources"] if not row.kept
    }
    assert rejected == {("essays", True), ("tables", False)}


def test_untrained_model_applies_only_base_rules(results):
    assert all(
        row.distance is None and row.kept != row.base_failed
        for row in results["untrained"]
    )


def test_distances_and_verdicts_match_brute_force_for_all_group_sizes(results):
    def featurize(row):
        words = row.n_words
        chars = row.word_chars
        lines = row.n_lines
        ratios = [
            row.n_symbols / words,
            row.n_dup_lines / lines,
            row.n_repeat_words / words,
        ]
        ratios += [row.n_capitals / chars, row.n_non_letters / chars]
        return (math.log(chars / words), *map(math.sqrt, ratios))

    @cache
    def estimate(*group):
        vectors = {
            featurize(row)
            for row in valid
            if (row.lang, row.source)[: len(group)] == group
        }
        fitted = brute.mcd(
            np.array(list(vectors)), np.array(list(FEATURES.values())), consistency
        )
        weight = 1 - math.exp(-((len(vectors) / 30) ** 2))
        parent = estimate(*group[:-1]) if group else fitted
        return [
            weight * local + (1 - weight) * prior
            for local, prior in zip(fitted, parent)
        ]

    # The central 75% of a six-dimensional Gaussian sample has 73.4% of its variance.
    valid = [row for row in results["usual"] if not row.base_failed]
    consistency = 1 / 0.7344
    assert {1, 3} & set(Counter((row.lang, row.source) for row in valid).values())
    for row in valid:
        centre, scatter = estimate(row.lang, row.source)
        offset = featurize(row) - centre
        squared_distance = offset @ np.linalg.inv(scatter) @ offset
        assert row.distance == pytest.approx(math.sqrt(squared_distance), rel=1e-4)
        assert row.kept == (squared_distance <= 22.458)


def test_filter_and_high_cardinality_plan_match_default_verdicts(results, rows):
    expected = sorted(row.row for row in results["usual"] if row.kept)
    assert verify_retained_rows(results["filtered"], rows) == expected
    assert [
        row.row
        for row in verify_and_sort_rows(results["cramped"], rows, ADDED_COLUMNS)
        if row.kept
    ] == expected


def test_estimates_ignore_outliers_and_match_exact_concentration_steps(results, points):
    assert {row.stratum for row in results["estimates"]} == set(points)
    for stratum, centre, whitening, n_rows in results["estimates"]:
        sample, inliers = points[stratum], points["clean"]
        assert n_rows == len(sample)
        for _ in range(50):
            offsets = sample - inliers.mean(axis=0)
            distances = np.sum(
                offsets @ np.linalg.inv(np.cov(inliers.T)) * offsets, axis=1
            )
            inliers = sample[np.argsort(distances)[:3750]]
        factor = np.reshape(whitening, (2, 2))
        scatter = np.linalg.inv(factor.T @ factor)
        consistency = 0.75 / (0.75 + 0.25 * math.log(0.25))
        assert centre == pytest.approx(inliers.mean(axis=0), abs=0.01)
        assert scatter == pytest.approx(consistency * np.cov(inliers.T), abs=0.03)
        assert stratum == "tainted" or scatter == pytest.approx(COVARIANCE, abs=0.1)


def test_chi_square_quantile_matches_tabulated_value():
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=0.001)


def test_rejects_invalid_support_fraction():
    with pytest.raises(ValueError, match="support"):
        QualityRules(support=0.2)


def test_save_and_load_preserves_verdicts(spark, docs, tmp_path, monkeypatch):
    model = QualityModel.fit(docs, QualityRules(min_words=30, confidence=0.9))
    model.save(str(tmp_path))
    loaded = QualityModel.load(spark, str(tmp_path))
    batch_df = docs.filter("row % 7 = 0")
    verdicts = set(loaded.judge(batch_df).collect())
    assert loaded.rules == model.rules and any(row.distance for row in verdicts)
    assert verdicts == set(model.judge(batch_df).collect())

    max_distance = max(row.distance or 0 for row in verdicts)
    monkeypatch.setattr(QualityRules, "max_distance", max_distance)
    assert all(row.kept != row.base_failed for row in loaded.judge(batch_df).collect())
