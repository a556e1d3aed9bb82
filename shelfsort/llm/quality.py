"""Filter out documents that are outliers for their language and source.

Two fixed rules apply first: a minimum length and a maximum share of repetition. Each remaining text
is mapped to a feature vector of six ratios and rejected if it is too far from a robust estimate of
its group's centre. Unlike a mean, that estimate is not skewed by low-quality documents.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.sql import literal
from shelfsort.llm.columns import unnest_input, nest_input
from shelfsort.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_distance,
)
from shelfsort.llm.scratch import ScratchSpace
from shelfsort.llm.text_statistics import STATISTICS, text_statistics
from shelfsort.operators.lookup import Lookup
from shelfsort.sources.fitted import load_fitted, save_fitted

# Feature expressions, transformed to be approximately normal, mapped to the noise scale of each.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.06,
}

_GROUP_KEY = "array(lang, source)"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter parameters.

    Attributes:
        min_words: The minimum word count. Shorter texts fail.
        repeat_window: The length of the word n-grams that count as repeated if they occur twice in
            a text.
        max_repeat_percent: The maximum percentage of a text's words that may be in repetitions.
        support: The fraction of each group assumed to be inliers, from 0.5 to 1.
        confidence: The fraction of normally distributed vectors within the distance threshold.
        trusted_rows: The number of distinct vectors at which a group's own estimate has 63% weight.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    support: float = 0.75
    confidence: float = 0.999
    trusted_rows: int = 30

    def __post_init__(self):
        if min(self.min_words, self.repeat_window, self.trusted_rows) < 1:
            raise ValueError(
                "min_words, repeat_window and trusted_rows must be at least 1."
            )
        if not (0.5 <= self.support <= 1 and 0 < self.confidence < 1):
            raise ValueError(
                "support must be 0.5 to 1, and confidence between 0 and 1."
            )

    @property
    def max_distance(self) -> float:
        """The maximum Mahalanobis distance at which a document is kept."""
        return chi_square_quantile(self.confidence, len(FEATURES)) ** 0.5


@dataclass(frozen=True)
class QualityModel:
    """Robust estimates per (language, source) pair, per language, and for the whole corpus.

    Each estimate is shrunk towards its parent stratum, more strongly for smaller samples. The same
    rule therefore applies to groups of any size, including groups not seen in training.
    """

    rules: QualityRules
    estimates: Lookup

    @classmethod
    def fit(cls, docs: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel:
        """Fit on the full texts of all ``docs`` that pass the fixed rules, if any.

        Feature vectors are deduplicated within each group, so heavily duplicated documents cannot
        dominate the estimate. A null ``lang`` or ``source`` is treated as a regular value.
        """
        valid_df = _with_features(docs, rules).filter("NOT base_failed")
        vectors_df = valid_df.selectExpr(
            f"explode({_stratum_names(_GROUP_KEY)}) AS stratum", "x"
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            deduped_df = scratch.store(vectors_df.distinct()).frame
            estimates_df = fit_mcd(deduped_df, list(FEATURES.values()), rules.support)
        hierarchy_expr = _stratum_names("from_json(stratum, 'array<string>')")
        return cls(
            rules,
            Lookup.store(
                shrink_estimates(estimates_df, hierarchy_expr, rules.trusted_rows),
                ["stratum"],
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        estimates_df, rule_params = load_fitted(spark, folder, "quality")
        return cls(QualityRules(**rule_params), Lookup.store(estimates_df, ["stratum"]))

    def save(self, folder: str) -> None:
        """Write the rules and estimates to ``folder``, so later batches can use the same model."""
        save_fitted(self.estimates.table, folder, "quality", **asdict(self.rules))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``STATISTICS`` columns, ``base_failed``, ``kept`` and ``distance`` to ``docs``.

        These replace existing columns of the same name. A null or empty text fails the fixed rules.
        The Mahalanobis ``distance`` is null only if a text fails those rules or the model had no
        valid training texts; the fixed rules alone then determine ``kept``. The distance threshold
        is inclusive, and duplicate rows get the same result.
        """
        strata_expr = f"{_stratum_names(_GROUP_KEY)} AS strata"
        estimate_cols = ("centre", "whitening")
        features_df = _with_features(docs, self.rules).selectExpr(
            "*", strata_expr, "NULL AS norm"
        )
        for depth in range(3):
            joined_df = self.estimates.attach(
                features_df.selectExpr("*", f"strata[{depth}] stratum"), *estimate_cols
            )
            most_specific_estimate = F.expr(
                "if(centre IS NULL, norm, struct(centre, whitening))"
            )
            features_df = joined_df.withColumn("norm", most_specific_estimate).drop(
                "stratum", *estimate_cols
            )
        distance = F.expr(f"sqrt({squared_distance(len(FEATURES))})")
        is_inlier = f"coalesce(distance <= {literal(self.rules.max_distance)}, true)"
        return unnest_input(
            features_df.select("*", "norm.*").withColumn("distance", distance),
            *STATISTICS,
            "base_failed",
            f"NOT base_failed AND {is_inlier} AS kept",
            "distance",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`judge` marks as ``kept``, unchanged."""
        scored_df = self.judge(nest_input(docs, "text", "lang", "source"))
        return unnest_input(scored_df.filter("kept"))


def _stratum_names(group_expr: str) -> str:
    """Build SQL for the corpus, language and source stratum keys from a [lang, source] array."""
    return f"array({', '.join(f'to_json(slice({group_expr}, 1, {depth}))' for depth in range(3))})"


def _with_features(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Nest ``docs`` and add statistics, ``base_failed`` and feature vector ``x`` (null if failed)."""
    statistics = text_statistics(F.col("input.text"), rules.repeat_window)
    # Use a generator: Catalyst would duplicate a projected call in every filter on its result.
    stats_df = nest_input(
        docs, "string(lang) AS lang", "string(source) AS source"
    ).select("*", F.inline(F.array(statistics)))
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    fails_rules = f"n_words < {rules.min_words} OR {too_repetitive}"
    return stats_df.selectExpr(
        "*",
        f"{fails_rules} AS base_failed",
        f"if({fails_rules}, NULL, array({', '.join(FEATURES)})) AS x",
    )
