"""Prototype scorer: cosine similarity between a key and one descriptive text per label.

Keys and prototypes are TF-IDF vectors of character n-grams. Document frequencies are computed over
the prototypes and all distinct keys, so fitting is one aggregation by n-gram, and scoring is one
lookup by n-gram followed by one aggregation by key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.labels import OTHER
from shelfsort.functions.numbers import arg_max, top_two_margin, round4, safe_divide
from shelfsort.functions.sql import aggregate, literal, unpack
from shelfsort.operators.corpus import Corpus, count_ngrams
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.tfidf import (
    TERM_WEIGHT,
    compute_document_frequencies,
    smoothed_idf_expr,
    with_dot_products,
)
from shelfsort.session import collect_bounded, create_literal_df, materialize
from shelfsort.sources.fitted import load_fitted, save_fitted
from shelfsort.taxonomy import Taxonomy

SEMANTIC_COLUMNS = ("semantic_label", "semantic_confidence", "semantic_similarity")
MIN_SIMILARITY = 0.11

_MAX_DISTINCT_FREQUENCIES = 10_000_000


@dataclass(frozen=True)
class PrototypeScorer:
    """A fitted TF-IDF vocabulary and the prototype vectors.

    Attributes:
        labels: The labels, in the order used by all arrays.
        vocabulary: One row per ``gram`` with its ``df``, ``idf`` and ``loadings`` (its term weight
            in each prototype, or null if no prototype contains it).
        lengths: The L2 norm of each unnormalized prototype vector.
        rare_idf: The IDF of out-of-vocabulary n-grams, or None to ignore them.
    """

    labels: tuple[str, ...]
    vocabulary: Lookup
    lengths: tuple[float, ...]
    rare_idf: float | None = None

    @classmethod
    def fit(cls, keys: DataFrame | Corpus, taxonomy: Taxonomy) -> PrototypeScorer:
        """Fit on distinct ``keys``. The result can score any keys and ignores unseen n-grams."""
        return cls._of(
            taxonomy.labels, fit_prototype_vocabulary(Corpus.of(keys), taxonomy)
        )

    @classmethod
    def fit_for_own_keys(cls, corpus: Corpus, taxonomy: Taxonomy) -> PrototypeScorer:
        """Like :meth:`fit`, but much smaller and valid only for the keys it was fitted on.

        Many n-grams occur in a single key. They all have the same IDF, so they are not stored.
        """
        pruned = fit_prototype_vocabulary(corpus, taxonomy).filter(
            "df > 1 OR loadings IS NOT NULL"
        )
        rare_idf = _compute_idf(corpus.size + len(taxonomy.labels), 1)
        return cls._of(taxonomy.labels, pruned, rare_idf, uses="df")

    @classmethod
    def fit_within_budget(
        cls, corpus: Corpus, taxonomy: Taxonomy, max_grams: int
    ) -> PrototypeScorer:
        """Like :meth:`fit_for_own_keys`, but store at most ``max_grams`` weights.

        Prototype n-grams and the most frequent other n-grams keep their exact IDF. The rest only
        affect a key's norm, so they share one IDF chosen to preserve their sum of squares.
        """
        vocabulary = materialize(fit_prototype_vocabulary(corpus, taxonomy))
        histogram = aggregate(
            vocabulary, ["if(loadings IS NULL, df, NULL) AS df"], "count(*) AS n"
        )
        counts = dict(
            collect_bounded(histogram, _MAX_DISTINCT_FREQUENCIES, "gram frequencies")
        )
        capacity = max_grams - 1 - counts.pop(None, 0)
        if capacity < 0:
            raise ValueError(
                f"The prototypes alone have more than {max_grams - 1:,} grams."
            )
        excess = sum(counts.values()) - capacity
        cutoff = 0
        occurrences = 0
        sum_sq = 0.0
        for doc_freq, n_grams in sorted(counts.items()):
            if excess <= 0 and doc_freq > 1:
                break
            excess = excess - n_grams
            cutoff = doc_freq
            occurrences = occurrences + doc_freq * n_grams
            sum_sq += (
                doc_freq
                * n_grams
                * _compute_idf(corpus.size + len(taxonomy.labels), doc_freq) ** 2
            )
        pruned = vocabulary.filter(f"df > {cutoff} OR loadings IS NOT NULL")
        return cls._of(
            taxonomy.labels, pruned, math.sqrt(sum_sq / max(occurrences, 1)), uses="df"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrototypeScorer:
        """Load a scorer written by :meth:`save`. Fails if ``path`` has no fitted scorer."""
        vocabulary, metadata = load_fitted(spark, path, "vocabulary")
        return cls._of(metadata["labels"], vocabulary, metadata["rare_idf"])

    def save(self, path: str) -> None:
        """Write the vocabulary and prototypes to the directory ``path``."""
        table = self.vocabulary.table
        save_fitted(
            table, path, "vocabulary", labels=self.labels, rare_idf=self.rare_idf
        )

    def similarities(self, keys: DataFrame | Corpus) -> DataFrame:
        """Add ``similarities`` (an array in label order), ``norm`` and ``unseen_grams``."""

        def attach_weights(ngrams: DataFrame) -> DataFrame:
            return self.vocabulary.attach(ngrams, "idf", "loadings").selectExpr(
                "* EXCEPT (idf)", f"coalesce(idf, {literal(self.rare_idf)}) AS idf"
            )

        scored = with_dot_products(
            Corpus.of(keys), attach_weights, len(self.labels), scale="idf"
        )
        return _with_cosine_similarities(scored, list(map(literal, self.lengths)))

    def vote(self, keys: DataFrame | Corpus) -> DataFrame:
        """Add the three ``semantic_*`` columns and ``unseen_grams``."""
        return _vote_from_similarities(self.similarities(keys), self.labels)

    @classmethod
    def _of(
        cls,
        labels: Sequence[str],
        vocabulary: DataFrame,
        rare_idf: float | None = None,
        uses: str | None = None,
    ) -> PrototypeScorer:
        # Sum as decimals so the norms are deterministic regardless of task order.
        sum_sq_exprs = [
            f"sum(CAST(pow(idf * loadings[{i}], 2) AS decimal(38, 18))) AS square_{i}"
            for i in range(len(labels))
        ]
        lookup = Lookup.store(vocabulary, ["gram"], uses, sum_sq_exprs)
        norms = (
            math.sqrt(lookup.totals[f"square_{i}"] or 0) for i in range(len(labels))
        )
        return cls(tuple(labels), lookup, tuple(norms), rare_idf)


def with_prototype_vote(
    keys: DataFrame | Corpus,
    taxonomy: Taxonomy,
    within: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Fit on distinct ``keys`` and add the three ``semantic_*`` columns.

    If ``within`` names a non-null column, each of its groups is fitted and scored independently.
    All keys contribute to the weights, but only those matching the filter ``only`` are returned.
    """
    corpus = Corpus.of(keys)
    to_score = corpus.subset(only) if only else corpus
    if within is None:
        similarities = PrototypeScorer.fit_for_own_keys(corpus, taxonomy).similarities(
            to_score
        )
    else:
        similarities = _compute_group_similarities(corpus, to_score, taxonomy, within)
    return _vote_from_similarities(similarities.drop("unseen_grams"), taxonomy.labels)


def fit_prototype_vocabulary(corpus: Corpus, taxonomy: Taxonomy) -> DataFrame:
    """Compute ``df``, ``idf`` and ``loadings`` for every ``gram`` in the keys or prototypes."""
    key_freqs = compute_document_frequencies(corpus).withColumnRenamed("df", "key_df")
    prototype_ngrams = _build_prototype_ngrams(key_freqs.sparkSession, taxonomy).hint(
        "shuffle_hash"
    )
    return key_freqs.join(prototype_ngrams, "gram", "full").selectExpr(
        "gram",
        "coalesce(key_df, 0) + coalesce(prototype_df, 0) AS df",
        f"{smoothed_idf_expr(corpus.size + len(taxonomy.labels))} AS idf",
        "loadings",
    )


def nearest_label_expr(cosines: str, labels: Sequence[str]) -> str:
    """Return SQL for the label with the highest cosine, or Other if below ``MIN_SIMILARITY``."""
    meets_threshold = f"array_max({cosines}) >= {literal(MIN_SIMILARITY)}"
    return f"if({meets_threshold}, {arg_max(cosines, literal(labels))}, '{OTHER}')"


def explode_by_label(
    scored: DataFrame, labels: Sequence[str], array_col: str, alias: str
) -> DataFrame:
    """Explode ``array_col`` into one row per key and ``label``, naming the element ``alias``."""
    pairs = f"arrays_zip({literal(labels)}, {array_col})"
    return scored.selectExpr(KEY, f"inline({pairs}) AS (label, {alias})")


def _build_prototype_ngrams(spark: SparkSession, taxonomy: Taxonomy) -> DataFrame:
    """Return each ``gram``'s document frequency among the prototypes and term weight in each."""
    prototype_rows = (
        {"at": i, KEY: taxonomy.prototype_text(label)}
        for i, label in enumerate(taxonomy.labels)
    )
    ngrams = count_ngrams(
        create_literal_df(spark, prototype_rows, f"at int, {KEY} string"), "at"
    )
    if taxonomy.keyword_table is not None:
        index_expr = f"int(array_position({literal(taxonomy.labels)}, label)) - 1 AS at"
        keywords = taxonomy.keyword_table.selectExpr(
            index_expr, f"keyword AS {KEY}"
        ).filter("at >= 0")
        combined = ngrams.unionByName(count_ngrams(keywords, "at"))
        ngrams = aggregate(combined, ["at", "gram"], "sum(tf) AS tf")
    weights = (
        f"max(if(at = {i}, {TERM_WEIGHT}, 0D))" for i in range(len(taxonomy.labels))
    )
    return aggregate(
        ngrams,
        ["gram"],
        "count(*) AS prototype_df",
        f"CAST(array({', '.join(weights)}) AS array<double>) AS loadings",
    )


def _compute_group_similarities(
    corpus: Corpus, to_score: Corpus, taxonomy: Taxonomy, group_col: str
) -> DataFrame:
    """Compute similarities using per-group document frequencies.

    To handle skew and any number of groups, nothing is partitioned by group alone: frequencies are
    keyed by group and n-gram, and scores by document. An n-gram's IDF is ``_base - ln(1 + df)``,
    where ``_base`` depends on the group size.
    """
    n_labels = len(taxonomy.labels)
    prototypes = Lookup.store(
        _build_prototype_ngrams(corpus.stored.sparkSession, taxonomy),
        on=["gram"],
        totals=[
            f"coalesce(sum({_moment_expr(i, power, 'prototype_df')}), 0D) AS moment_{i}_{power}"
            for i in range(n_labels)
            for power in range(3)
        ],
    )
    key_freqs = compute_document_frequencies(corpus, [group_col])
    frequencies = prototypes.attach(key_freqs, "prototype_df", "loadings").selectExpr(
        "* EXCEPT (df)", "df + coalesce(prototype_df, 0) AS df"
    )
    vocabulary = Lookup.store(
        frequencies.filter("df > 1"), [group_col, "gram"], uses="df"
    )
    group_constants = _compute_group_constants(
        corpus, vocabulary, prototypes, group_col, n_labels
    )

    def attach_weights(ngrams: DataFrame) -> DataFrame:
        joined = vocabulary.attach(ngrams, "df", "loadings")
        return joined.selectExpr("*", "_base - ln(1 + coalesce(df, 1)) AS idf")

    with_constants = to_score.enriched(group_constants, "_base", "_lengths")
    scored = with_dot_products(
        with_constants, attach_weights, n_labels, [group_col, "_base"], scale="idf"
    )
    return _with_cosine_similarities(
        scored, [f"_lengths[{i}]" for i in range(n_labels)]
    ).drop("_base", "_lengths")


def _compute_group_constants(
    corpus: Corpus,
    vocabulary: Lookup,
    prototypes: Lookup,
    group_col: str,
    n_labels: int,
) -> Lookup:
    """Compute each group's IDF offset (``_base``) and prototype norms (``_lengths``).

    A squared norm is the sum of ``(weight * (_base - ln(1 + df)))**2`` over a prototype's n-grams.
    This expands into three sums that differ between groups only for n-grams shared by the group's
    keys and the prototype, which avoids a cross join of groups with all prototype n-grams.
    """
    moment_deltas = aggregate(
        vocabulary.table.filter("loadings IS NOT NULL"),
        [group_col],
        "count(*) AS shared_grams",
        *(
            f"sum({_moment_expr(i, power, 'df')} - {_moment_expr(i, power, 'prototype_df')})"
            f" AS shift_{i}_{power}"
            for i in range(n_labels)
            for power in (1, 2)
        ),
    )

    def norm_expr(i: int) -> str:
        moments = [
            literal(prototypes.totals[f"moment_{i}_{power}"]) for power in range(3)
        ]
        first, second = (
            f"({moments[power]} + coalesce(shift_{i}_{power}, 0))" for power in (1, 2)
        )
        return f"sqrt(_base * _base * {moments[0]} - 2 * _base * {first} + {second})"

    group_sizes = aggregate(corpus.stored, [group_col], "count(*) AS _keys")
    constants = group_sizes.join(moment_deltas, group_col, "left").selectExpr(
        group_col,
        "_keys",
        f"ln(1 + _keys + {n_labels}) + 1 AS _base",
        f"array({', '.join(map(norm_expr, range(n_labels)))}) AS _lengths",
    )
    return Lookup.store(constants, [group_col], uses="_keys")


def _moment_expr(label_index: int, power: int, doc_freq_col: str) -> str:
    return f"pow(loadings[{label_index}], 2) * pow(ln(1 + {doc_freq_col}), {power})"


def _compute_idf(n_docs: int, doc_freq: int) -> float:
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1


def _with_cosine_similarities(scored: DataFrame, norms: Sequence[str]) -> DataFrame:
    cosines = (
        f"least(1D, {safe_divide(f'_dots[{i}]', norm)})" for i, norm in enumerate(norms)
    )
    return scored.selectExpr(
        "* EXCEPT (_dots)",
        f"CAST(array({', '.join(cosines)}) AS array<double>) AS similarities",
    )


def _vote_from_similarities(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pick the nearest label, with confidence based on the top cosine and the top-two margin."""
    meets_threshold = f"_best >= {literal(MIN_SIMILARITY)}"
    confidence = (
        f"least(0.99D, 0.85D * _best + 0.65D * {top_two_margin('similarities')})"
    )
    label = nearest_label_expr("similarities", labels)
    vote = f"struct({label}, {round4('_confidence')}, {round4('_best')})"
    return scored.selectExpr(
        "*",
        "array_max(similarities) AS _best",
        f"if({meets_threshold}, {confidence}, if({KEY} = '', 0D, 0.2D + _best)) AS _confidence",
    ).selectExpr(
        "* EXCEPT (similarities, norm, _best, _confidence)",
        unpack(vote, *SEMANTIC_COLUMNS),
    )
