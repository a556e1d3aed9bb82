"""Iterative refinement that moves each prototype toward the centroid of its assigned keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shelfsort.functions.labels import OTHER
from shelfsort.functions.numbers import safe_divide
from shelfsort.functions.sql import aggregate, literal, unpack
from shelfsort.operators.corpus import Corpus, count_ngrams
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.prototypes import PrototypeScorer, nearest_label_expr
from shelfsort.operators.tfidf import TERM_WEIGHT, with_dot_products
from shelfsort.taxonomy import Taxonomy


def refine_prototypes(
    keys: DataFrame, taxonomy: Taxonomy, n_iter: int = 5
) -> DataFrame:
    """Return each key's ``initial_label`` and its refined ``final_label`` and ``similarity``.

    Each of the ``n_iter`` iterations replaces every prototype with the unit vector halfway between
    the original prototype and the direction of its centroid (the summed vectors of its keys). Dot
    products are linear, so similarities to the originals are computed once and each iteration only
    adds the dot products with the centroids.
    """
    key_corpus = Corpus.of(keys.selectExpr(KEY))
    scorer = PrototypeScorer.fit(key_corpus, taxonomy)
    corpus = Corpus.of(
        scorer.similarities(key_corpus).selectExpr(
            KEY, "norm AS length", "similarities"
        )
    )
    assigned = _assign_labels(corpus.documents, "similarities", scorer)
    for _ in range(n_iter):
        assigned = _reassign_labels(
            corpus, _compute_prototype_updates(assigned, scorer), scorer
        )
    initial_label = nearest_label_expr("similarities", scorer.labels)
    return assigned.selectExpr(
        KEY, f"{initial_label} AS initial_label", "final_label", "similarity"
    )


def _assign_labels(keys: DataFrame, cosines: str, scorer: PrototypeScorer) -> DataFrame:
    assignment = (
        f"struct({nearest_label_expr(cosines, scorer.labels)}, array_max({cosines}))"
    )
    return keys.selectExpr("*", unpack(assignment, "final_label", "similarity"))


def _compute_prototype_updates(assigned: DataFrame, scorer: PrototypeScorer) -> Lookup:
    """Compute the unnormalized centroids as ``loadings`` per n-gram.

    They span the whole vocabulary, so they are kept as a table rather than collected.
    """
    members = assigned.filter(f"final_label <> '{OTHER}'")
    sum_exprs = (
        f"sum(if(final_label = {literal(label)}, {TERM_WEIGHT} / length, 0))"
        for label in scorer.labels
    )
    ngrams = count_ngrams(members, "final_label", "length")
    centroids = aggregate(ngrams, ["gram"], f"array({', '.join(sum_exprs)}) AS pull")
    joined = scorer.vocabulary.table.join(centroids, "gram", "left").selectExpr(
        "gram", "df", "idf", "loadings AS original", "pull AS loadings"
    )
    dot_products = [
        f"coalesce(sum(idf * idf * loadings[{i}] * {column}[{i}]), 0D) AS {column}_{i}"
        for i in range(len(scorer.labels))
        for column in ("loadings", "original")
    ]
    return Lookup.store(joined, ["gram"], "df", dot_products)


def _reassign_labels(
    corpus: Corpus, centroids: Lookup, scorer: PrototypeScorer
) -> DataFrame:
    def cosine_expr(i: int) -> str:
        centroid_norm = math.sqrt(centroids.totals[f"loadings_{i}"])
        if centroid_norm == 0:
            return f"similarities[{i}]"
        prototype_cosine = (
            centroids.totals[f"original_{i}"] / centroid_norm / scorer.lengths[i]
        )
        key_cosine = safe_divide(f"_dots[{i}]", literal(centroid_norm))
        return f"(similarities[{i}] + {key_cosine}) / {literal(math.sqrt(2 + 2 * prototype_cosine))}"

    n_labels = len(scorer.labels)
    scored = with_dot_products(
        corpus,
        lambda ngrams: centroids.attach(ngrams, "idf", "loadings"),
        n_labels,
        scale="idf",
    )
    rescored = scored.selectExpr(
        "*", f"array({', '.join(map(cosine_expr, range(n_labels)))}) AS moved"
    )
    return _assign_labels(rescored, "moved", scorer)
