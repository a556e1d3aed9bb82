"""Queries for each stage of the prototype scorer and other uses of its TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.sql import aggregate
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.evaluation import majority_vote_labels
from shelfsort.operators.keys import KEY, count_keys
from shelfsort.operators.large_taxonomies import find_nearest_prototypes
from shelfsort.operators.neighbours import find_nearest_labelled
from shelfsort.operators.prototypes import (
    SEMANTIC_COLUMNS,
    PrototypeScorer,
    explode_by_label,
    fit_prototype_vocabulary,
    with_prototype_vote,
)
from shelfsort.operators.refinement import refine_prototypes
from shelfsort.operators.tfidf import compute_normalized_weights
from shelfsort.queries.inputs import unique_keys
from shelfsort.session import new_scratch_path
from shelfsort.sources.catalog import Catalog
from shelfsort.taxonomy import Taxonomy

MAX_GRAM_WEIGHTS = 1 << 20


def build_frozen_scorer(catalog: Catalog, taxonomy: Taxonomy) -> PrototypeScorer:
    """Fit a scorer on the hand-labelled names, then save and reload it."""
    scorer_path = new_scratch_path(catalog.spark, "vocabulary")
    PrototypeScorer.fit(
        count_keys(catalog.table("labelled_categories")), taxonomy
    ).save(scorer_path)
    return PrototypeScorer.load(catalog.spark, scorer_path)


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character n-grams per key, the features for the prototype scorer and the model."""
    return Corpus.of(unique_keys(spark, data_dir)).grams(KEY)


def gram_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each n-gram's document frequency and IDF over the prototypes and all keys."""
    corpus = Corpus.of(unique_keys(spark, data_dir))
    return fit_prototype_vocabulary(corpus, Catalog(spark, data_dir).taxonomy()).drop(
        "loadings"
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF vectors, with one row per key and n-gram."""
    corpus = Corpus.of(unique_keys(spark, data_dir))
    scorer = PrototypeScorer.fit(corpus, Catalog(spark, data_dir).taxonomy())
    return compute_normalized_weights(corpus, scorer.vocabulary)


def prototype_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each key and each label's prototype."""
    corpus = Corpus.of(unique_keys(spark, data_dir))
    scorer = PrototypeScorer.fit_for_own_keys(
        corpus, Catalog(spark, data_dir).taxonomy()
    )
    return explode_by_label(
        scorer.similarities(corpus), scorer.labels, "similarities", "similarity"
    )


def approx_prototype_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the cosine similarities with a size-bounded scorer, for huge vocabularies."""
    corpus = Corpus.of(unique_keys(spark, data_dir))
    taxonomy = Catalog(spark, data_dir).taxonomy()
    scorer = PrototypeScorer.fit_within_budget(corpus, taxonomy, MAX_GRAM_WEIGHTS)
    return explode_by_label(
        scorer.similarities(corpus), scorer.labels, "similarities", "approx_similarity"
    )


def prototype_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key by its nearest prototype. No training labels are required."""
    votes_df = with_prototype_vote(
        unique_keys(spark, data_dir), Catalog(spark, data_dir).taxonomy()
    )
    return votes_df.selectExpr(KEY, *SEMANTIC_COLUMNS)


def prototype_classify_frozen_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify keys using saved IDF weights, so scores are consistent across input batches."""
    catalog = Catalog(spark, data_dir)
    votes_df = build_frozen_scorer(catalog, catalog.taxonomy()).vote(
        unique_keys(spark, data_dir)
    )
    return votes_df.selectExpr(KEY, *SEMANTIC_COLUMNS, "unseen_grams")


def prototype_top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar aisles per key, as suggestions for a finer taxonomy."""
    aisles = Catalog(spark, data_dir).aisles()
    return find_nearest_prototypes(unique_keys(spark, data_dir), aisles, count=3)


def prototype_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's label before and after refining the prototypes on the input."""
    return refine_prototypes(
        unique_keys(spark, data_dir), Catalog(spark, data_dir).taxonomy()
    )


def approx_nearest_labelled_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlabelled names to their approximate nearest hand-labelled neighbour."""
    ground_truth_df = majority_vote_labels(
        Catalog(spark, data_dir).table("labelled_categories")
    )
    all_keys_df = ground_truth_df.unionByName(
        unique_keys(spark, data_dir), allowMissingColumns=True
    )
    return find_nearest_labelled(
        aggregate(all_keys_df, [KEY], "max(true_label) AS true_label"), "true_label"
    )
