"""Tests for the text model against an independently computed optimum and on held-out names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsort.operators import regression
from shelfsort.operators.model import TrainingSet
from shelfsort.operators.softmax import ExampleBlock
from shelfsort.tuning import (
    BATCH_COEFFICIENTS,
    BROADCAST_BYTES,
    MAX_FIT_KEYS,
    SLAB_COEFFICIENTS,
    TASK_MODEL_CHARS,
    WORDWISE_CHARS,
)
from tests import brute_force as brute
from tests.expected import group_pairs
from tests.helpers import frame, traffic

LABELLED_SCHEMA = "category_key string, label string"


def assert_matches_reference_model(rows, examples, c=1.0):
    """Assert that labels and confidences match the reference model, allowing for near ties."""
    reference_model = brute.fit_reference_model(examples, c)
    for row in rows:
        reference = reference_model(row.category_key)
        assert row.ml_confidence == pytest.approx(reference.confidence, abs=0.005)
        assert row.ml_confidence == pytest.approx(
            reference.detail[row.ml_label], abs=0.005
        )


def get_training_labels(rows, label_col="seed_label"):
    return {row.category_key: row[label_col] for row in rows if row.split == "train"}


def test_large_input_plans_match_reference_model(
    spark, expected, set_conf, monkeypatch
):
    monkeypatch.setattr("shelfsort.operators.corpus.MAX_CHARS_PER_TASK", 1000)
    set_conf(BROADCAST_BYTES.name, 20_000)
    set_conf(WORDWISE_CHARS.name, 0)
    training = TrainingSet.of(
        frame(spark, LABELLED_SCHEMA, expected.truth.items()), "label"
    )
    assert training.large_models()
    assert_matches_reference_model(
        training.fit().predict(training.corpus).collect(), expected.truth
    )


def test_model_over_broadcast_limit_fits_same_coefficients_without_broadcast(
    spark, expected, set_conf, monkeypatch
):
    def fit_coefficients():
        model_sizes = training.large_models()
        (coefficients_df,) = regression.fit_large_models(
            training.blocks, [0.02, 0.1], model_sizes
        )
        return {
            row[1:3]: row.loadings
            for row in coefficients_df.collect()
            if any(row.loadings)
        }

    monkeypatch.setattr("shelfsort.operators.corpus.MAX_CHARS_PER_TASK", 1000)
    training = TrainingSet.of(
        frame(spark, LABELLED_SCHEMA, expected.truth.items()), "label"
    )
    baseline = fit_coefficients()

    ((_, model_size),) = training.large_models()
    set_conf(BROADCAST_BYTES.name, 8 * model_size - 1)
    set_conf(SLAB_COEFFICIENTS.name, model_size - 1)
    monkeypatch.delattr("pyspark.SparkContext.broadcast")
    partitioned = fit_coefficients()
    assert partitioned.keys() == baseline.keys()
    assert all(
        partitioned[key] == pytest.approx(baseline[key], abs=1e-8) for key in baseline
    )


def generate_high_cardinality_names(spark, num_rows):
    """Generate labelled names with little n-gram overlap, so a few rows yield a large model."""
    name_expr = (
        "concat_ws(' ', md5(string(id % 5)), base64(unhex(sha2(string(id), 384))))"
    )
    return spark.range(num_rows).selectExpr(
        f"{name_expr} AS category_key", "string(id % 5) AS label"
    )


def assert_fit_is_distributed(spark, training, c_values):
    """Assert that all passes combined send the driver less than one copy of the coefficients."""
    model_sizes = list(training.large_models())
    with traffic(spark) as io_bytes:
        (coefficients_df,) = regression.fit_large_models(
            training.blocks, c_values, model_sizes
        )
    assert (
        0
        < io_bytes["to_driver"]
        < 8 * len(c_values) * sum(size for _, size in model_sizes)
    )
    assert coefficients_df.count() == len(c_values) * (
        training.vocabulary.totals["rows"] + len(model_sizes)
    )


def test_many_medium_models_are_fitted_on_executors(spark):
    folds_df = generate_high_cardinality_names(spark, 240).selectExpr(
        "*", "explode(array(0, 1, 2)) AS fold"
    )
    training = TrainingSet.of(folds_df, "label", by=["fold"])
    assert_fit_is_distributed(spark, training, [0.1, 1.0, 10.0])


def test_single_large_model_is_fitted_on_executors(spark):
    assert_fit_is_distributed(
        spark,
        TrainingSet.of(generate_high_cardinality_names(spark, 900), "label"),
        [1.0],
    )


def test_distributed_fit_of_skewed_groups_matches_reference_model(
    spark, expected, set_conf, monkeypatch
):
    set_conf(TASK_MODEL_CHARS.name, 0)
    set_conf("spark.shelfsort.driverCoefficients", 0)
    set_conf(SLAB_COEFFICIENTS.name, 5000)
    monkeypatch.delattr("pyspark.SparkContext.broadcast")
    shops = {
        "large": expected.truth,
        "two labels": {
            f"{word} {i}": word for word in ("tea", "soap") for i in range(7)
        },
        "no grams": {" " * i: "ab"[i % 3 == 0] for i in range(1, 14)},
    }
    rows = [
        (shop, *example)
        for shop, examples in shops.items()
        for example in examples.items()
    ]
    training = TrainingSet.of(
        frame(spark, f"shop string, {LABELLED_SCHEMA}", rows), "label", by=["shop"]
    )
    predictions_by_shop = group_pairs(
        (row.shop, row) for row in training.fit().predict(training.corpus).collect()
    )
    for shop, examples in shops.items():
        assert len(predictions_by_shop[shop]) == len(examples)
        assert_matches_reference_model(predictions_by_shop[shop], examples)


def test_duplicate_feature_slots_share_one_column():
    entries = ([4, 3, 0], [1, 2, 3, 4, 1, 3, 4], [0.5, 0.5, 0.5, 0.5, 0.6, 0.6, 0.2])
    block = ExampleBlock(*map(np.array, (*entries, [0, 1, 1], [5, 6, 7])))
    columns, deduplicated = block.folded()
    assert list(columns) == [0, 1, 2, 1, 3] and list(deduplicated.sizes) == [3, 2, 0]
    theta = np.sin(np.arange(10)).reshape(2, 5)
    loss, gradient = deduplicated.loss(theta @ np.eye(4)[columns], np.ones(2))
    expected_loss, expected_gradient = block.loss(theta, np.ones(2))
    assert loss == pytest.approx(expected_loss)
    assert gradient[:, columns] == pytest.approx(expected_gradient)


def test_sparse_gradient_contains_only_slots_in_block():
    block = ExampleBlock(
        *map(np.array, ([2, 1], [7, 900_000, 7], [0.6, 0.8, 1.0], [0, 1], [5, 6]))
    )
    examples = regression._merge_blocks_by_model([(0, block.to_bytes())])
    losses = regression._compute_losses(
        examples, {(0, 1.0): (np.zeros((2, 10**6)), np.ones(2))}
    )
    loss, gradient = regression._merge_partition_results(losses, losses)[0, 1.0]
    assert loss == pytest.approx(4 * np.log(2)) and list(gradient.slots) == [
        0,
        7,
        900_000,
    ]
    assert gradient.values == pytest.approx(np.array([[0, 0.4, -0.8], [0, -0.4, 0.8]]))


def test_ngram_slots_have_no_collisions(spark):
    name_expr = "concat_ws(' ', md5(string(id)), base64(unhex(sha2(string(id), 512))))"
    keys_df = spark.range(6000).selectExpr(
        f"{name_expr} AS category_key", "string(id % 2) AS label"
    )
    vocabulary_df = TrainingSet.of(keys_df, "label").vocabulary.table
    num_ngrams, num_slots = vocabulary_df.selectExpr(
        "count(*)", "count(DISTINCT slot)"
    ).first()
    assert num_ngrams == num_slots > 1 << 20


def test_fits_on_stratified_sample_above_key_limit_and_scores_all_keys(
    spark, expected, set_conf
):
    set_conf(MAX_FIT_KEYS.name, 50)
    keys_df = frame(spark, LABELLED_SCHEMA, expected.truth.items())
    shuffled_rows = keys_df.orderBy(F.expr("xxhash64(0L, category_key)")).collect()
    keys_by_label = group_pairs((label, key) for key, label in shuffled_rows)
    sample = {key: label for label, keys in keys_by_label.items() for key in keys[:10]}
    training = TrainingSet.of(keys_df, "label")
    predictions_df = training.fit().predict(training.corpus)
    rows = predictions_df.collect()
    metrics = training.metrics(predictions_df).first()
    assert (metrics.train_samples, metrics.fit_samples) == (len(rows), len(sample))
    assert len(rows) == len(expected.truth) > 50
    assert_matches_reference_model(rows, sample)


def test_large_models_are_fitted_in_bounded_batches(
    spark, expected, set_conf, monkeypatch
):
    batch_sizes = []
    original_solve = regression._solve_in_passes

    def solve_spy(blocks, fits):
        batch_sizes.append(len(fits))
        return original_solve(blocks, fits)

    monkeypatch.setattr(regression, "_solve_in_passes", solve_spy)
    set_conf(TASK_MODEL_CHARS.name, 0)
    labelled_df = frame(spark, LABELLED_SCHEMA, expected.truth.items())
    keys_df = labelled_df.selectExpr("*", "explode(array(1, 2, 3)) AS shop")
    training = TrainingSet.of(keys_df, "label", by=["shop"])
    set_conf(BATCH_COEFFICIENTS.name, 4 * 5 * training.vocabulary.totals["slots"])
    rows = training.try_strengths([1.0, 0.5, 1], training.corpus).collect()
    assert batch_sizes == [4, 2] and len(rows) == 6 * len(expected.truth)
    for c, predictions in group_pairs((row.c_value, row) for row in rows).items():
        assert_matches_reference_model(predictions, expected.truth, c)


def test_label_counts_determine_training_and_holdout(spark):
    held_out_by_label_sizes = {
        "": None,
        "6 5": None,
        "25": None,
        "6 6": 0,
        "10 9": 0,
        "20 1": 0,
        "4 4 4 4 4": 5,
    }
    rows = [(case, "unlabelled", None) for case in held_out_by_label_sizes]
    for case in held_out_by_label_sizes:
        for label, size in zip("abcde", case.split()):
            rows += [(case, f"{label * 3} {i}", label) for i in range(int(size))]
    keys_df = frame(spark, f"sizes string, {LABELLED_SCHEMA}", rows)
    training = TrainingSet.of(keys_df, "label", holdout_seed=1, by=["sizes"])
    predictions_df = training.fit().predict(training.corpus)
    metrics = training.metrics(predictions_df).collect()
    assert {row.sizes: row.val_samples for row in metrics} == held_out_by_label_sizes
    assert all((row.val_accuracy == -1) == (row.val_samples == 0) for row in metrics)
    predicted = {
        (row.sizes, row.ml_label is not None) for row in predictions_df.collect()
    }
    assert predicted == {(row.sizes, row.val_samples is not None) for row in metrics}
