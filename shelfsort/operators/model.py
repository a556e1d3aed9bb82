"""Text classifier: logistic regression on TF-IDF character n-grams, with balanced class weights.

A fitted model is a table with one row per n-gram. It is saved as Parquet and applied in the same
way as the prototypes: a join on n-gram followed by an aggregation by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions.numbers import arg_max, round4
from shelfsort.functions.sql import aggregate, quoted_column_names, literal, unpack
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.evaluation import compute_metrics
from shelfsort.operators.holdout import (
    IS_TRAINABLE,
    MIN_LABELLED_KEYS,
    TRAINING_MODES,
    compute_label_stats,
    with_split,
)
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup, SingleRowLookup, build_group_lookup
from shelfsort.operators.ordering import with_random_position
from shelfsort.operators.regression import (
    SMALL_MODELS,
    fit_large_models,
    fit_small_models,
    pack_blocks,
)
from shelfsort.operators.softmax import INTERCEPT_SLOT
from shelfsort.operators.tfidf import (
    compute_document_frequencies,
    compute_ngram_weights,
    smoothed_idf_expr,
    with_dot_products,
)
from shelfsort.session import create_literal_df, materialize, new_scratch_path
from shelfsort.sources.files import write_and_reload
from shelfsort.sources.fitted import load_fitted, save_fitted
from shelfsort.tuning import MAX_FIT_KEYS, TASK_MODEL_CHARS

MODEL_COLUMNS = ("ml_label", "ml_confidence")
METRIC_COLUMNS = (
    "val_accuracy",
    "val_f1_macro",
    "train_samples",
    "val_samples",
    "fit_samples",
)

_SLOT_BUCKETS = 64
_SLOT_COUNT_EXPR = "coalesce(max(slot), 0) + 1L AS slots"
_MAX_SINGLE_TASK_FRACTION = 0.25
_UNTRAINED_MODEL_SCHEMA = (
    "gram string, idf double, loadings array<double>, labels array<string>"
)


@dataclass(frozen=True)
class TextModel:
    """A single model, or one per group if the key of ``grams`` includes group columns.

    ``grams`` holds each n-gram's ``idf`` and per-label coefficients (``loadings``). The row for the
    empty n-gram holds the intercepts and ``labels``. A group that could not be trained has no rows.
    """

    grams: Lookup

    @classmethod
    def of(cls, model_df: DataFrame) -> TextModel:
        """Materialize an n-gram table as a model; columns before ``gram`` are the group key."""
        join_keys = model_df.columns[: model_df.columns.index("gram") + 1]
        return cls(
            Lookup.store(
                model_df,
                join_keys,
                totals=["coalesce(max(size(loadings)), 0) AS width"],
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load a model written by :meth:`save`."""
        model_df, _ = load_fitted(spark, path, "model")
        return cls.of(model_df)

    @property
    def is_trained(self) -> bool:
        """Whether at least one group had enough data to train a model."""
        return self.grams.totals["rows"] > 0

    def save(self, path: str) -> None:
        """Write the vocabulary, weights and labels to the directory ``path``."""
        save_fitted(self.grams.table, path, "model")

    def predict(self, keys: DataFrame | Corpus) -> DataFrame:
        """Add the most probable ``ml_label`` and its ``ml_confidence``; null without a model."""
        corpus = Corpus.of(keys)
        return _predict_from_margins(
            self.margins(corpus), *quoted_column_names(corpus.keys)
        )

    def margins(self, corpus: Corpus) -> DataFrame:
        """Add the model's ``_labels`` and each key's logits (``_margins``), one per loading."""
        by = self.grams.on[:-1]
        intercepts_df = self.grams.table.filter("gram = ''").selectExpr(
            *by, "labels AS _labels", "loadings AS _intercepts"
        )
        scored_df = with_dot_products(
            corpus.enriched(
                build_group_lookup(intercepts_df, by), "_labels", "_intercepts"
            ),
            lambda ngrams_df: self.grams.attach(ngrams_df, "idf", "loadings"),
            self.grams.totals["width"],
            by,
        )
        margins_expr = (
            "transform(_intercepts, (intercept, at) -> intercept + _dots[at])"
        )
        return scored_df.selectExpr("*", f"{margins_expr} AS _margins")


@dataclass(frozen=True)
class TrainingSet:
    """Keys prepared for training: checked for trainability, split, weighted and vectorized.

    Attributes:
        label: The target column; null for keys that are only used for prediction.
        by: Non-null grouping columns; a separate model is trained for each group.
        corpus: All keys, with their group's ``train_mode`` and their ``split``.
        census: Per-group output of :func:`compute_label_stats`, plus a model ID (``_model``) and
            the number of training keys used for fitting (``fit_samples``).
        vocabulary: The ``idf`` and feature index (``slot``) of each model's n-grams.
        blocks: The feature vectors of the training keys.
        is_large: SQL predicate on ``census`` that selects the models to fit in distributed passes.
    """

    label: str
    by: tuple[str, ...]
    corpus: Corpus
    census: Lookup | SingleRowLookup
    vocabulary: Lookup
    blocks: DataFrame
    is_large: str

    @classmethod
    def of(
        cls,
        keys: DataFrame | Corpus,
        label_col: str,
        holdout_seed: int | None = None,
        by: Sequence[str] = (),
        min_labelled_keys: int = MIN_LABELLED_KEYS,
    ) -> TrainingSet:
        """Build a training set from distinct ``keys``; ``holdout_seed`` holds out 20% per label.

        A model with more than ``MAX_FIT_KEYS`` training keys is fitted on a seeded sample of at
        most that size, with an equal quota per label. All keys remain available for prediction.
        """
        corpus = Corpus.of(keys)
        max_fit_keys = MAX_FIT_KEYS.get(corpus.stored.sparkSession)
        label_stats_df = compute_label_stats(
            corpus.keys, label_col, by, holdout_seed is not None, min_labelled_keys
        )
        model_stats_df = label_stats_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS _model",
            f"if(train_samples > {max_fit_keys}, greatest(1, {max_fit_keys} DIV n_labels), {max_fit_keys}) AS quota",
            "aggregate(train_sizes, 0L, (total, n) -> total + least(n, quota)) AS fit_samples",
        )
        label_stats = build_group_lookup(model_stats_df, by)
        with_mode_df = label_stats.attach(corpus.stored, "holds_out", "train_mode")
        split_df = with_split(with_mode_df, label_col, holdout_seed, by).drop(
            "holds_out"
        )
        corpus = replace(
            corpus, stored=split_df if holdout_seed is None else materialize(split_df)
        )

        is_large_expr = _is_large_model_expr(label_stats)
        train_corpus = _build_training_corpus(
            corpus, label_stats, label_col, is_large_expr
        )
        if corpus.size > max_fit_keys:
            ranked_df = with_random_position(
                train_corpus.stored, [*by, label_col], holdout_seed or 0
            )
            train_corpus = replace(
                train_corpus, stored=materialize(ranked_df.filter("position < quota"))
            )
        vocabulary = _fit_vocabulary(train_corpus, label_stats, by)
        weights_df = compute_ngram_weights(
            train_corpus, vocabulary, "slot", "_model", "part", "_target", "_draw"
        )
        blocks_df = pack_blocks(weights_df)
        if by:
            # Partition on disk so each large model reads only its own blocks instead of computing all.
            blocks_df = write_and_reload(
                blocks_df,
                new_scratch_path(blocks_df.sparkSession, "blocks"),
                partition_by="part",
            )
        return cls(
            label_col,
            tuple(by),
            corpus,
            label_stats,
            vocabulary,
            blocks_df,
            is_large_expr,
        )

    def fit(self, c: float = 1.0) -> TextModel:
        """Fit by minimising ``c`` times the weighted log loss plus half the squared L2 norm."""
        return self._fit_all([c])

    def try_strengths(self, c_values: Iterable[float], corpus: Corpus) -> DataFrame:
        """Fit each distinct ``c_value`` and predict ``corpus``, with one row per key and value.

        All values share the same training passes and a single prediction pass over ``corpus``.
        """
        c_grid = sorted(set(map(float, c_values)))
        scored_df = self._fit_all(c_grid).margins(corpus)
        output_cols = [*quoted_column_names(corpus.keys), "c_value"]
        margins_expr = "slice(_margins, _place * array_size(_labels) + 1, array_size(_labels)) AS _margins"
        exploded_df = scored_df.selectExpr(
            "*", f"posexplode({literal(c_grid)}) AS (_place, c_value)"
        )
        return _predict_from_margins(
            exploded_df.selectExpr(*output_cols, "_labels", margins_expr), *output_cols
        )

    def _fit_all(self, c_values: Sequence[float]) -> TextModel:
        """Fit all ``c_values`` and concatenate their ``loadings`` in ascending order of ``c``."""
        coef_dfs = fit_large_models(
            self.blocks, c_values, self.large_models(), self.corpus.tasks
        )
        if self.by:
            coef_dfs.append(
                fit_small_models(self.blocks, c_values, self.census.totals["rows"])
            )
        if not coef_dfs:
            return TextModel.of(
                create_literal_df(self.blocks.sparkSession, [], _UNTRAINED_MODEL_SCHEMA)
            )
        coef_df = reduce(DataFrame.unionByName, coef_dfs)
        if len(c_values) > 1:
            concat_expr = "flatten(sort_array(collect_list(struct(c, loadings))).loadings) AS loadings"
            coef_df = aggregate(coef_df, ["_model", "slot"], concat_expr)
        intercepts_df = self.census.table.selectExpr(
            *self.by, "_model", "'' AS gram", f"{INTERCEPT_SLOT} AS slot", "labels"
        )
        features_df = self.vocabulary.table.unionByName(
            intercepts_df, allowMissingColumns=True
        )
        model_df = features_df.join(coef_df.hint("merge"), ["_model", "slot"])
        return TextModel.of(
            model_df.selectExpr(*self.by, "gram", "idf", "loadings", "labels")
        )

    def large_models(self) -> Iterable[tuple[int, int]]:
        """Return the ID and coefficient count of each model that needs distributed training."""
        if isinstance(self.census, SingleRowLookup):
            stats = self.census.values
            num_coefs = stats["n_labels"] * self.vocabulary.totals["slots"]
            return (
                [(stats["_model"], num_coefs)]
                if stats["train_mode"] in TRAINING_MODES
                else []
            )
        slot_counts_df = aggregate(self.vocabulary.table, ["_model"], _SLOT_COUNT_EXPR)
        large_models_df = self.census.table.filter(self.is_large).join(
            slot_counts_df, "_model", "left"
        )
        sizes_df = large_models_df.selectExpr("_model", "n_labels * coalesce(slots, 1)")
        return materialize(sizes_df).toLocalIterator()

    def metrics(self, predictions_df: DataFrame) -> DataFrame:
        """Return each group's sample counts and validation metrics for ``predictions_df``.

        Metrics are -1 if there is no validation set and null if no model was trained.
        """
        val_label_expr = f"if(split = 'validation', {self.label}, NULL)"
        metrics_df = compute_metrics(
            predictions_df, val_label_expr, "ml_label", self.by
        )
        stats_cols = (
            "n_seeds",
            "n_labels",
            "train_mode",
            "train_samples",
            "fit_samples",
        )
        return self.census.attach(metrics_df, *stats_cols).selectExpr(
            *self.by,
            "n_seeds",
            "n_labels",
            f"{IS_TRAINABLE} AS trained",
            "if(trained, train_samples, NULL) AS train_samples",
            "if(trained, samples, NULL) AS val_samples",
            "if(trained, if(samples > 0, accuracy, -1D), NULL) AS val_accuracy",
            "if(trained, if(samples > 0, f1_macro, -1D), NULL) AS val_f1_macro",
            "if(trained, fit_samples, NULL) AS fit_samples",
        )


def _predict_from_margins(scored_df: DataFrame, *output_cols: str) -> DataFrame:
    """Select ``output_cols`` plus the argmax label of ``_margins`` and its softmax probability."""
    sum_exp_expr = (
        "aggregate(_margins, 0D, (total, m) -> total + exp(m - array_max(_margins)))"
    )
    prediction_expr = (
        f"struct({arg_max('_margins', '_labels')}, {round4('_probability')})"
    )
    probability_df = scored_df.selectExpr("*", f"1 / {sum_exp_expr} AS _probability")
    return probability_df.selectExpr(
        *output_cols, unpack(prediction_expr, *MODEL_COLUMNS)
    )


def _fit_vocabulary(
    train_corpus: Corpus, label_stats: Lookup | SingleRowLookup, by: Sequence[str]
) -> Lookup:
    """Compute each n-gram's IDF and assign it a unique index (``slot``) in the coefficient vector.

    Indices are assigned independently per hash bucket, so no task numbers a whole vocabulary.
    """
    bucket_expr = f"pmod(xxhash64(gram), {_SLOT_BUCKETS})"
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*by, bucket_expr])} ORDER BY df DESC, gram)"
    frequencies_df = label_stats.attach(
        compute_document_frequencies(train_corpus, by), "_model", "fit_samples"
    )
    vocabulary_df = frequencies_df.selectExpr(
        *by,
        "gram",
        "_model",
        "df",
        f"{smoothed_idf_expr('fit_samples')} AS idf",
        f"int(({rank_expr} - 1L) * {_SLOT_BUCKETS} + {bucket_expr} + 1) AS slot",
    )
    return Lookup.store(
        vocabulary_df, [*by, "gram"], uses="df", totals=[_SLOT_COUNT_EXPR]
    )


def _build_training_corpus(
    corpus: Corpus,
    label_stats: Lookup | SingleRowLookup,
    label_col: str,
    is_large_expr: str,
) -> Corpus:
    """Select the training keys and add the columns required by :func:`pack_blocks`."""
    train_df = corpus.stored.filter(f"split = 'train' AND {IS_TRAINABLE}")
    encoded_df = label_stats.attach(
        train_df, "_model", "labels", "seed_chars", "quota"
    ).selectExpr(
        "*",
        f"if({is_large_expr}, _model, {SMALL_MODELS}) AS part",
        f"int(array_position(labels, {label_col})) - 1 AS _target",
        f"xxhash64({KEY}) AS _draw",
    )
    return replace(corpus, stored=encoded_df)


def _is_large_model_expr(label_stats: Lookup | SingleRowLookup) -> str:
    """Return a SQL predicate that selects the trainable models needing distributed training.

    A model is excluded only if its labelled text is small both in absolute terms and as a fraction
    of the total.
    """
    if isinstance(label_stats, SingleRowLookup):
        return IS_TRAINABLE
    (total_chars,) = label_stats.table.selectExpr(
        "coalesce(sum(seed_chars), 0)"
    ).first()
    max_chars = min(
        TASK_MODEL_CHARS.get(label_stats.table.sparkSession),
        total_chars * _MAX_SINGLE_TASK_FRACTION,
    )
    return f"{IS_TRAINABLE} AND seed_chars > {max_chars}"
