"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm.columns import unnest_input, nest_input
from shelfsort.llm.words import start_offsets, chunk_slices
from shelfsort.session import collect_bounded
from shelfsort.sources.fitted import load_fitted, save_fitted

UNDETERMINED = "und"

# Odd hash multipliers: the 32-bit golden ratio and the first MurmurHash3 finaliser constant.
_ROLL, _SCRAMBLE = 0x9E3779B1, 0x85EBCA6B

_CHUNK_BYTES = 1 << 17
_MAX_WEIGHTS = 1 << 26

# About nine times the number of spoken languages. Exceeding it means the wrong column was used.
_MAX_LANGUAGES = 1 << 16


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier. Its size depends on the number of languages, not on the corpus size.

    Attributes:
        languages: The sorted ``lang`` labels seen in training.
        log_priors: The log of each language's fraction of the training documents.
        log_probabilities: The log probability of each hashed n-gram, one row per language.
        longest: The maximum n-gram length.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int

    @property
    def bits(self) -> int:
        """The base-2 logarithm of the number of features."""
        return self.log_probabilities.shape[1].bit_length() - 1

    @classmethod
    def fit(
        cls, docs: DataFrame, longest: int = 3, bits: int = 16, smoothing: float = 0.5
    ) -> LanguageClassifier:
        """Fit on the lowercased n-grams of all rows with non-null ``text`` and ``lang``.

        Duplicate rows are counted each time. If no row qualifies, the model has no languages.

        Args:
            docs: Rows with ``text`` and ``lang``.
            longest: The maximum n-gram length in characters. The minimum is 1.
            bits: N-grams are hashed to ``2 ** bits`` features. The model is broadcast and capped at
                256 MiB, so with more than 1,024 languages it uses fewer than 16 bits. The model's
                ``bits`` property reports the effective value.
            smoothing: The additive smoothing constant applied to every count.
        """
        if longest < 1 or not 1 <= bits <= 26 or smoothing <= 0:
            raise ValueError(
                "longest and smoothing must be positive, and bits 1 to 26."
            )
        train_df = docs.selectExpr("string(lang) AS lang", "text").dropna()
        docs_per_lang = dict(
            collect_bounded(
                train_df.groupBy("lang").count(), _MAX_LANGUAGES, "languages"
            )
        )
        languages = tuple(sorted(docs_per_lang))
        bits = min(bits, (_MAX_WEIGHTS // max(len(languages), 1)).bit_length() - 1)

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = pc.index_in(
                    batch["lang"], pa.array(languages, pa.string())
                ).to_numpy()
                for label in np.unique(labels).tolist():
                    texts = batch["text"].filter(labels == label)
                    feature_counts = np.zeros(1 << bits, int)
                    for chunk in chunk_slices(texts, _CHUNK_BYTES):
                        features, _ = _extract_features(texts[chunk], longest, bits)
                        feature_counts += np.bincount(
                            features.ravel(), minlength=len(feature_counts)
                        )
                    nonzero = np.flatnonzero(feature_counts)
                    yield pa.record_batch(
                        {
                            "cell": (label << bits) + nonzero,
                            "seen": feature_counts[nonzero],
                        }
                    )

        partial_counts_df = train_df.mapInArrow(
            count_features, "cell bigint, seen bigint"
        )
        flat_indices, totals = (
            partial_counts_df.groupBy("cell").sum("seen").toArrow().columns
        )
        counts = np.full((len(languages), 1 << bits), smoothing, np.float64)
        counts.ravel()[flat_indices.to_numpy()] += totals.to_numpy()
        doc_counts = np.array(
            [docs_per_lang[language] for language in languages], np.float64
        )
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, longest
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageClassifier:
        """Load a classifier written by :meth:`save`."""
        model_df, metadata = load_fitted(spark, folder, "languages")
        languages, log_priors, weights = model_df.toArrow().sort_by("lang").columns
        matrix = pc.list_flatten(weights).to_numpy().reshape(-1, metadata["features"])
        return cls(
            tuple(languages.to_pylist()),
            log_priors.to_numpy(),
            matrix,
            metadata["longest"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier to ``folder`` as a table with one row per language."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": pa.array(
                list(self.log_probabilities), pa.list_(pa.float32())
            ),
        }
        metadata = {
            "longest": self.longest,
            "features": self.log_probabilities.shape[1],
        }
        save_fitted(
            spark.createDataFrame(pa.table(columns)), folder, "languages", **metadata
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full ``text``, and its probability, to ``docs``.

        The output columns ``lang_pred`` and ``score`` replace existing columns of the same name.
        Ties go to the first language in sorted order. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        # Column-major layout makes the weights of all languages for one n-gram a contiguous read.
        column_major = {"log_probabilities": np.asfortranarray(self.log_probabilities)}
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            vars(self) | column_major
        )

        def classify(texts: pa.Array) -> pa.Array:
            model = LanguageClassifier(**broadcast_params.value)
            chunks = chunk_slices(texts, _CHUNK_BYTES)
            return pa.concat_arrays([model._classify(texts[chunk]) for chunk in chunks])

        prediction = F.arrow_udf(classify, "lang_pred string, score double")(
            "input.text"
        )
        return unnest_input(
            nest_input(docs).withColumn("guess", prediction),
            "guess.lang_pred",
            "guess.score",
        )

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        mask = has_letter.to_numpy(zero_copy_only=False)
        if self.languages and mask.any():
            log_joint = (
                self._log_likelihoods(texts.filter(has_letter))
                + self.log_priors[:, None]
            )
            label_indices[mask] = log_joint.argmax(axis=0)
            scores[mask] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Multiply the log probability matrix by the sparse n-gram count matrix of ``texts``."""
        features, starts = _extract_features(texts, self.longest, self.bits)
        weights, columns = self.log_probabilities.T, []
        for text_features in np.split(features.astype(np.int32), starts[1:], axis=1):
            sorted_ids = np.sort(text_features, axis=None)
            run_ends = np.append(
                np.flatnonzero(sorted_ids[1:] != sorted_ids[:-1]), len(sorted_ids) - 1
            )
            counts = (run_ends - np.append(-1, run_ends[:-1])).astype(np.float64)
            columns.append(
                np.einsum("f,fl->l", counts, weights.take(sorted_ids[run_ends], axis=0))
            )
        return np.array(columns).T


def _extract_features(
    texts: pa.Array, longest: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index for each n-gram length and position, and each text's start offset.

    Texts are separated by enough spaces that no n-gram spans two of them.
    """
    separator = " " * max(longest - 1, 1)
    lowercased = [text.lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        separator.join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    size = len(code_points) - len(separator)
    features = np.empty((longest, size), np.intp)
    rolling_hash = np.ones(size, np.uint32)
    for offset in range(longest):
        rolling_hash *= np.uint32(_ROLL)
        rolling_hash += code_points[offset : offset + size]
        mixed_hash = (rolling_hash ^ rolling_hash >> np.uint32(16)) * np.uint32(
            _SCRAMBLE
        )
        features[offset] = mixed_hash >> np.uint32(32 - bits)
    return features, start_offsets(
        np.array([len(separator) + len(text) for text in lowercased])
    )
