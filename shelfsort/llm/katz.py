"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

The probability of a word seen r times after a context is its discounted count divided by the
context's count. Any other word gets its lower-order probability times the context's backoff weight:
the mass freed by discounting, divided by the lower-order mass of those unseen words. The mass freed
from unigrams goes to a single out-of-vocabulary (OOV) class. N-grams are not pruned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfsort.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    Columns,
    flat_map_rows,
    compress_array,
    tokenize,
    unpack,
)
from shelfsort.llm.counting import (
    TABLE_SCHEMA,
    Entries,
    KeyTable,
    ValueLookup,
    bucket_bits,
    count_keys,
    in_pass,
    lookup_keys,
    emit_entries,
    summed,
)
from shelfsort.llm.scratch import ScratchSpace, StoredTable, frugal, store
from shelfsort.llm.words import combine_fingerprints, start_offsets, concat_ranges
from shelfsort.session import new_scratch_path
from shelfsort.sources.filesystem import Storage

# The low bits of an n-gram's key hold its length.
_LENGTH_MASK = 0b111

# Arbitrary fingerprints for the start-of-text and end-of-text tokens.
_START = 0x243F6A8885A308D0
_END = 0x13198A2E03707340

# Applied even to high counts, so that no word has zero probability in any context.
_MIN_DISCOUNT = 0.01

# Number of tokens per chunk when computing keys, sized to fit the CPU cache.
_CACHED_TOKENS = 1 << 15

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_COUNTED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, counts binary"


@dataclass(frozen=True)
class KatzSummary:
    """Model metadata and parameters stored outside the n-gram table.

    Attributes:
        order: The maximum n-gram length.
        bits: The number of leading key bits that select an n-gram's bucket in the table.
        tokens: The number of training tokens, including one end token per text.
        vocabulary: The number of distinct training tokens.
        discounts: The amount subtracted from a count, indexed by n-gram length and count. The last
            entry also applies to all higher counts.
        unknown: The unigram probability of the OOV class.
    """

    order: int
    bits: int
    tokens: int
    vocabulary: int
    discounts: list[list[float]]
    unknown: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    Attributes:
        ngrams: The count and the log10 backoff weight of every n-gram.
        training_scores: The output of :meth:`score` for the training rows. It is computed during
            fitting, when their counts are already available, to avoid a second lookup.
    """

    summary: KatzSummary
    ngrams: KeyTable
    training_scores: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        trusted_above: int = 5,
        folder: str | None = None,
    ) -> KatzModel:
        """Fit a model on the full texts of ``docs``, with A-Z lowercased, and save it.

        A null text is treated as empty and contributes only its end token. Duplicate rows are
        counted each time. A model fitted on no rows has an empty vocabulary, so it assigns
        probability 1 to every text.

        Args:
            docs: Rows with ``doc_id`` and ``text``. Other columns are ignored.
            order: The maximum n-gram length, from 1 to 7.
            trusted_above: The highest count that gets a Good-Turing discount.
            folder: The output directory, which must not already contain a model. Defaults to a new
                path in the shared scratch directory.
        """
        if not 1 <= order <= _LENGTH_MASK or trusted_above < 1:
            raise ValueError(
                f"order must be 1 to {_LENGTH_MASK}, and trusted_above at least 1."
            )
        spark = docs.sparkSession
        folder = folder or new_scratch_path(spark, "katz")
        with ScratchSpace(spark) as scratch:
            corpus = tokenize(docs, scratch, lower=True)
            num_tokens = corpus.totals["words"] + corpus.totals["passages"]
            key_fn = partial(_all_ngram_keys, order)
            bits = _ngram_bucket_bits(corpus, order)
            turn_bits = _num_pass_bits(bits, order)
            key_counts = count_keys(
                corpus.frame, key_fn, bits, scratch, True, turn_bits
            )
            summary = _summarize(key_counts.table, order, trusted_above, num_tokens)
            with_counts = partial(_with_counts, order)
            parts = (
                part.apply(with_counts, _COUNTED_BLOCK_SCHEMA)
                for part in key_counts.parts(turn_bits + 1)
            )
            blocks_df = reduce(
                DataFrame.union, (scratch.store(part).frame for part in parts)
            )
            scratch.release(corpus)

            keyed_blocks_df = blocks_df.selectExpr(
                "*", "xxhash64(text_hashes) AS block"
            )
            with frugal(spark):
                scores_df = flat_map_rows(
                    blocks_df, partial(_score_training_block, summary), _SCORE_SCHEMA
                )
                scores_df.write.parquet(f"{folder}/training_scores")
                for pass_index, counts in enumerate(key_counts.turns):
                    mass_fn = partial(_context_masses, summary, turn_bits, pass_index)
                    masses = emit_entries(keyed_blocks_df, mass_fn, bits).groupBy(
                        "bucket"
                    )
                    cogrouped = (
                        counts.frame.filter("sender IS NULL")
                        .groupBy("bucket")
                        .cogroup(masses)
                    )
                    ngrams_df = cogrouped.applyInArrow(_with_backoff, TABLE_SCHEMA)
                    ngrams_df.write.parquet(f"{folder}/ngrams", mode="append")
                    scratch.release(counts)
        Storage(spark).write_json(f"{folder}/summary.json", asdict(summary))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load the model that :meth:`fit` wrote to ``folder``."""
        metadata = Storage(spark).read_json(f"{folder}/summary.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no complete model in {folder}.")
        buckets_df = spark.read.schema(TABLE_SCHEMA).parquet(f"{folder}/ngrams")
        scores_df = spark.read.schema(_SCORE_SCHEMA).parquet(
            f"{folder}/training_scores"
        )
        return cls(
            KatzSummary(**metadata), KeyTable(buckets_df, metadata["bits"]), scores_df
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every word of each text plus its end token. A null text is treated as empty.

        Returns:
            One row per row of ``docs``, which may be empty or have null or duplicate IDs, with
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's
            log10 probability) and ``base_score`` (the same under an add-one smoothed unigram model).
        """
        spark = docs.sparkSession
        order = self.summary.order
        with ScratchSpace(spark) as scratch:
            corpus = tokenize(docs, scratch, lower=True)
            key_fn = partial(_distinct_ngram_keys, order)
            bits = _ngram_bucket_bits(corpus, order)
            turn_bits = _num_pass_bits(self.ngrams.bits, order)
            lookup_result = lookup_keys(
                corpus.frame, key_fn, bits, self.ngrams, 2, scratch, turn_bits
            )
            score_fn = partial(_score_with_lookup, self.summary)
            first_df, second_df = (
                store(part.apply(score_fn, _SCORE_SCHEMA)).frame
                for part in lookup_result.parts(2)
            )
        return first_df.unionByName(second_df)


def good_turing_discounts(
    frequencies: Mapping[int, int], trusted_above: int
) -> list[float]:
    """Compute Katz's discount for each count, given the number of n-grams with each count.

    Small or repetitive corpora can produce out-of-range discounts. In that case the count cutoff is
    lowered, and as a last resort singletons are discounted by 0.5.
    """
    discounts = [0.5]
    for cutoff in range(trusted_above, 1, -1):
        freqs = [frequencies.get(count, 0) for count in range(cutoff + 2)]
        denominator = freqs[1] - (cutoff + 1) * freqs[cutoff + 1]
        if denominator > 0 and all(freqs[1:-1]):
            counts = range(1, cutoff + 1)
            candidates = [
                (r - (r + 1) * freqs[r + 1] / freqs[r]) * freqs[1] / denominator
                for r in counts
            ]
            if all(0 < discount < r for r, discount in zip(counts, candidates)):
                discounts = [max(discount, _MIN_DISCOUNT) for discount in candidates]
                break
    return [0.0, *discounts, _MIN_DISCOUNT]


class _BlockNgrams:
    """The n-grams ending at each token of a block, with texts padded by start and end tokens.

    Attributes:
        starts: The position of each text's start token.
        codes: Each token's index in the block vocabulary, extended with the start and end tokens.
        unfit: For each n-gram length, the invalid positions, where the n-gram would begin before
            the start of its text.
    """

    def __init__(self, block: Block, order: int):
        padded_lengths = block.lengths + 2
        vocab_size = len(block.vocabulary)
        self.starts = start_offsets(padded_lengths)
        boundaries = np.append(0, block.lengths.cumsum()).repeat(2)[1:-1]
        self.codes = np.insert(
            block.codes, boundaries, vocab_size + np.arange(len(boundaries)) % 2
        )
        self.unfit = [
            concat_ranges(self.starts, padded_lengths.clip(max=level))
            for level in range(order)
        ]
        self._unigrams = np.append(
            block.vocabulary, np.array([_START, _END], np.uint64)
        )

    def distinct_keys(self) -> np.ndarray:
        """Return the distinct unigram keys, followed by each token's higher-order n-gram keys."""
        return np.append(
            _tag_with_length(self._unigrams, 1), self.token_keys(len(self.unfit))[1:]
        )

    def token_keys(self, max_length: int) -> np.ndarray:
        """Return each token's n-gram key, one row per length. Invalid positions get length 0."""
        keys = np.empty((max_length, len(self.codes)), np.uint64)
        for start in range(0, len(self.codes), _CACHED_TOKENS):
            overlap = min(start, max_length)
            end = start + _CACHED_TOKENS
            tokens = ngrams = self._unigrams.take(self.codes[start - overlap : end])
            for level, row in enumerate(keys):
                ngrams = (
                    combine_fingerprints(np.roll(ngrams, 1), tokens)
                    if level
                    else ngrams
                )
                row[start:end] = _tag_with_length(ngrams[overlap:], level + 1)
        for row, invalid_positions in zip(keys, self.unfit):
            row[invalid_positions] = _START
        return keys

    def by_token(self, values: np.ndarray) -> list[np.ndarray]:
        """Map ``values`` of :meth:`distinct_keys` to a per-token array per length; 0 if invalid."""
        split_points = len(self._unigrams) + len(self.codes) * np.arange(
            len(self.unfit) - 1
        )
        levels = np.split(values, split_points)
        levels[0] = levels[0].take(self.codes)
        for level_values, invalid_positions in zip(levels, self.unfit):
            level_values[invalid_positions] = 0
        return levels


def _num_pass_bits(bits: int, order: int) -> int:
    """Return log2 of the number of on-disk passes.

    Higher-order models are larger and need more passes. Each pass covers at least eight buckets.
    """
    return min(bits - 3, order)


def _ngram_bucket_bits(corpus: StoredTable, order: int) -> int:
    """Return the number of bucket bits needed for the n-grams of ``corpus``.

    A block has few distinct unigrams, but up to one n-gram of each higher order per token.
    """
    num_tokens = corpus.totals["words"] + corpus.totals["passages"]
    return bucket_bits(corpus.frame.sparkSession, max(order - 1, 1) * num_tokens)


def _tag_with_length(fingerprints: np.ndarray, length: int) -> np.ndarray:
    return fingerprints & ~np.uint64(_LENGTH_MASK) | np.uint64(length)


def _distinct_ngram_keys(order: int, block: Block) -> np.ndarray:
    return _BlockNgrams(block, order).distinct_keys()


def _all_ngram_keys(order: int, block: Block) -> np.ndarray:
    return _BlockNgrams(block, order).token_keys(order).ravel()


def _summarize(
    counts: KeyTable, order: int, trusted_above: int, num_tokens: int
) -> KatzSummary:
    """Build the model summary, deriving discounts from a histogram of counts per n-gram length."""
    max_count = trusted_above + 2

    def compute_histogram(row: Columns) -> Columns:
        keys = unpack(row["keys"])
        ngram_counts = unpack(row["values"])[:, 0]
        bin_offsets = (keys & np.uint64(_LENGTH_MASK)).astype(np.int64) * (
            max_count + 1
        )
        histogram = np.bincount(
            (bin_offsets + ngram_counts.astype(int).clip(max=max_count))[
                keys != _START | 1
            ]
        )
        length, count = np.divmod(np.arange(len(histogram)), max_count + 1)
        return {"length": length, "count": count, "ngrams": histogram}

    histograms_df = flat_map_rows(
        counts.buckets, compute_histogram, "length bigint, count bigint, ngrams bigint"
    )
    frequencies: list[dict[int, int]] = [{} for _ in range(order)]
    totals_df = (
        histograms_df.filter("ngrams > 0 AND length > 0")
        .groupBy("length", "count")
        .sum("ngrams")
    )
    for length, count, num_ngrams in totals_df.collect():
        frequencies[length - 1][count] = num_ngrams
    discounts = [
        good_turing_discounts(level_freqs, trusted_above) for level_freqs in frequencies
    ]
    unigram_freqs = sorted(frequencies[0].items())
    total_discount = sum(
        n * float(_lookup_discount(discounts[0], np.array(r))) for r, n in unigram_freqs
    )
    oov_prob = total_discount / num_tokens if num_tokens else 1.0
    return KatzSummary(
        order,
        counts.bits,
        num_tokens,
        sum(frequencies[0].values()),
        discounts,
        oov_prob,
    )


def _lookup_discount(discounts: list[float], counts: np.ndarray) -> np.ndarray:
    return np.take(discounts, counts.astype(np.int64), mode="clip")


def _discounted_probability(
    summary: KatzSummary, counts: list[np.ndarray], level: int, positions: np.ndarray
) -> np.ndarray:
    """Return the discounted conditional probability of the observed n-grams at ``positions``."""
    ngram_counts = counts[level].take(positions)
    context_counts = counts[level - 1].take(positions - 1) if level else summary.tokens
    return (
        ngram_counts - _lookup_discount(summary.discounts[level], ngram_counts)
    ) / context_counts


def _with_counts(order: int, block: Block, values_of: ValueLookup) -> Columns:
    """Build a ``_COUNTED_BLOCK_SCHEMA`` row, so later passes can read counts without a shuffle."""
    return block.to_columns() | {
        "counts": [compress_array(values_of(_distinct_ngram_keys(order, block))[:, 0])]
    }


def _context_masses(
    summary: KatzSummary, turn_bits: int, turn: int, row: Columns
) -> Entries:
    """Emit, keyed by context, the discount and lower-order probability of each observed n-gram.

    Each of an n-gram's r occurrences is weighted by 1/r, so every distinct n-gram counts once.
    """
    ngrams = _BlockNgrams(Block.from_row(row), summary.order)
    counts = ngrams.by_token(unpack(row["counts"]))
    contexts = [np.zeros(0, np.uint64)]
    masses = [np.zeros((2, 0))]
    for level, keys in enumerate(ngrams.token_keys(summary.order - 1), start=1):
        positions = 1 + np.flatnonzero(
            in_pass(keys[:-1], turn_bits, turn) & (counts[level][1:] > 0)
        )
        ngram_counts = counts[level].take(positions)
        discounts = _lookup_discount(summary.discounts[level], ngram_counts)
        contexts.append(keys.take(positions - 1))
        masses.append(
            np.array(
                [
                    discounts,
                    _discounted_probability(summary, counts, level - 1, positions),
                ]
            )
            / ngram_counts
        )
    return np.concatenate(contexts), np.hstack(masses).T


def _with_backoff(counts: pa.Table, masses: pa.Table) -> pa.Table:
    """Append each n-gram's log10 backoff weight, as a context, to the counts of one bucket."""
    (bucket,) = counts.to_pylist()
    keys = unpack(bucket["keys"])
    ngram_counts = unpack(bucket["values"])[:, 0]
    log_weights = np.zeros(len(keys))
    if len(masses):
        contexts, sums = summed(masses)
        indices, (total_discount, lower_order_mass) = (
            np.searchsorted(keys, contexts),
            sums.T,
        )
        weights = (
            total_discount
            / ngram_counts[indices]
            / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
        )
        log_weights[indices] = np.log10(weights)
    values = compress_array(np.column_stack([ngram_counts, log_weights]))
    return counts.select(["bucket", "keys"]).append_column("values", pa.array([values]))


def _score_training_block(summary: KatzSummary, row: Columns) -> Columns:
    """Score a training block. All its n-grams were observed, so no backoff weights are needed."""
    counts = unpack(row["counts"])
    return _score_block(summary, Block.from_row(row), counts, np.zeros_like(counts))


def _score_with_lookup(
    summary: KatzSummary, block: Block, values_of: ValueLookup
) -> Columns:
    return _score_block(
        summary, block, *values_of(_distinct_ngram_keys(summary.order, block)).T
    )


def _score_block(
    summary: KatzSummary,
    block: Block,
    ngram_counts: np.ndarray,
    log_weights: np.ndarray,
) -> Columns:
    ngrams = _BlockNgrams(block, summary.order)
    counts = ngrams.by_token(ngram_counts)
    backoff = ngrams.by_token(log_weights)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[ngrams.starts] = 0
        return np.add.reduceat(values, ngrams.starts)

    add_one_probs = (counts[0] + 1) / (summary.tokens + summary.vocabulary + 1)
    return {
        "doc_id": block.doc_ids,
        "n_tokens": block.lengths + 1,
        "n_known": sum_per_text(counts[0] > 0),
        "base_score": sum_per_text(np.log10(add_one_probs)),
        "score": sum_per_text(
            _log_probability(summary, counts, backoff, summary.order - 1)
        ),
    }


def _log_probability(
    summary: KatzSummary,
    counts: list[np.ndarray],
    backoff: list[np.ndarray],
    level: int,
) -> np.ndarray:
    """Compute each token's Katz log10 probability, given up to ``level`` preceding tokens."""
    if level:
        log_probs = _log_probability(summary, counts, backoff, level - 1)
        log_probs += np.roll(backoff[level - 1], 1)
    else:
        log_probs = np.full(len(counts[0]), np.log10(summary.unknown))
    observed = np.flatnonzero(counts[level])
    log_probs[observed] = np.log10(
        _discounted_probability(summary, counts, level, observed)
    )
    return log_probs
