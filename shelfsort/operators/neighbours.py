"""Approximate nearest-neighbour search from unlabelled to labelled keys using LSH.

Each key gets a weighted MinHash signature (Moulton and Jiang, 2018) and a SimHash sketch (Charikar,
2002). Two keys form a candidate pair if they match on one MinHash band. Labelled keys are
deduplicated by vector. Oversized buckets are split using additional hashes, and any still oversized
after all hashes are searched exhaustively. Sketches filter out distant pairs inside the join, and
the rest are scored exactly. Pairs are shuffled with the labelled key's text, which is dozens of
times smaller than its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate, literal
from shelfsort.functions.text import char_ngrams, fold_and_pad
from shelfsort.operators.corpus import DOC_ID_COL, Corpus
from shelfsort.operators.fingerprints import splitmix64
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import top_n_per_group
from shelfsort.operators.tfidf import UnitVectors, fit_vocabulary, compute_ngram_weights
from shelfsort.session import materialize

_NUM_BANDS = 32
_DEPTHS = (3, 4, 6, 9, 16, 32, 96)
_NUM_HASHES = _NUM_BANDS * _DEPTHS[0]
_SKETCH_WORDS = 4
_ROWS_PER_BATCH = 2048
_PAIRS_PER_SLICE = 1 << 20

# Hamming distances between sketches vary by about seven bits, so allow twice that as tolerance.
_SKETCH_TOLERANCE = 14

_SIGNATURE_SCHEMA = (
    f"{DOC_ID_COL} bigint, is_known boolean, norm double, vector binary, hashes array<int>, "
    "sketch array<bigint>"
)
_VECTOR_ENTRY_DTYPE = np.dtype([("gram", np.uint64), ("weight", np.float64)])


def find_nearest_labelled(
    keys_df: DataFrame,
    label_col: str,
    min_similarity: float = 0.7,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each unlabelled key's nearest labelled key, its label and exact cosine similarity.

    Keys with no neighbour reaching ``min_similarity`` are omitted. The search is approximate: it
    may return a neighbour slightly farther than the nearest, or miss one close to the threshold.
    """
    corpus = Corpus.of(
        keys_df.selectExpr(
            KEY, f"{label_col} AS label", f"isnotnull({label_col}) AS is_known"
        )
    )
    vocabulary_df = fit_vocabulary(corpus).selectExpr("*", "xxhash64(gram) AS code")
    weights_df = compute_ngram_weights(
        corpus, Lookup.store(vocabulary_df, ["gram"], uses="df"), "code", "is_known"
    )
    # Labelled vectors are only compared for equality, so storing a digest is enough.
    vector_or_digest = F.expr("if(is_known, unhex(sha2(vector, 256)), vector)")
    signatures_df = materialize(
        weights_df.mapInArrow(_compute_batch_signatures, _SIGNATURE_SCHEMA).withColumn(
            "vector", vector_or_digest
        )
    )
    doc_keys_df = corpus.documents.drop("is_known").hint("shuffle_hash")
    deduplicated_df = top_n_per_group(
        signatures_df.filter("is_known").join(doc_keys_df, DOC_ID_COL), "vector", KEY, 1
    )
    labelled_df = materialize(deduplicated_df)
    queries_df = signatures_df.filter("NOT is_known")
    documents_df = queries_df.unionByName(labelled_df.select(*queries_df.columns))

    neighbours_df = labelled_df.selectExpr(
        f"{DOC_ID_COL} AS neighbour",
        f"{KEY} AS neighbour_key",
        "label AS neighbour_label",
        "norm AS neighbour_norm",
    )
    pairs_df = materialize(
        _generate_candidate_pairs(
            _assign_lsh_buckets(documents_df, bucket_size), min_similarity
        )
    )
    candidates_df = neighbours_df.join(
        aggregate(pairs_df, ["neighbour"], "count(*) AS uses"), "neighbour"
    )
    enriched_df = Lookup.store(candidates_df, ["neighbour"], "uses").attach(
        pairs_df, *neighbours_df.columns[1:]
    )
    udf_args = (
        _encode_ngrams(KEY),
        "norm",
        _encode_ngrams("neighbour_key"),
        "neighbour_norm",
    )
    similarity = F.arrow_udf(_compute_cosine_similarities, "double")(
        "vector", *udf_args
    ).alias("similarity")
    scored_df = enriched_df.join(
        queries_df.join(doc_keys_df, DOC_ID_COL).hint("merge"), DOC_ID_COL
    ).select(
        DOC_ID_COL,
        F.struct(similarity, "neighbour_key", "neighbour_label", KEY).alias("pair"),
    )
    nearest_df = aggregate(scored_df, [DOC_ID_COL], "max(pair) AS pair").selectExpr(
        "pair.*"
    )
    return nearest_df.filter(f"similarity >= {literal(min_similarity)}").selectExpr(
        KEY, "neighbour_key", "neighbour_label", "similarity"
    )


def _assign_lsh_buckets(documents_df: DataFrame, bucket_size: int) -> DataFrame:
    """Return a row per key and ``bucket``, splitting buckets above ``bucket_size`` labelled keys.

    When a bucket is split, its lowest-norm labelled key also stays in the parent bucket to be
    paired with all its queries. That key is the best match for a query that shares only the n-grams
    common to the whole bucket.
    """
    bands_df = documents_df.selectExpr(
        DOC_ID_COL,
        "is_known",
        "norm",
        "sketch",
        "concat(hashes, hashes) AS hashes",
        f"explode(sequence(1, {_NUM_HASHES}, {_DEPTHS[0]})) AS band",
    )
    level_dfs = []
    for depth in _DEPTHS:
        bucketed_df = bands_df.selectExpr(
            "*", f"xxhash64(band, slice(hashes, band, {depth})) AS bucket"
        )
        bucket_sizes_df = aggregate(
            bucketed_df.filter("is_known"),
            ["bucket"],
            "count(*) AS size",
            f"min_by({DOC_ID_COL}, norm) AS plainest",
        )
        oversized_buckets = Lookup.store(
            bucket_sizes_df.filter(f"size > {bucket_size}"), ["bucket"]
        )
        if oversized_buckets.totals["rows"] == 0 or depth == _DEPTHS[-1]:
            level_dfs.append(bucketed_df)
            break
        bucketed_df = oversized_buckets.attach(bucketed_df, "plainest")
        level_dfs.append(
            bucketed_df.filter(
                f"NOT is_known OR plainest IS NULL OR plainest = {DOC_ID_COL}"
            )
        )
        bands_df = materialize(
            bucketed_df.filter("plainest IS NOT NULL").drop("bucket", "plainest")
        )
    projected_dfs = (
        level_df.selectExpr(DOC_ID_COL, "is_known", "sketch", "bucket")
        for level_df in level_dfs
    )
    return reduce(DataFrame.unionByName, projected_dfs)


def _generate_candidate_pairs(
    buckets_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return same-bucket pairs whose sketch distance suggests they could be a key's best match.

    Skewed buckets are salted: queries are spread over slices, and the bucket's labelled keys are
    replicated to every slice.
    """
    num_slices_expr = (
        f"double(count_if(is_known)) * count_if(NOT is_known) / {_PAIRS_PER_SLICE}"
    )
    slice_counts_df = aggregate(
        buckets_df, ["bucket"], f"ceil({num_slices_expr}) AS slices"
    )
    skewed_buckets = Lookup.store(slice_counts_df.filter("slices > 1"), ["bucket"])
    with_slices_df = skewed_buckets.attach(buckets_df, "slices").fillna(1, ["slices"])
    labelled_df = with_slices_df.filter("is_known").selectExpr(
        "bucket",
        f"{DOC_ID_COL} AS neighbour",
        "sketch AS other",
        "explode(sequence(0, slices - 1)) slice",
    )
    hamming_expr = " + ".join(
        f"bit_count(sketch[{i}] ^ other[{i}])" for i in range(_SKETCH_WORDS)
    )
    distance_threshold = round(64 * _SKETCH_WORDS * np.arccos(min_similarity) / np.pi)
    pairs_df = (
        with_slices_df.filter("NOT is_known")
        .selectExpr("*", f"pmod(xxhash64({DOC_ID_COL}), slices) AS slice")
        .join(labelled_df.hint("merge"), ["bucket", "slice"])
        .selectExpr(DOC_ID_COL, "neighbour", f"{hamming_expr} AS distance")
        .filter(f"distance <= {distance_threshold + _SKETCH_TOLERANCE}")
    )
    candidates_df = (
        pairs_df.mapInArrow(_prune_dominated_pairs, pairs_df.schema)
        .repartition(DOC_ID_COL)
        .distinct()
    )
    with_min_df = candidates_df.selectExpr(
        "*", f"min(distance) OVER (PARTITION BY {DOC_ID_COL}) AS nearest"
    )
    return with_min_df.filter(f"distance <= nearest + {_SKETCH_TOLERANCE}").selectExpr(
        DOC_ID_COL, "neighbour"
    )


def _prune_dominated_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop pairs ruled out by a closer pair in the same batch, to reduce shuffle volume."""
    for batch in batches:
        _, first_indices, doc_indices = np.unique(
            batch[DOC_ID_COL].to_numpy(), return_index=True, return_inverse=True
        )
        distances = batch["distance"].to_numpy()
        min_distances = distances[first_indices]
        np.minimum.at(min_distances, doc_indices, distances)
        yield batch.filter(distances <= min_distances[doc_indices] + _SKETCH_TOLERANCE)


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty document's raw ``vector`` (in n-gram order), ``hashes`` and ``sketch``."""
    if not (vectors := UnitVectors.gather(batches)):
        return
    doc_indices = np.arange(len(vectors.sizes)).repeat(vectors.sizes)
    order = np.lexsort([vectors.features.view(np.uint64), doc_indices])
    entries = np.empty(len(order), _VECTOR_ENTRY_DTYPE)
    entries["gram"], entries["weight"] = (
        vectors.features[order],
        vectors.raw_weights[order],
    )
    offsets = np.cumsum(vectors.sizes) - vectors.sizes
    docs_by_size = np.argsort(vectors.sizes, kind="stable")[
        np.count_nonzero(vectors.sizes == 0) :
    ]
    for chunk in map(np.array, batched(docs_by_size, _ROWS_PER_BATCH)):
        # Stack equal-length vectors into a matrix to vectorize the signature computation.
        groups = np.split(chunk, np.flatnonzero(np.diff(vectors.sizes[chunk])) + 1)
        matrices = [
            entries[offsets[group, None] + np.arange(vectors.sizes[group[0]])]
            for group in groups
        ]
        norms = [vectors.norms[group, None] for group in groups]
        hashes, sketches = map(
            np.concatenate, zip(*_compute_signatures(matrices, norms))
        )
        packed_vectors = (
            matrix.view(f"V{matrix[0].nbytes}").ravel().tolist() for matrix in matrices
        )
        yield pa.record_batch(
            {
                DOC_ID_COL: vectors.column(DOC_ID_COL)[chunk],
                "is_known": vectors.column("is_known")[chunk],
                "norm": vectors.norms[chunk],
                "vector": list(chain.from_iterable(packed_vectors)),
                "hashes": list(hashes),
                "sketch": list(sketches),
            }
        )


def _compute_signatures(
    matrices: list[np.ndarray], norms: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's MinHashes and sketch, generating random values once per distinct n-gram."""
    ngrams = np.unique(np.concatenate([matrix["gram"].ravel() for matrix in matrices]))
    salts = splitmix64(np.arange(1, _NUM_HASHES + _SKETCH_WORDS + 1, dtype=np.uint64))
    random_words = splitmix64(ngrams[:, None] ^ salts)
    high_bits = (random_words[:, :_NUM_HASHES] >> np.uint64(40)).astype(np.int32)
    exp_samples = -np.log((high_bits + 1).astype(np.float32) / 2**24)
    projection_bits = np.unpackbits(
        random_words[:, _NUM_HASHES:].copy().view(np.uint8), axis=1
    )
    for matrix, row_norms in zip(matrices, norms):
        ngram_indices = np.searchsorted(ngrams, matrix["gram"])
        weights = (matrix["weight"] / row_norms).astype(np.float32)
        # The argmin of scaled exponentials picks an n-gram with probability equal to its weight squared.
        min_indices = (
            exp_samples[ngram_indices] / np.square(weights)[..., None]
        ).argmin(axis=1)
        projections = (weights[:, None] @ projection_bits[ngram_indices])[:, 0]
        sketches = np.packbits(
            projections > weights.sum(axis=1, keepdims=True) / 2, axis=1
        )
        hashes = np.take_along_axis(matrix["gram"], min_indices, axis=1)
        yield hashes.astype(np.int32), sketches.view(np.int64)


def _encode_ngrams(key_col: str) -> Column:
    """Hash each n-gram of ``key_col``, keeping duplicates."""
    return F.expr(
        f"transform({char_ngrams(fold_and_pad(key_col))}, gram -> xxhash64(gram))"
    )


def _compute_cosine_similarities(
    vectors: pa.Array,
    codes: pa.Array,
    norms: pa.Array,
    others: pa.Array,
    other_norms: pa.Array,
) -> pa.Array:
    """Compute each pair's cosine similarity from the query's raw vector and both keys' n-gram hashes.

    A shared n-gram has the same IDF in both keys, so its two weights differ only by term frequency.
    """
    index_bits = np.uint64(len(vectors).bit_length())

    def build_composite_keys(
        sizes: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_ids = np.arange(len(sizes)).repeat(sizes)
        return (
            pair_ids,
            pair_ids.view(np.uint64) << 64 - index_bits | ngrams >> index_bits,
        )

    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vectors)], vectors), b""
    )
    entries = np.frombuffer(concatenated[0].as_buffer(), _VECTOR_ENTRY_DTYPE)
    sizes = pc.binary_length(vectors).to_numpy() // _VECTOR_ENTRY_DTYPE.itemsize
    pair_ids, entry_keys = build_composite_keys(sizes, entries["gram"])

    def compute_sublinear_tf(ngram_lists: pa.Array) -> np.ndarray:
        ngrams = ngram_lists.flatten().to_numpy().view(np.uint64)
        _, lookup_keys = build_composite_keys(
            ngram_lists.value_lengths().to_numpy(), ngrams
        )
        positions = np.searchsorted(entry_keys, lookup_keys).clip(max=len(entries) - 1)
        is_shared = (entry_keys[positions] == lookup_keys) & (
            entries["gram"][positions] == ngrams
        )
        counts = np.bincount(positions[is_shared], minlength=len(entries))
        return (counts > 0) + np.log(counts.clip(min=1))

    neighbour_weights = entries["weight"] * (
        compute_sublinear_tf(others) / compute_sublinear_tf(codes)
    )
    a = entries["weight"] / norms.to_numpy()[pair_ids]
    b = neighbour_weights / other_norms.to_numpy()[pair_ids]
    return pa.array(np.bincount(pair_ids, a * b, len(vectors)).clip(max=1.0))
