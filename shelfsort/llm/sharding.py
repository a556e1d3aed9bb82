"""Split a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a given column, or by a hash of their text and then of their ID. Each pass
computes the exact byte count between probe keys, and adds probes only where a splitter is still too
far from its target offset. The passes scan a narrow table of sort keys; the documents themselves
are shuffled once.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate, quote_identifier
from shelfsort.llm.columns import unnest_input, nest_input
from shelfsort.llm.scratch import ScratchSpace, store
from shelfsort.operators.ordering import with_global_row_index

_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L AS size"
_KEY_DIGITS, _ROW_DIGITS = 48, 32
_PROBES_PER_SPLITTER = 64
_CELLS_PER_PARTITION = 4


@dataclass(frozen=True)
class _HistogramBin:
    """Min key, max key, row count and byte size of the documents between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    order_by: str | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive zero-based ``slot`` in it.

    Existing columns with these names are replaced. A document's size is the UTF-8 length of its
    text plus one, so null or empty text has size 1. Each shard boundary is within ``tolerance``
    times the shard size of its target offset, or as close as whole documents allow. Shards can be
    empty if the input is empty or the documents are few or very large.

    Duplicate texts are adjacent, and are split across shards only where a boundary must fall among
    them. This also holds for any number of rows with the same text and ID, including a null ID.
    Apart from the order of such rows, the result is independent of the input partitioning.

    ``order_by`` names an integer column, such as ``mix_offset``, to sort by instead of the text
    hash. Nulls sort last, and ``seed`` then affects only tie-breaking.
    """
    return _assign_shards(
        nest_input(docs, _sort_key(order_by, seed), _SIZE_EXPR), n_shards, tolerance
    )


def assign_shards_as_stored(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign shards like :func:`assign_shards`, preserving the row order of the Parquet files.

    Files are ordered by path, so a table that was written sorted keeps its order without a sort
    column. Input that is not read directly from files is materialized first.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = store(docs).frame
        metadata = docs.metadataColumn("_metadata")
    source_df = docs.select(
        F.struct("*"), "doc_id", "text", metadata.file_path, metadata.row_index
    )
    indexed_df = with_global_row_index(
        source_df.toDF("input", "doc_id", "text", "file", "place"), "file", "place"
    )
    return _assign_shards(
        indexed_df.selectExpr("input", _sort_key("place", 0), _SIZE_EXPR),
        n_shards,
        tolerance,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``folder``, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _assign_shards(keyed_df: DataFrame, n_shards: int, tolerance: float) -> DataFrame:
    """Assign shards to rows with a nested ``input`` struct, a sort ``key`` and a ``size``."""
    if n_shards < 1 or tolerance < 0:
        raise ValueError("There must be at least one shard, and no negative tolerance.")
    spark = keyed_df.sparkSession
    with ScratchSpace(spark) as scratch:
        keys_df = scratch.store(keyed_df.drop("input")).frame
        bins, splitters, skewed_keys = _refine_splitters(keys_df, n_shards, tolerance)
        if skewed_keys:
            # Salt the duplicate rows. The salt is nondeterministic, so materialize it to keep the
            # keys stable across passes.
            is_skewed = F.col("key").isin(
                _encode_keys(skewed_keys).astype(str).tolist()
            )
            salt = _to_hex("xxhash64(monotonically_increasing_id())")
            salted_key = F.expr(f"left(key, {_ROW_DIGITS}) || {salt}")
            salted_df = store(
                keyed_df.filter(is_skewed).withColumn("key", salted_key)
            ).frame
            keyed_df = keyed_df.filter(~is_skewed).union(salted_df)
            keys_df = keys_df.filter(~is_skewed).union(salted_df.drop("input"))
            bins, splitters, _ = _refine_splitters(keys_df, n_shards, tolerance)

    lower_bounds = _encode_keys([hist_bin.low for hist_bin in bins])
    row_counts = np.array([hist_bin.rows for hist_bin in bins], np.int64)
    shard_ids = np.searchsorted(_encode_keys(splitters), lower_bounds, "right")
    row_offsets = row_counts.cumsum() - row_counts
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    bin_col = _locate(
        spark,
        lower_bounds,
        cell=np.arange(len(bins)),
        shard=shard_ids,
        first_slot=first_slot,
    )
    index_in_bin = "row_number() OVER (PARTITION BY place.cell ORDER BY key) - 1"
    return unnest_input(
        keyed_df.withColumn("place", bin_col),
        "size",
        "int(place.shard) AS shard",
        f"place.first_slot + {index_in_bin} AS slot",
    )


def _sort_key(order_by: str | None, seed: int) -> str:
    """Build SQL for the sort ``key``: three hex-encoded 64-bit values, the last reserved for a salt."""
    key_parts = [f"xxhash64({seed}L, text)", f"xxhash64({seed}L, doc_id)"]
    if order_by is not None:
        # Flip the sign bit so that the hex strings sort in numeric order.
        unsigned = (
            f"coalesce(bigint({quote_identifier(order_by)}) ^ shiftleft(1L, 63), -1L)"
        )
        key_parts = [unsigned, f"xxhash64({seed}L, text, doc_id)"]
    return f"concat({', '.join(map(_to_hex, [*key_parts, '0']))}) AS key"


def _to_hex(number: str) -> str:
    return f"lpad(hex({number}), 16, '0')"


def _refine_splitters(
    keys_df: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[_HistogramBin], list[int], list[int]]:
    """Return the final bins, the splitters (shard start keys) and duplicate keys that need salting."""
    bins = _compute_histogram(
        keys_df,
        _generate_probes(0, 16**_KEY_DIGITS - 1, _PROBES_PER_SPLITTER * n_shards),
    )
    total_bytes = sum(hist_bin.size for hist_bin in bins)
    n_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bin_bytes = total_bytes / (_CELLS_PER_PARTITION * n_partitions)
    targets = [
        total_bytes * shard / n_shards for shard in range(1, n_shards) if total_bytes
    ]
    splitters: list[int] = []
    skewed_keys: set[int] = set()
    while True:
        offsets = np.cumsum([0, *(hist_bin.size for hist_bin in bins)])
        split_counts: Counter[int] = Counter()
        unresolved = []
        for target in targets:
            bin_index = int(np.searchsorted(offsets, target, "right")) - 1
            nearest = bin_index + int(
                offsets[bin_index + 1] - target < target - offsets[bin_index]
            )
            within_tolerance = (
                abs(offsets[nearest] - target) <= tolerance * total_bytes / n_shards
            )
            if within_tolerance or bins[bin_index].low == bins[bin_index].high:
                splitters += [hist_bin.low for hist_bin in bins[nearest : nearest + 1]]
                if not within_tolerance and bins[bin_index].rows > 1:
                    skewed_keys.add(bins[bin_index].low)
            else:
                unresolved.append(target)
                split_counts[bin_index] += _PROBES_PER_SPLITTER
        # Each bin is sorted by one task, so also split oversized bins, even those with a single key.
        for index, hist_bin in enumerate(bins):
            is_oversized = (
                hist_bin.size > max_bin_bytes and hist_bin.rows > _PROBES_PER_SPLITTER
            )
            if is_oversized and hist_bin.low == hist_bin.high:
                skewed_keys.add(hist_bin.low)
            elif is_oversized and index not in split_counts:
                split_counts[index] = math.ceil(2 * hist_bin.size / max_bin_bytes)
        if not split_counts:
            return bins, sorted(splitters), sorted(skewed_keys)
        refined = (
            _generate_probes(hist_bin.low, hist_bin.high, split_counts.get(i, 1))
            for i, hist_bin in enumerate(bins)
        )
        bins, targets = (
            _compute_histogram(
                keys_df, [probe for probes in refined for probe in probes]
            ),
            unresolved,
        )


def _generate_probes(low: int, high: int, n_ranges: int) -> list[int]:
    """Split the keys in ``[low, high]`` into equal ranges and return their distinct start keys."""
    return sorted({low + (high + 1 - low) * i // n_ranges for i in range(n_ranges)})


def _compute_histogram(keys_df: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the sorted ``probes``, in key order."""
    bin_col = _locate(
        keys_df.sparkSession, _encode_keys(probes), cell=np.arange(len(probes))
    )
    agg_exprs = ("min(key)", "max(key)", "count(*)", "sum(size)")
    bin_stats = sorted(
        aggregate(
            keys_df.withColumn("place", bin_col), ["place.cell"], *agg_exprs
        ).collect()
    )
    return [
        _HistogramBin(int(low, 16), int(high, 16), rows, size)
        for _, low, high, rows, size in bin_stats
    ]


def _encode_keys(keys: list[int]) -> np.ndarray:
    return np.array([f"{key:0{_KEY_DIGITS}X}" for key in keys], f"S{_KEY_DIGITS}")


def _locate(spark: SparkSession, probes: np.ndarray, **fields: np.ndarray) -> Column:
    """Return a struct column of the ``fields`` for the last probe at or below each row's ``key``.

    The probes are safe to broadcast: their count scales with the number of shards and shuffle
    partitions, not with the number of documents.
    """
    probes_broadcast = spark.sparkContext.broadcast((probes, fields))

    def lookup_bins(keys: pa.Array) -> pa.Array:
        bounds, field_arrays = probes_broadcast.value
        indices = (
            np.searchsorted(bounds, np.array(keys.to_pylist(), bounds.dtype), "right")
            - 1
        )
        return pa.StructArray.from_arrays(
            [array[indices] for array in field_arrays.values()], list(field_arrays)
        )

    return F.arrow_udf(lookup_bins, ", ".join(f"{name} bigint" for name in fields))(
        "key"
    )
