"""Corpus-wide aggregations and lookups over the n-gram fingerprints of blocks.

Each block pre-aggregates its keys and shuffles them as packets, one per bucket of the key space.
This limits skew: even a key that makes up a third of the corpus is sent only once per block.
Responses preserve the packet's key order, so they omit the keys. When a high bucket count would
make packets tiny, intermediate shuffle stages merge and re-split them, as in a tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfsort.llm.blocks import (
    Block,
    Columns,
    arrow_schema,
    flat_map_rows,
    compress_array,
    unpack,
)
from shelfsort.llm.scratch import ScratchSpace, StoredTable
from shelfsort.llm.words import distinct, return_memory
from shelfsort.tuning import Size

# Target number of keys that a task holds in memory at once.
KEYS_PER_BUCKET = Size("spark.shelfsort.llm.bucketKeys", 1 << 20)

# Log2 of the maximum number of packets that one block or merge group is split into.
FAN_OUT_BITS = Size("spark.shelfsort.llm.fanOutBits", 11)

TABLE_SCHEMA = "bucket bigint, keys binary, values binary"

# Response rows have null keys. Rows with a null sender are key table buckets.
_PACKET_SCHEMA = "bucket bigint, sender bigint, keys binary, values binary"
_MIN_BUCKET_BITS = 4

# An array of keys and a matrix with one row of values per key.
Entries = tuple[np.ndarray, np.ndarray]
KeyExtractor = Callable[[Block], np.ndarray]
# Maps the complete array of keys that a block requested to their rows of values.
ValueLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyTable:
    """A mapping from fingerprints to numeric vectors, with one ``TABLE_SCHEMA`` row per bucket.

    Keys are bucketed by their leading ``bits`` and sorted within each bucket.
    """

    buckets: DataFrame
    bits: int


@dataclass(frozen=True)
class LookupResult:
    """Blocks, the responses to their key lookups, and the key table if one was retained.

    The responses and the table are materialized together in ``turns``, which holds one stored
    table per pass over a range of the key space.
    """

    blocks: DataFrame
    answers: DataFrame
    table: KeyTable
    turns: list[StoredTable]

    def parts(self, num_parts: int) -> list[LookupResult]:
        """Hash-partition the result by block, so that each job needs less shuffle space."""
        return [
            replace(
                self,
                blocks=self.blocks.filter(
                    f"pmod(xxhash64(block), {num_parts}) = {part}"
                ),
                answers=self.answers.filter(
                    f"pmod(xxhash64(sender), {num_parts}) = {part}"
                ),
            )
            for part in range(num_parts)
        ]

    def apply(
        self, func: Callable[[Block, ValueLookup], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its value lookup, and return the resulting rows."""
        output_schema = arrow_schema(schema)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup(keys: np.ndarray) -> np.ndarray:
                return _concat_responses(responses).take(distinct(keys)[1], axis=0)

            rows = pa.table(
                func(Block.from_row(blocks.to_pylist()[0]), lookup),
                schema=output_schema,
            )
            return_memory()
            return rows

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("sender"))
        return cogrouped.applyInArrow(process_block, schema)


def bucket_bits(spark: SparkSession, num_keys: int) -> int:
    """Return the leading bits needed to split ``num_keys`` into buckets of the configured size."""
    return max(_MIN_BUCKET_BITS, (num_keys // KEYS_PER_BUCKET.get(spark)).bit_length())


def in_pass(keys: np.ndarray, pass_bits: int, pass_index: int) -> np.ndarray:
    """Return a mask of the keys whose leading ``pass_bits`` equal ``pass_index``."""
    range_size = 1 << 64 - pass_bits
    return (keys >= pass_index * range_size) & (
        keys <= (pass_index + 1) * range_size - 1
    )


def emit_entries(
    df: DataFrame, get_entries: Callable[[Columns], Entries], bits: int
) -> DataFrame:
    """Emit the entries of each ``block`` in ``df`` as packets to be :func:`summed` by bucket."""
    stage_bits = shuffle_stage_bits(df.sparkSession, bits)

    def build_packets(row: Columns) -> Columns:
        keys, sums, _ = _sum_entries(*get_entries(row))
        return _split_into_packets(row["block"], keys, sums, stage_bits[0])

    packets = flat_map_rows(df, build_packets, _PACKET_SCHEMA)
    for coarse_bits, fine_bits in zip(stage_bits, stage_bits[1:]):
        packets = _merge_packets(
            with_merge_group(packets, bits - coarse_bits), "relay", fine_bits
        )
    return packets


def summed(packets: pa.Table) -> Entries:
    """Return the sorted distinct keys of one or more packets, and their summed values."""
    return _decode_and_sum_packets(packets)[:2]


def count_keys(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    bits: int,
    scratch: ScratchSpace,
    keep_table: bool = False,
    pass_bits: int = 1,
) -> LookupResult:
    """Compute the corpus-wide count of every key in each block."""

    def count_bucket(packets: pa.Table) -> pa.Table:
        keys, counts, indices = _decode_and_sum_packets(packets)
        responses = _split_responses(packets, counts, indices)
        if not keep_table:
            return responses
        bucket = _split_into_packets(0, keys, counts, bits) | {"sender": [None]}
        return pa.concat_tables([responses, pa.table(bucket, schema=responses.schema)])

    def resolve(packets: DataFrame, pass_index: int) -> DataFrame:
        return packets.groupBy("bucket").applyInArrow(count_bucket, _PACKET_SCHEMA)

    return _resolve_keys(blocks, extract_keys, bits, pass_bits, resolve, scratch)


def lookup_keys(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    bits: int,
    table: KeyTable,
    width: int,
    scratch: ScratchSpace,
    pass_bits: int = 1,
) -> LookupResult:
    """Look up each block's keys in ``table``: ``width`` values per key, or zeros if missing."""
    bits = max(bits, table.bits)

    def split_bucket(row: Columns) -> Columns:
        return _split_into_packets(0, unpack(row["keys"]), unpack(row["values"]), bits)

    def lookup_bucket(packets: pa.Table, bucket: pa.Table) -> pa.Table:
        if not len(packets):
            return packets
        query_keys, _, indices = _decode_and_sum_packets(packets)
        results = np.zeros((len(query_keys), width))
        for row in bucket.to_pylist():
            table_keys = unpack(row["keys"])
            pos = np.searchsorted(table_keys, query_keys).clip(max=len(table_keys) - 1)
            values = np.vstack([unpack(row["values"]), np.zeros(width)])
            results = values.take(
                np.where(table_keys.take(pos) == query_keys, pos, -1), axis=0
            )
        return _split_responses(packets, results, indices)

    def resolve(packets: DataFrame, pass_index: int) -> DataFrame:
        size = 1 << table.bits - pass_bits
        buckets = table.buckets.filter(
            f"bucket >= {pass_index * size} AND bucket < {(pass_index + 1) * size}"
        )
        if bits > table.bits:
            buckets = flat_map_rows(buckets, split_bucket, _PACKET_SCHEMA)
        cogrouped = packets.groupBy("bucket").cogroup(buckets.groupBy("bucket"))
        return cogrouped.applyInArrow(lookup_bucket, _PACKET_SCHEMA)

    return _resolve_keys(blocks, extract_keys, bits, pass_bits, resolve, scratch)


def _resolve_keys(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    bits: int,
    pass_bits: int,
    resolve: Callable[[DataFrame, int], DataFrame],
    scratch: ScratchSpace,
) -> LookupResult:
    """Route all keys to ``resolve`` and materialize the responses.

    Keys are much larger than responses, so the key space is processed in ``2 ** pass_bits`` passes
    to limit peak disk usage.
    """
    stage_bits = shuffle_stage_bits(blocks.sparkSession, bits)
    pass_results = []

    def scatter_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
        return _split_responses(
            packets, _concat_responses(responses), _decode_and_sum_packets(packets)[2]
        )

    def route(packets: DataFrame, stage: int, pass_index: int) -> DataFrame:
        if stage_bits[stage] == bits:
            pass_results.append(scratch.store(resolve(packets, pass_index)))
            return pass_results[-1].frame.filter("sender IS NOT NULL").drop("keys")
        staged = scratch.store(with_merge_group(packets, bits - stage_bits[stage]))
        responses = route(
            _merge_packets(staged.frame, "relay", stage_bits[stage + 1]),
            stage + 1,
            pass_index,
        )
        cogrouped = staged.frame.groupBy("relay").cogroup(responses.groupBy("sender"))
        scattered = scratch.store(
            cogrouped.applyInArrow(scatter_responses, _PACKET_SCHEMA)
        )
        scratch.release(staged)
        return scattered.frame.drop("keys")

    def run_pass(pass_index: int) -> DataFrame:
        def build_packets(row: Columns) -> Columns:
            keys = extract_keys(Block.from_row(row))
            keys = np.sort(
                keys.take(np.flatnonzero(in_pass(keys, pass_bits, pass_index)))
            )
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
            counts = _downcast_counts(np.diff(starts, append=len(keys)))
            return _split_into_packets(
                row["block"], keys.take(starts), counts[:, None], stage_bits[0]
            )

        return route(
            flat_map_rows(blocks, build_packets, _PACKET_SCHEMA), 0, pass_index
        )

    responses = reduce(DataFrame.unionByName, map(run_pass, range(1 << pass_bits)))
    stored = reduce(DataFrame.unionByName, (result.frame for result in pass_results))
    buckets = stored.filter("sender IS NULL").drop("sender")
    return LookupResult(blocks, responses, KeyTable(buckets, bits), pass_results)


def shuffle_stage_bits(spark: SparkSession, bits: int) -> list[int]:
    """Return the number of leading key bits that each shuffle stage partitions by."""
    num_stages = -(-bits // FAN_OUT_BITS.get(spark))
    return [bits * stage // num_stages for stage in range(1, num_stages + 1)]


def with_merge_group(packets: DataFrame, remaining_bits: int) -> DataFrame:
    """Salt each coarse bucket by sender into ``relay`` groups no larger than a final bucket."""
    num_groups = 1 << remaining_bits
    return packets.selectExpr(
        "*", f"bucket * {num_groups} + pmod(xxhash64(sender), {num_groups}) AS relay"
    )


def _merge_packets(packets: DataFrame, group_col: str, bits: int) -> DataFrame:
    """Sum packets by ``group_col`` and re-split by leading ``bits``, with the group as sender."""

    def merge(group: pa.Table) -> pa.Table:
        keys, sums, _ = _decode_and_sum_packets(group)
        return pa.table(
            _split_into_packets(group[group_col][0].as_py(), keys, sums, bits)
        )

    return packets.groupBy(group_col).applyInArrow(merge, _PACKET_SCHEMA)


def _split_into_packets(
    sender: int, keys: np.ndarray, values: np.ndarray, bits: int
) -> Columns:
    """Split sorted keys and their values into one packet per bucket."""
    buckets = (keys >> np.uint64(64 - bits)).view(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1) != 0)
    spans = list(map(slice, starts, [*starts[1:], None]))
    return {
        "bucket": buckets[starts],
        "sender": np.full(len(starts), sender),
        "keys": [compress_array(keys[span]) for span in spans],
        "values": [compress_array(values[span]) for span in spans],
    }


def _sum_entries(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed values, and each entry's index into them."""
    unique, indices = distinct(keys)
    sums = np.column_stack(
        [np.bincount(indices, column, len(unique)) for column in values.T]
    )
    return unique, sums if values.dtype.kind == "f" else _downcast_counts(sums), indices


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that fits them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _decode_and_sum_packets(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Decode packets and apply :func:`_sum_entries`, returning one index array per packet."""
    keys, values = (
        list(map(unpack, packets[name].to_pylist())) for name in ("keys", "values")
    )
    unique, sums, indices = _sum_entries(np.concatenate(keys), np.concatenate(values))
    return unique, sums, np.split(indices, np.cumsum(list(map(len, keys)))[:-1])


def _split_responses(
    packets: pa.Table, values: np.ndarray, indices: list[np.ndarray]
) -> pa.Table:
    responses = [
        compress_array(values.take(packet_indices, axis=0))
        for packet_indices in indices
    ]
    routing_cols = {name: packets[name] for name in ("bucket", "sender")}
    return pa.table(
        routing_cols
        | {"keys": pa.nulls(len(packets), pa.binary()), "values": responses}
    )


def _concat_responses(responses: pa.Table) -> np.ndarray:
    arrays = list(map(unpack, responses.sort_by("bucket")["values"].to_pylist()))
    return np.concatenate(arrays) if arrays else np.zeros((0, 1), np.int64)
