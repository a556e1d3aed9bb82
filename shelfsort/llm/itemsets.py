"""Frequent phrase mining with dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into a few shards, which are scanned round-robin. Words are counted
from the first scan. A longer phrase is counted from the scan after both its prefix and its suffix
(one word shorter) reach the threshold, until it has been counted in every shard once. Each scan
therefore counts phrases of several lengths without waiting for a full pass over shorter ones.

Counters are bucketed by fingerprint and exist only for phrases that have occurred. Each block
pre-aggregates its counts, so it emits a phrase at most once per scan. The only broadcast state is a
bounded-size lookup table, ``frequent_since``, which maps each cell (a range of fingerprints) to the
scan from which it contains a frequent phrase. Cell collisions only start unnecessary counters; they
do not affect the counts.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.sql import aggregate
from shelfsort.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    arrow_schema,
    flat_map_rows,
    compress_array,
    unpack,
)
from shelfsort.llm.counting import bucket_bits, shuffle_stage_bits, with_merge_group
from shelfsort.llm.scratch import ScratchSpace, StoredTable, store
from shelfsort.llm.words import (
    combine_fingerprints,
    chunk_slices,
    return_memory,
    sort_fingerprints,
    fingerprint_words,
    text_bytes,
)
from shelfsort.session import create_literal_df
from shelfsort.tuning import BROADCAST_BYTES

# A phrase never spans any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

UNKNOWN_LANGUAGE = "und"

_PHRASE_BLOCK_SCHEMA = (
    "shard int, langs array<string>, lang_words array<bigint>, vocabulary binary, codes binary, "
    "lang_codes binary, joined binary"
)
_COUNTER_SCHEMA = (
    "bucket bigint, sender bigint, keys binary, counts binary, since binary, witnesses binary, "
    "cells array<bigint>"
)
_PHRASE_SCHEMA = "lang string, phrase string, n_words int, count bigint"

# Sentinel in the frequent_since table for a cell with no frequent phrase yet.
_NEVER = 255

_CHUNK_BYTES = 1 << 19
_BITMAP_CELLS = 32768


class FrequentPhrases(NamedTuple):
    """The result of :func:`frequent_phrases`.

    Attributes:
        phrases: Each frequent ``phrase`` per ``lang``, with its ``n_words`` and ``count``.
        totals: The total number of ``words`` per ``lang``.
        scans: The number of shard scans needed for every counter to complete its cycle.
    """

    phrases: DataFrame
    totals: DataFrame
    scans: int


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, shards: int = 3
) -> FrequentPhrases:
    """Find phrases of up to ``max_words`` words occurring at least ``min_count`` times per language.

    Texts are ASCII-lowercased, split into segments on ``PHRASE_DELIMITERS``, and then into words on
    spaces and tabs. Every occurrence within a segment is counted, including overlapping occurrences
    and those in duplicate rows. A null ``text`` is treated as empty and a null ``lang`` as ``und``;
    no other columns are read. Phrases are identified by 64-bit fingerprints. ``shards`` affects only
    the execution plan.
    """
    if min(min_count, max_words, shards) < 1 or max_words * shards >= _NEVER:
        raise ValueError(
            f"All numbers must be positive, and max_words * shards below {_NEVER}."
        )
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        blocks = _tokenize(docs, shards, scratch)
        # Size the lookup table to the maximum number of frequent phrases, up to the broadcast limit.
        max_cells = min(
            blocks.totals["words"] * max_words // min_count, BROADCAST_BYTES.get(spark)
        )
        scanner = _ScanStep(
            min_count, max_words, shards, max(1, max_cells.bit_length() - 1)
        )
        counters, scans = _count_phrases(blocks, scanner, scratch)
        word_counts = blocks.frame.selectExpr(
            "inline(arrays_zip(langs, lang_words)) AS (lang, words)"
        )
        totals = store(aggregate(word_counts, ["lang"], "sum(words) AS words"))
        phrases = store(_resolve_phrase_text(counters, blocks.frame, scanner))
    return FrequentPhrases(phrases.frame, totals.frame, scans)


class _Counters(NamedTuple):
    """Phrase counters stored as parallel arrays.

    Attributes:
        keys: The phrase fingerprints.
        counts: The number of occurrences counted so far.
        since: The scan at which counting started.
        witnesses: The id of a block that contains the phrase, used to recover its text.
    """

    keys: np.ndarray
    counts: np.ndarray
    since: np.ndarray
    witnesses: np.ndarray

    @classmethod
    def from_packs(cls, packed: pa.Table) -> _Counters:
        """Deserialize ``_COUNTER_SCHEMA`` rows and sum the counters by key."""
        columns = (map(unpack, packed[name].to_pylist()) for name in cls._fields)
        return cls(*(np.concatenate(list(parts)) for parts in columns)).summed()

    def summed(self) -> _Counters:
        """Sum the counts by key, in key order, using the key as a hash to pick one witness block."""
        sorted_keys, order = sort_fingerprints(self.keys)
        starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]) != 0)
        keys = sorted_keys.take(starts)
        group_sizes = np.diff(starts, append=len(order))
        selected = order.take(starts + keys.astype(np.uint16) % group_sizes)
        counts = np.add.reduceat(self.counts.take(order), starts, dtype=np.int64)
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return _Counters(
            keys,
            downcast_counts,
            self.since.take(selected),
            self.witnesses.take(selected),
        )

    def to_packs(self, sender: int, bits: int) -> Columns:
        """Serialize sorted counters to ``_COUNTER_SCHEMA`` rows, bucketed by leading key ``bits``."""
        buckets = (self.keys >> np.uint64(64 - bits)).view(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        parts = list(map(slice, starts, [*starts[1:], None]))
        packed = {
            name: [compress_array(values[part]) for part in parts]
            for name, values in self._asdict().items()
        }
        routing_columns = {"bucket": buckets[starts], "sender": [sender] * len(parts)}
        return routing_columns | packed | {"cells": [None] * len(parts)}


@dataclass(frozen=True)
class _ScanStep:
    """The map (per-block ``scan``) and reduce (per-bucket ``update``) phases of a shard scan."""

    min_count: int
    max_words: int
    shards: int
    cell_bits: int

    def cells(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.cell_bits)).view(np.int64)

    def scan(
        self, step: int, frequent_since_bc: Broadcast, bits: int, block: Columns
    ) -> Columns:
        """Count the phrases in a block whose counting cycle includes this ``step``."""
        decompressed = pa.decompress(
            frequent_since_bc.value, 1 << self.cell_bits, "zstd"
        )
        frequent_since = np.frombuffer(decompressed, np.uint8)
        tokens = _Tokens(block)
        positions = np.arange(len(tokens.keys))
        keys = tokens.keys
        since = np.zeros(len(keys), np.uint8)
        occurrences = []
        for length in range(1, self.max_words + 1):
            if length > 1:
                eligible_since = np.maximum(
                    frequent_since.take(self.cells(keys)), since
                )
                prefix_indices, positions, keys = tokens.extend(
                    positions, keys, eligible_since != _NEVER, length
                )
                since = np.maximum(
                    eligible_since[prefix_indices], eligible_since[prefix_indices + 1]
                )
            is_active = since > step - self.shards
            occurrences.append((keys[is_active], since[is_active]))
        keys, since = map(np.concatenate, zip(*occurrences))
        counters = _Counters(
            keys, np.ones_like(since), since, np.full(len(keys), block["block"])
        )
        return counters.summed().to_packs(block["block"], bits)

    def update(self, step: int, bits: int, packed: pa.Table) -> pa.Table:
        """Merge a scan's counts into a bucket and prune completed counters below the threshold."""
        keys, counts, since, witnesses = _Counters.from_packs(packed)
        is_frequent = counts >= self.min_count
        keep_mask = is_frequent | (since > step + 1 - self.shards)
        retained = _Counters(
            keys[keep_mask], counts[keep_mask], since[keep_mask], witnesses[keep_mask]
        )
        rows = retained.to_packs(-1, bits)
        rows["cells"] = [self.cells(keys[is_frequent])] * len(rows["bucket"])
        return_memory()
        return pa.table(rows, schema=packed.schema)


class _Tokens:
    """A block's tokens: dictionary ``codes``, word fingerprints and per-language unigram ``keys``."""

    def __init__(self, block: Columns):
        self.codes = unpack(block["codes"])
        self.lang_codes = unpack(block["lang_codes"])
        self.joined = unpack(block["joined"])
        vocab_fingerprints, _ = fingerprint_words(
            unpack(block["vocabulary"]), np.zeros(1)
        )
        hex_langs = pa.array([f"0x{lang.encode().hex()}" for lang in block["langs"]])
        self.words = vocab_fingerprints.take(self.codes)
        lang_fingerprints = fingerprint_words(*text_bytes(hex_langs))[0].take(
            self.lang_codes
        )
        self.keys = combine_fingerprints(lang_fingerprints, self.words)

    def extend(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        is_eligible: np.ndarray,
        length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combine adjacent eligible phrases into phrases of ``length`` words.

        Returns:
            For each new phrase, the index of its prefix in the input, its start position and its key.
        """
        is_adjacent = (np.diff(positions) == 1) & self.joined[positions[:-1]]
        prefix_indices = np.flatnonzero(
            is_adjacent & is_eligible[:-1] & is_eligible[1:]
        )
        starts = positions[prefix_indices]
        return (
            prefix_indices,
            starts,
            combine_fingerprints(keys[prefix_indices], self.words[starts + length - 1]),
        )


def _count_phrases(
    blocks: StoredTable, scanner: _ScanStep, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Scan shards round-robin until all counters complete. Return the counters and the scan count."""
    spark = scratch.spark
    schema = arrow_schema(_COUNTER_SCHEMA)
    bits = bucket_bits(spark, blocks.totals["words"] * scanner.max_words // 2)
    stage_bits = shuffle_stage_bits(spark, bits)

    def merge_and_rebucket(next_bits: int, packed: pa.Table) -> pa.Table:
        merged = _Counters.from_packs(packed).to_packs(
            packed["relay"][0].as_py(), next_bits
        )
        return pa.table(merged, schema=schema)

    frequent_since = np.full(1 << scanner.cell_bits, _NEVER, np.uint8)
    counters = create_literal_df(spark, [], _COUNTER_SCHEMA)
    stored = []
    step = 0
    last_changed_step = 0
    # A frequent n-word phrase is fully counted after n cycles, even if other counters are active.
    while step < min(
        last_changed_step + scanner.shards, scanner.max_words * scanner.shards
    ):
        frequent_since_bc = spark.sparkContext.broadcast(
            pa.compress(frequent_since, "zstd", asbytes=True)
        )
        shard = blocks.frame.filter(f"shard = {step % scanner.shards}")
        packed = flat_map_rows(
            shard,
            partial(scanner.scan, step, frequent_since_bc, stage_bits[0]),
            _COUNTER_SCHEMA,
        )
        for current_bits, next_bits in itertools.pairwise(stage_bits):
            packed = _merge_by_group(
                with_merge_group(packed, bits - current_bits),
                "relay",
                partial(merge_and_rebucket, next_bits),
            )
        merged = _merge_by_group(
            packed.union(counters), "bucket", partial(scanner.update, step, bits)
        )
        previous, stored = stored, [scratch.store(merged)]
        scratch.release(*previous)
        frequent_since_bc.destroy()
        counters, step = stored[0].frame, step + 1
        if _mark_frequent_cells(counters, frequent_since, step):
            last_changed_step = step
    return counters, step


def _merge_by_group(
    packed: DataFrame, key: str, merge: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return packed.groupBy(key).applyInArrow(lambda group: merge(group), _COUNTER_SCHEMA)


def _mark_frequent_cells(
    counters: DataFrame, frequent_since: np.ndarray, step: int
) -> bool:
    """Set newly frequent cells of ``frequent_since`` to ``step`` and return whether any changed.

    Cells are collected as bitmaps, which total at most an eighth of the lookup table's size.
    """
    cells = counters.selectExpr("explode(cells) AS cell")
    bitmap_expr = f"bitmap_construct_agg(cell % {_BITMAP_CELLS})"
    changed = False
    for page, bitmap in aggregate(
        cells, [f"cell DIV {_BITMAP_CELLS}"], bitmap_expr
    ).collect():
        is_set = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(
            bool
        )
        frequent_cells = page * _BITMAP_CELLS + np.flatnonzero(is_set)
        new_cells = frequent_cells[frequent_since[frequent_cells] == _NEVER]
        frequent_since[new_cells], changed = step, changed or len(new_cells) > 0
    return changed


def _resolve_phrase_text(
    counters: DataFrame, blocks: DataFrame, scanner: _ScanStep
) -> DataFrame:
    """Recover the text of each frequent phrase from its witness block."""
    schema = arrow_schema(_PHRASE_SCHEMA)

    def extract_frequent(bucket: Columns) -> Columns:
        unpacked = _Counters(*(unpack(bucket[name]) for name in _Counters._fields))
        columns = {
            "key": unpacked.keys.view(np.int64),
            "count": unpacked.counts,
            "witness": unpacked.witnesses,
        }
        return {
            name: values[unpacked.counts >= scanner.min_count]
            for name, values in columns.items()
        }

    def decode_phrases(block_table: pa.Table, frequent_keys: pa.Table) -> pa.Table:
        if not len(frequent_keys):
            return schema.empty_table()
        (block,) = block_table.to_pylist()
        tokens, phrase_tables = _Tokens(block), []
        vocabulary = pa.array(unpack(block["vocabulary"]).tobytes().split(b" "))
        positions = np.arange(len(tokens.keys))
        keys = tokens.keys
        for length in range(1, scanner.max_words + 1):
            if length > 1:
                _, positions, keys = tokens.extend(
                    positions, keys, np.ones(len(keys), bool), length
                )
            row_indices = pc.index_in(
                keys.view(np.int64), frequent_keys["key"].combine_chunks()
            )
            matched_rows, first_matches = np.unique(
                row_indices.drop_null(), return_index=True
            )
            starts = positions[np.flatnonzero(row_indices.is_valid())[first_matches]]
            words = (
                vocabulary.take(tokens.codes[starts + offset])
                for offset in range(length)
            )
            columns = [
                pa.array(block["langs"]).take(tokens.lang_codes[starts]),
                pc.binary_join_element_wise(*words, b" ").view(pa.string()),
                np.full(len(starts), length, np.int32),
                frequent_keys["count"].take(matched_rows),
            ]
            phrase_tables.append(pa.table(columns, schema=schema))
        return pa.concat_tables(phrase_tables)

    frequent_keys = flat_map_rows(
        counters.drop("cells"),
        extract_frequent,
        "key bigint, count bigint, witness bigint",
    )
    return (
        blocks.groupBy("block")
        .cogroup(frequent_keys.groupBy("witness"))
        .applyInArrow(decode_phrases, _PHRASE_SCHEMA)
    )


def _tokenize(docs: DataFrame, shards: int, scratch: ScratchSpace) -> StoredTable:
    """Shard documents by text hash and store their tokens as ``_PHRASE_BLOCK_SCHEMA`` rows."""
    block_bytes = BLOCK_BYTES.get(docs.sparkSession)
    schema = arrow_schema(_PHRASE_BLOCK_SCHEMA)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = defaultdict(list)
        for batch in batches:
            for shard in range(shards):
                shard_batch = batch.filter(pc.equal(batch["shard"], shard))
                for chunk in chunk_slices(
                    shard_batch["text"], min(block_bytes, _CHUNK_BYTES)
                ):
                    pending[shard].append(_split_into_words(shard_batch[chunk]))
                    if (
                        sum(part["word"].nbytes for part in pending[shard])
                        >= 1.5 * block_bytes
                    ):
                        yield pa.record_batch(
                            _build_block(shard, pending.pop(shard)), schema=schema
                        )
        yield from (
            pa.record_batch(_build_block(*item), schema=schema)
            for item in pending.items()
        )
        return_memory()

    texts = docs.selectExpr(
        f"int(pmod(xxhash64(text), {shards})) AS shard",
        f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}') AS lang",
        "text",
    )
    blocks = texts.mapInArrow(encode_blocks, _PHRASE_BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    word_count_expr = (
        "coalesce(sum(aggregate(lang_words, 0L, (total, n) -> total + n)), 0) AS words"
    )
    return scratch.store(blocks, word_count_expr, partition_by="shard")


def _split_into_words(docs: pa.RecordBatch) -> pa.Table:
    """Return one row per ``word`` with its ``lang`` and a ``joined`` flag.

    ``joined`` is true if the next word is in the same text, with no phrase delimiter in between.
    """
    data, text_starts = text_bytes(pc.ascii_lower(docs["text"]))
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \t")], byte_classes[list(PHRASE_DELIMITERS)] = 1, 2
    byte_classes = byte_classes.take(data)
    boundaries = np.flatnonzero(np.diff(byte_classes == 0, prepend=False))
    starts = boundaries[0::2]
    sizes = boundaries[1::2] - boundaries[0::2]
    buffers = [np.append(0, sizes.cumsum()).astype(np.int32), data[byte_classes == 0]]
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )

    doc_offsets = np.searchsorted(starts, text_starts)
    continues_segment = np.ones(len(starts) + 1, bool)
    continues_segment[np.searchsorted(starts, np.flatnonzero(byte_classes == 2))] = (
        False
    )
    continues_segment[doc_offsets] = continues_segment[-1] = False
    doc_indices = np.repeat(
        np.arange(len(docs)), np.diff(doc_offsets, append=len(starts))
    )
    langs = docs["lang"].dictionary_encode().take(doc_indices)
    return pa.table({"word": words, "lang": langs, "joined": continues_segment[1:]})


def _build_block(shard: int, parts: list[pa.Table]) -> Columns:
    tokens = pa.concat_tables(parts).unify_dictionaries()
    words, langs, joined = (column.combine_chunks() for column in tokens.columns)
    words = words.dictionary_encode()
    lang_codes = langs.indices.to_numpy()
    arrays = {
        "vocabulary": text_bytes(words.dictionary.view(pa.string()))[0],
        "codes": words.indices.to_numpy(),
        "lang_codes": lang_codes,
        "joined": joined.to_numpy(zero_copy_only=False),
    }
    words_per_lang = np.bincount(lang_codes, minlength=len(langs.dictionary))
    header = {
        "shard": [shard],
        "langs": [langs.dictionary.to_pylist()],
        "lang_words": [words_per_lang],
    }
    return header | {name: [compress_array(values)] for name, values in arrays.items()}
