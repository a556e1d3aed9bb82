"""Block storage for a tokenized corpus, with about a million word fingerprints per block.

One row per word would make every shuffle several times larger than the text. A block is instead a
single row that stores many documents as compressed arrays, at about three bytes per word.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsort.llm.scratch import ScratchSpace, StoredTable
from shelfsort.llm.words import (
    chunk_slices,
    return_memory,
    fingerprint_words,
    text_bytes,
)
from shelfsort.tuning import Size

Columns = dict[str, Any]

# Target bytes of text per block. Documents are never split across blocks.
BLOCK_BYTES = Size("spark.shelfsort.llm.blockBytes", 8 << 20)

BLOCK_SCHEMA = (
    "n_words bigint, doc_ids array<bigint>, text_hashes binary, offsets binary, lengths binary, "
    "vocabulary binary, codes binary"
)

# Tokenizing uses 20x the text size in memory, so each block is tokenized in chunks.
_CHUNK_BYTES = 1 << 19

_PACKED_COLUMNS = ("text_hashes", "offsets", "lengths", "vocabulary", "codes")

# Array header: dtype, row count and column count (-1 for a 1-D array).
_HEADER_FORMAT = "<cqh"

# Replaces the dtype in the header of a dictionary-encoded array. The row count field then holds
# the dictionary size in bytes, and the codes follow the dictionary.
_DICT_ENCODED_MARKER = b"#"


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded batch of passages. Initially, each passage is a whole document.

    Attributes:
        doc_ids: Document id of each passage.
        text_hashes: Hash of that document's text.
        offsets: Word offset of each passage within its document.
        lengths: Word count of each passage.
        vocabulary: Distinct word fingerprints.
        codes: Concatenated words of all passages, as indices into the vocabulary.
    """

    doc_ids: pa.Array
    text_hashes: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def from_row(cls, row: Columns) -> Block:
        """Decode a row of ``BLOCK_SCHEMA``."""
        return cls(
            pa.array(row["doc_ids"], pa.int64()),
            *(unpack(row[name]) for name in _PACKED_COLUMNS),
        )

    @cached_property
    def words(self) -> np.ndarray:
        """The fingerprint of every word."""
        return self.vocabulary.take(self.codes)

    def to_columns(self) -> Columns:
        """Encode as one row of ``BLOCK_SCHEMA``."""
        compressed = {
            name: [compress_array(getattr(self, name))] for name in _PACKED_COLUMNS
        }
        return {
            "n_words": [len(self.codes)],
            "doc_ids": [self.doc_ids.to_pylist()],
        } | compressed


def encode_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode word fingerprints into the vocabulary and codes of a :class:`Block`."""
    encoded = pa.array(words).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def tokenize(docs: DataFrame, scratch: ScratchSpace, lower: bool) -> StoredTable:
    """Tokenize ``docs`` and store the words as blocks, lowercasing A-Z if ``lower`` is set."""
    block_bytes = BLOCK_BYTES.get(docs.sparkSession)
    schema = arrow_schema(BLOCK_SCHEMA)

    def tokenize_chunk(batch: pa.RecordBatch) -> tuple:
        doc_ids, hashes, texts = batch.columns
        words, lengths = fingerprint_words(
            *text_bytes(pc.ascii_lower(texts) if lower else texts)
        )
        return pa.concat_arrays([doc_ids]), hashes.to_numpy().copy(), lengths, words

    def build_block(chunks: list[tuple]) -> pa.RecordBatch:
        doc_ids, *arrays = zip(*chunks)
        hashes, lengths, words = map(np.concatenate, arrays)
        offsets = np.zeros_like(lengths)
        block = Block(
            pa.concat_arrays(doc_ids), hashes, offsets, lengths, *encode_words(words)
        )
        return pa.record_batch(block.to_columns(), schema=schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for chunk_slice in chunk_slices(
                batch["text"], min(block_bytes, _CHUNK_BYTES)
            ):
                chunks.append(tokenize_chunk(batch[chunk_slice]))
                if (
                    buffered_bytes := buffered_bytes + batch[chunk_slice].nbytes
                ) >= block_bytes:
                    yield build_block(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield build_block(chunks)
        return_memory()

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    return store_blocks(texts_df.mapInArrow(encode_partition, BLOCK_SCHEMA), scratch)


def store_blocks(blocks_df: DataFrame, scratch: ScratchSpace) -> StoredTable:
    """Assign ids to ``BLOCK_SCHEMA`` rows and store them with ``words`` and ``passages`` totals."""
    return scratch.store(
        blocks_df.selectExpr("monotonically_increasing_id() AS block", "*"),
        "coalesce(sum(n_words), 0) AS words",
        "coalesce(sum(array_size(doc_ids)), 0) AS passages",
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[Columns], Columns], schema: str
) -> DataFrame:
    """Flat-map each large row of ``df`` with ``func``, which returns rows in columnar form."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield pa.record_batch(
                    func(batch.slice(index, 1).to_pylist()[0]), schema=output_schema
                )
        return_memory()

    return df.mapInArrow(map_partition, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def compress_array(array: np.ndarray) -> bytes:
    """Compress a 1-D or 2-D array with zstd after a byte shuffle (grouping by significance).

    Doubles are dictionary-encoded first, because their bytes look random even when values repeat.
    """
    if array.dtype == np.float64:
        dictionary, codes = encode_words(array.ravel().view(np.uint64))
        dictionary_bytes = compress_array(dictionary)
        code_bytes = compress_array(codes.reshape(array.shape))
        return (
            struct.pack(_HEADER_FORMAT, _DICT_ENCODED_MARKER, len(dictionary_bytes), 0)
            + dictionary_bytes
            + code_bytes
        )
    n_rows = len(array)
    n_cols = array.shape[1] if array.ndim == 2 else -1
    raw = array.ravel().view(np.uint8).reshape(n_rows, abs(n_cols) * array.itemsize)
    header = struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), n_rows, n_cols)
    return header + pa.compress(raw.T.flatten(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an array produced by :func:`compress_array`."""
    type_code, n_rows, n_cols = struct.unpack_from(_HEADER_FORMAT, packed)
    if type_code == _DICT_ENCODED_MARKER:
        payload = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
        return unpack(payload[:n_rows]).view(np.float64).take(unpack(payload[n_rows:]))
    dtype = np.dtype(type_code.decode())
    raw = np.empty((n_rows, abs(n_cols) * dtype.itemsize), np.uint8)
    byte_planes = pa.decompress(
        memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :], raw.size, "zstd"
    )
    for index, plane in enumerate(
        np.frombuffer(byte_planes, np.uint8).reshape(raw.shape[::-1])
    ):
        raw[:, index] = plane
    flat = raw.ravel().view(dtype)
    return flat if n_cols < 0 else flat.reshape(n_rows, n_cols)
