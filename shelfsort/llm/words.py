"""64-bit fingerprints of the words and word windows in a batch of texts, computed on executors."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into evenly sized slices of whole texts, each up to about ``max_bytes``."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        boundaries = np.unique(np.searchsorted(ends, target_offsets, "right")).tolist()
        yield from itertools.starmap(slice, itertools.pairwise(boundaries))


def return_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and their start offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets[:-1]


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def fingerprint_words(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word fingerprints and per-text word counts for :func:`text_bytes` output."""
    boundaries = np.flatnonzero(np.diff(word_byte_mask(data), prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return _hash_words(data, starts, ends - starts), word_counts


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise with an order-sensitive hash."""
    return _mix_bits(first * np.uint64(_GOLDEN) + second)


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint every full sliding window of ``width`` consecutive word hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_fingerprints(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def window_starts(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window that lies within a single text."""
    n_windows = np.maximum(lengths - width + 1, 0)
    return concat_ranges(start_offsets(lengths), n_windows), np.repeat(
        np.arange(len(lengths)), n_windows
    )


def sort_fingerprints(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``keys`` and their original indices.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. A second sort fixes the order of the few keys that tie on the remaining bits.
    """
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys - keys.min()
    packed <<= np.uint64(64 - max(int(packed.max()).bit_length(), 1))
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        exact_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys.take(exact_order), order.take(exact_order)
    return sorted_keys, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct fingerprints and the index of each of ``keys`` among them."""
    sorted_keys, order = sort_fingerprints(keys)
    is_new = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new[1:])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = is_new.cumsum(dtype=np.int32) - 1
    return sorted_keys.take(np.flatnonzero(is_new)), inverse


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to ``values`` in place."""
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorised eight-byte steps, and the rare long words individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = _mix_bits(lengths.astype(np.uint64))
    pending = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix_bits(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        digest = hashlib.blake2b(
            data[starts[idx] : starts[idx] + lengths[idx]], digest_size=8
        )
        hashes[idx] = int.from_bytes(digest.digest())
    return hashes
