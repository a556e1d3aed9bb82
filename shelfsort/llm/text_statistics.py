"""Counts that describe the surface of a text, computed for a batch of texts at a time."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsort.llm.words import (
    combine_fingerprints,
    distinct,
    word_byte_mask,
    chunk_slices,
    return_memory,
    fingerprint_words,
    text_bytes,
    window_starts,
    window_fingerprints,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# The characters that each of three statistics counts.
_COUNTED_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_non_letters": string.digits + string.punctuation,
}

_CHUNK_BYTES = 1 << 20


def text_statistics(text: Column, repeat_window: int) -> Column:
    """A struct of the ``STATISTICS`` of ``text``, all 0 if it is null.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words in
    any ``repeat_window`` consecutive words that the text has more than once.
    """

    def measure(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_statistics(texts[part], repeat_window)
            for part in chunk_slices(texts, _CHUNK_BYTES)
        ]
        columns = [
            np.concatenate([part[name] for part in parts]) for name in STATISTICS
        ]
        return_memory()
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return F.arrow_udf(measure, ", ".join(f"{name} bigint" for name in STATISTICS))(
        text
    )


def _compute_statistics(texts: pa.Array, repeat_window: int) -> dict[str, np.ndarray]:
    data, starts = text_bytes(texts)
    words, n_words = fingerprint_words(data, starts)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, starts, dtype=np.int64)

    def is_among(characters: str) -> np.ndarray:
        table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(data.tobytes().translate(table), np.uint8)

    n_lines, distinct_lines = _count_lines(texts)
    return {
        "n_words": n_words,
        "word_chars": count(word_byte_mask(data) & (data & 0xC0 != 0x80)),
        "n_dup_lines": n_lines - distinct_lines,
        "n_repeat_words": _count_repeated_words(words, n_words, repeat_window),
        "n_lines": n_lines,
        **{
            name: count(is_among(characters))
            for name, characters in _COUNTED_CHARS.items()
        },
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many lines with a word each text has, and how many different ones."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(split.flatten(), r"[^\x20\x09-\x0D]")
    owners = pc.list_parent_indices(split).filter(has_word).to_numpy()
    lines = split.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct = np.unique(owners << 32 | lines) >> 32
    return np.bincount(owners, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> np.ndarray:
    starts, owners = window_starts(n_words, width)
    _, places = distinct(
        combine_fingerprints(
            window_fingerprints(words, width)[starts], owners.view(np.uint64)
        )
    )
    repeated = np.bincount(places).take(places) > 1
    newly_covered = np.diff(starts[repeated], prepend=-width).clip(max=width)
    return np.bincount(owners[repeated], newly_covered, len(n_words)).astype(np.int64)
