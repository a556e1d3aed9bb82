"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

Each text is split into prefix, middle and suffix, and the middle is moved to the end so that a
left-to-right model learns infilling. Every UTF-8 byte is classified by the largest unit that ends
at it. A wavelet matrix over those classes counts a text's units and locates the split offsets.
The Python UDF returns only counts and offsets; Spark generates the random draws and rearranges the
text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.sql import literal, unpack
from shelfsort.llm.columns import unnest_input, nest_input
from shelfsort.llm.wavelet import WaveletMatrix
from shelfsort.llm.words import word_byte_mask, chunk_slices, text_bytes

# Byte classes. Class 0 is a non-final byte of a character. Ending a unit also ends smaller units.
UNITS = {"character": 1, "word": 2, "line": 3}

_CLASS_BITS = 2
_CHUNK_BYTES = 1 << 21
_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start each segment. None may contain another, or overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(tokens, 2)
        )
        proper_suffixes = tuple(
            token[i:] for token in tokens for i in range(1, len(token))
        )
        if is_nested or any(token.startswith(proper_suffixes) for token in tokens):
            raise ValueError(
                f"The sentinels {tokens} overlap, so texts could not be restored."
            )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "character",
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply document-level FIM to about ``percent`` of the texts, using two random split points.

    Four 32-bit draws from the SHA-256 of ``seed:doc_id`` determine both split points, whether a
    text is transformed, and its segment order. Results are therefore deterministic across task
    retries and duplicate rows. A null id is hashed as an empty string. Equal split points give an
    empty middle. Texts that are null, empty or contain a sentinel are not transformed, and a null
    text is output as an empty string.

    Args:
        docs: DataFrame with ``doc_id`` and a nullable ``text``.
        percent: The probability, in percent, that a text is transformed.
        suffix_first_percent: The probability, in percent, that a transformed text is suffix-first.
        unit: Where splits are allowed: after any ``character`` (a code point), after a ``word`` and
            its trailing whitespace, or after a ``line``. Both ends of a text are always allowed.
        seed: The random seed; use a different one for each epoch.
        sentinels: The tokens that mark the start of each segment.

    Returns:
        ``docs`` with these columns added, replacing any of the same name: ``n_units``; ``form``,
        which is ``plain``, ``psm`` or ``spm`` depending on the segment order; ``prefix_chars`` and
        ``middle_chars``, null if plain; and the ``output`` text.
    """
    if unit not in UNITS or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {list(UNITS)}, and percentages 0 to 100."
        )
    digest = (
        f"sha2({literal(f'{seed}:')} || coalesce(string(doc_id), ''), 256) AS digest"
    )
    draws = (f"bigint(conv(substr(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4))
    with_draws = nest_input(docs, "coalesce(text, '') AS whole", digest).selectExpr(
        "input",
        "whole",
        unpack(f"struct({', '.join(draws)})", "one", "other", "chance", "order"),
    )
    has_sentinel = " OR ".join(
        f"contains(whole, {literal(token)})" for token in astuple(sentinels)
    )
    form = f"""CASE WHEN whole = '' OR {has_sentinel} OR chance % 100 >= {percent} THEN 'plain'
        WHEN order % 100 < {suffix_first_percent} THEN 'spm' ELSE 'psm' END AS form"""
    with_splits = with_draws.select(
        "*", F.expr(form), F.inline(F.array(_split_points(UNITS[unit])))
    )

    spans = (
        "1, prefix_bytes",
        "prefix_bytes + middle_bytes + 1",
        "prefix_bytes + 1, middle_bytes",
    )
    prefix, suffix, middle = (
        f"{literal(token)} || string(substring(binary(whole), {span}))"
        for token, span in zip(astuple(sentinels), spans)
    )
    return unnest_input(
        with_splits,
        "n_units",
        "form",
        "if(form = 'plain', NULL, prefix_chars) AS prefix_chars",
        "if(form = 'plain', NULL, middle_chars) AS middle_chars",
        f"""CASE form WHEN 'psm' THEN {prefix} || {suffix} || {middle}
            WHEN 'spm' THEN {suffix} || {prefix} || {middle} ELSE whole END AS output""",
    )


def restored_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the input text of :func:`fill_in_middle` from only ``output`` and ``form``."""
    prefix, suffix, middle = map(literal, astuple(sentinels))

    def extract_between(opening: str, closing: str) -> str:
        return f"substring_index(substring_index(output, {closing}, 1), {opening}, -1)"

    middle_text = f"substring_index(output, {middle}, -1)"
    return F.expr(f"""CASE form
        WHEN 'psm' THEN {extract_between(prefix, suffix)} || {middle_text} || {extract_between(suffix, middle)}
        WHEN 'spm' THEN {extract_between(prefix, middle)} || {middle_text} || {extract_between(suffix, prefix)}
        ELSE output END""")


def _split_points(unit: int) -> Column:
    """Build a ``_SPLIT_FIELDS`` struct from the text ``whole`` and draws ``one`` and ``other``."""

    def locate_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draws = np.array([first_draw.to_numpy(), second_draw.to_numpy()])
        splits = np.empty((len(_SPLIT_FIELDS), len(texts)), np.int64)
        for chunk in chunk_slices(texts, _CHUNK_BYTES):
            splits[:, chunk] = list(
                _compute_split_points(texts[chunk], draws[:, chunk], unit)
            )
        return pa.StructArray.from_arrays(list(splits), _SPLIT_FIELDS)

    schema = ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    return F.arrow_udf(locate_splits, schema)("whole", "one", "other")


def _compute_split_points(
    texts: pa.Array, draws: np.ndarray, unit: int
) -> Iterator[np.ndarray]:
    """Yield one array per ``_SPLIT_FIELDS`` entry, using one wavelet matrix for all ``texts``."""
    data, starts = text_bytes(texts)
    ends = starts + pc.binary_length(texts).to_numpy()
    matrix = WaveletMatrix(_classify_bytes(data, starts, ends), _CLASS_BITS)
    unit_classes = range(unit, 1 << _CLASS_BITS)
    char_classes = UNITS.values()
    n_units = matrix.count(unit_classes, starts, ends)
    split_ranks = np.sort(draws % (n_units + 1), axis=0)
    first, second = (
        matrix.select(unit_classes, starts, ends, ranks) for ranks in split_ranks
    )
    yield from (n_units, first - starts, second - first)
    yield from (
        matrix.count(char_classes, starts, first),
        matrix.count(char_classes, first, second),
    )


def _classify_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    next_bytes = np.roll(data, -1)
    classes = (next_bytes & 0xC0 != 0x80).astype(np.uint8)
    classes[~word_byte_mask(data) & word_byte_mask(next_bytes)] = UNITS["word"]
    classes[data == ord("\n")] = UNITS["line"]
    classes[ends[ends > starts] - 1] = UNITS["line"]
    return classes
