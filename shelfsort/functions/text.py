"""Text expressions for key generation, normalization for rule matching, and character n-grams.

Every function takes and returns Spark SQL expression strings, which run entirely in the JVM.
"""

from __future__ import annotations

import functools
import itertools
import re
import unicodedata
from collections.abc import Iterable

from shelfsort.functions.sql import literal

MISSING_NAME_KEY = "nan"
NGRAM_SIZES = (3, 4, 5)

# All Unicode whitespace plus the separators U+001C to U+001F; U+3000 is the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A decimal number with optional sign and exponent.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace from ``text``.

    Most values start and end with visible ASCII, so a fast path skips the much slower ``btrim``.
    """
    is_trimmed = f"ascii({text}) BETWEEN 33 AND 126 AND ascii(right({text}, 1)) BETWEEN 33 AND 126"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def name_to_key(name: str, missing: str = MISSING_NAME_KEY) -> str:
    """Convert a name of any type to a trimmed string key, using ``missing`` for null."""
    return f"coalesce({strip(f'string({name})')}, {literal(missing)})"


def is_decimal(text: str) -> str:
    """Check whether all of ``text`` is a decimal number."""
    return f"({text} RLIKE {literal(_DECIMAL_PATTERN)})"


def normalize_text(text: str) -> str:
    """Lowercase ``text``, replace runs outside ``a-z0-9&/+.-`` with a single space, and trim."""
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9&/+.-]+', ' '))"


def token_count(normalized_text: str) -> str:
    """Count the space-separated tokens in ``normalized_text``."""
    return f"if({normalized_text} = '', 0, size(split({normalized_text}, ' ')))"


def content_words(text: str) -> str:
    """Extract the distinct runs of three or more letters ``a-z`` from the lowercased ``text``."""
    return f"array_distinct(regexp_extract_all(lower({text}), '[a-z]{{3,}}', 0))"


def has_substring(text: str, terms: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``terms``, even inside a word."""
    conditions = [f"contains({text}, {literal(term)})" for term in terms]
    return f"({' OR '.join(conditions) or 'false'})"


def has_word(normalized_text: str, terms: Iterable[str]) -> str:
    """Check whether ``normalized_text`` has any of ``terms`` with no adjacent letter or digit."""
    alternation = "|".join(map(re.escape, terms))
    pattern = f"(?<![a-z0-9])(?:{alternation})(?![a-z0-9])"
    return f"({normalized_text} RLIKE {literal(pattern)})" if alternation else "false"


def fold_case_and_accents(text: str) -> str:
    """Lowercase and NFKD-decompose ``text``, drop combining marks, and map whitespace to spaces.

    Decomposition uses the ICU library bundled with Spark and is skipped for printable ASCII.
    """
    decomposed = (
        f"java_method('com.ibm.icu.text.Normalizer', 'decompose', lower({text}), true)"
    )
    unaccented = (
        f"regexp_replace({decomposed}, {literal(_combining_marks_pattern())}, '')"
    )
    normalized = f"regexp_replace({unaccented}, {literal(f'[{WHITE_SPACE}]')}, ' ')"
    return f"if({text} RLIKE '[^ -~]', {normalized}, lower({text}))"


def spelling_key(text: str) -> str:
    """Build a match key for ``text`` that ignores case, accents, whitespace and punctuation."""
    return f"regexp_replace({fold_case_and_accents(text)}, '[^a-z0-9]+', '')"


def fold_and_pad(text: str) -> str:
    """Fold case and accents in ``text`` and pad it with a space on each side."""
    return f"concat(' ', {fold_case_and_accents(text)}, ' ')"


def char_ngrams(text: str, sizes: Iterable[int] = NGRAM_SIZES) -> str:
    """Extract all character n-grams, including duplicates, from :func:`fold_and_pad` output.

    An n-gram may start or end with a space but has none inside, so it never spans two words.
    """
    patterns = (f"(?s)(?=(.{'[^ ]' * (size - 2)}.))." for size in sizes)
    ngram_exprs = (
        f"regexp_extract_all({text}, {literal(pattern)}, 1)" for pattern in patterns
    )
    return f"concat({', '.join(ngram_exprs)})"


@functools.cache
def _combining_marks_pattern() -> str:
    """Build a regex for characters with a non-zero combining class (all in planes 0 and 1)."""
    marks = [code for code in range(0x20000) if unicodedata.combining(chr(code))]
    ranges = []
    for _, run in itertools.groupby(enumerate(marks), lambda item: item[1] - item[0]):
        codes = [code for _, code in run]
        ranges.append(f"{chr(codes[0])}-{chr(codes[-1])}")
    return f"(?![ -~])[{''.join(ranges)}]"
