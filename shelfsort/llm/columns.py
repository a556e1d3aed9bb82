"""SQL expressions shared by the corpus operators, and helpers to pass input columns through."""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfsort.functions.sql import literal, quote_identifier

# A word is a run of characters other than ASCII whitespace (space, and tab to carriage return).
WORD_PATTERN = r"\S+"

# Composite key that identifies a document even if its id is null or shared with a different text.
DOC_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")


def word_count(text: str) -> str:
    """Count the words in ``text``, returning 0 for null."""
    return f"bigint(coalesce(regexp_count({text}, {literal(WORD_PATTERN)}), 0))"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_host(url: str) -> str:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return ascii_lower(
        f"coalesce(regexp_extract({url}, {_HOST_AND_PATH_PATTERN}, 1), '')"
    )


def url_path(url: str) -> str:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return f"coalesce(regexp_extract({url}, {_HOST_AND_PATH_PATTERN}, 2), '')"


def to_exact_fraction(value: float, name: str) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction, so that boundary comparisons are exact."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1.")
    return Fraction(value).limit_denominator(1_000_000)


def nest_input(df: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` and nest all columns of ``df`` in an ``input`` struct to avoid clashes."""
    return df.selectExpr("struct(*) AS input", *exprs)


def unnest_input(nested_df: DataFrame, *output_exprs: str) -> DataFrame:
    """Flatten the ``input`` struct and append ``output_exprs``, replacing same-named columns."""
    output_cols = {name.lower() for name in nested_df.selectExpr(*output_exprs).columns}
    passthrough_cols = [
        name
        for name in nested_df.schema["input"].dataType.names
        if name.lower() not in output_cols
    ]
    return nested_df.selectExpr(
        *(f"input.{quote_identifier(name)}" for name in passthrough_cols), *output_exprs
    )
