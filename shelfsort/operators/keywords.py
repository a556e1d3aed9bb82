"""Whole-word keyword matching, for dictionaries of any size.

A keyword matches if it occurs in the normalized text with no adjacent letter or digit. Unless it
ends in ``s``, it also matches with an ``s`` or ``es`` suffix. Small dictionaries are inlined and
tested against each key. Large ones are joined with the keys' phrases, at a cost that does not grow
with dictionary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from shelfsort.functions.sql import literal, records_literal, unpack
from shelfsort.functions.text import normalize_text
from shelfsort.operators.corpus import Corpus
from shelfsort.operators.keys import KEY
from shelfsort.operators.terms import WHOLE_WORDS, delimit_separators, find_terms
from shelfsort.session import create_literal_df
from shelfsort.taxonomy import Taxonomy

MAX_INLINE_KEYWORDS = 500
DICTIONARY_SCHEMA = "keyword_id bigint, label string, keyword string"


def with_keyword_hits(
    keys_df: DataFrame, taxonomy: Taxonomy, dictionary_df: DataFrame | None = None
) -> DataFrame:
    """Add ``normal_text`` and ``hits``, the distinct dictionary entries that match each key.

    ``hits`` holds structs of ``label_pos`` (zero-based), ``keyword_id``, ``label``, ``keyword`` and
    ``weight``, in that order. If given, ``dictionary_df`` must have the columns of
    ``DICTIONARY_SCHEMA`` and overrides the taxonomy's keywords.
    """
    dictionary_df = taxonomy.keyword_table if dictionary_df is None else dictionary_df
    if dictionary_df is None:
        entries = [
            asdict(entry)
            for entry in taxonomy.keywords
            if entry.label in taxonomy.labels
        ]
        if len(entries) <= MAX_INLINE_KEYWORDS or keys_df.isStreaming:
            return _match_keywords_inline(keys_df, entries, taxonomy.labels)
        dictionary_df = create_literal_df(
            keys_df.sparkSession, entries, DICTIONARY_SCHEMA
        )
    return _match_keywords_by_join(keys_df, dictionary_df, taxonomy.labels)


def build_keyword_terms(entries_df: DataFrame) -> DataFrame:
    """Expand entries with a ``label_pos`` into one row per search ``term``, with its ``hit``."""
    return entries_df.selectExpr("struct(*) AS e", "lower(keyword) AS stem").selectExpr(
        f"{_hit_struct_expr('e', 'e.label_pos')} AS hit",
        f"explode(if(stem = '', NULL, {_plural_forms_expr('stem')})) AS term",
    )


def _match_keywords_inline(
    keys_df: DataFrame, entries: list[dict], labels: Sequence[str]
) -> DataFrame:
    """Match each key against the entries that share a first character with one of its words.

    The entries are inlined as a literal indexed by first character, and a cheap substring check
    runs before the whole-word check.
    """
    entries_by_initial: list[list[dict]] = [[] for _ in range(128)]
    for entry in entries:
        if (stem := entry["keyword"].lower()) and stem.isascii():
            entries_by_initial[ord(stem[0])].append(entry | {"stem": stem})
    index = records_literal(
        ({"entries": bucket} for bucket in entries_by_initial),
        f"entries array<struct<{DICTIONARY_SCHEMA}, stem string>>",
    )
    initials = "array_distinct(regexp_extract_all(normal_text, '(?<![a-z0-9]).', 0))"
    delimited_exprs = (
        f"'|' || {delimit_separators(text)} || '|'" for text in ("normal_text", "form")
    )
    is_whole_word = f"contains({', '.join(delimited_exprs)})"
    is_hit = f"contains(normal_text, e.stem) AND exists({_plural_forms_expr('e.stem')}, form -> {is_whole_word})"
    matches_expr = (
        f"transform({initials}, c -> filter({index}[ascii(c)].entries, e -> {is_hit}))"
    )
    hit_expr = _hit_struct_expr("e", _label_index_expr("e.label", labels))
    hits_expr = f"sort_array(transform(flatten({matches_expr}), e -> {hit_expr}))"
    return _with_normal_text(keys_df).selectExpr(
        "*", unpack(f"struct({hits_expr})", "hits")
    )


def _match_keywords_by_join(
    keys_df: DataFrame, dictionary_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    entries_df = dictionary_df.selectExpr("keyword_id", "label", "keyword")
    indexed_df = entries_df.selectExpr(
        "*", f"{_label_index_expr('label', labels)} AS label_pos"
    )
    corpus = Corpus.of(keys_df)
    hits_df = find_terms(
        corpus, build_keyword_terms(indexed_df.filter("label_pos >= 0")), WHOLE_WORDS
    )
    joined_df = _with_normal_text(corpus.join(hits_df))
    return joined_df.selectExpr("* EXCEPT (hits)", "coalesce(hits, array()) AS hits")


def _with_normal_text(keys_df: DataFrame) -> DataFrame:
    return keys_df.selectExpr("*", f"{normalize_text(KEY)} AS normal_text")


def _label_index_expr(label: str, labels: Sequence[str]) -> str:
    return f"array_position({literal(labels)}, {label}) - 1"


def _plural_forms_expr(stem: str) -> str:
    return f"if(endswith({stem}, 's'), array({stem}), array({stem}, {stem} || 's', {stem} || 'es'))"


def _hit_struct_expr(entry: str, label_pos: str) -> str:
    """Build the hit struct for ``entry``. Phrases get twice the weight of single words."""
    return f"""struct(
        {label_pos} AS label_pos,
        {entry}.keyword_id AS keyword_id,
        {entry}.label AS label,
        {entry}.keyword AS keyword,
        if(contains({entry}.keyword, ' '), 2D, 1D) AS weight)"""
