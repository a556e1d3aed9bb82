"""Join-based matching of an arbitrarily large term table against normalised key text.

Each key is tokenised into words and separators, or into characters. At each position, candidate
spans are generated only for the lengths of terms that share its prefix, then looked up. The cost
therefore scales with neither the number of terms nor the length of the longest term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate
from shelfsort.functions.text import normalize_text
from shelfsort.operators.corpus import DOC_ID_COL, Corpus
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import Lookup, measured

# Number of hash buckets for prefixes. Keeps the prefix table small for any number of terms.
_HEADS = 1 << 18


@dataclass(frozen=True)
class MatchStrategy:
    """Defines how ``text`` is tokenised into ``parts`` and where a term may start.

    Attributes:
        parts: SQL expression that tokenises the text.
        step: Stride between candidate start positions, beginning at the first token.
        heads: SQL expression for the prefixes at token ``start``. Terms are indexed by the last.
    """

    parts: str
    step: int
    heads: str


def delimit_separators(text: str) -> str:
    """Build SQL that wraps each separator in pipes, so that words and separators alternate."""
    return f"regexp_replace({text}, '[^a-z0-9]', '|$0|')"


WHOLE_WORDS = MatchStrategy(
    f"split({delimit_separators('text')}, '[|]')", 2, "array(parts[start - 1])"
)
SUBSTRINGS = MatchStrategy(
    "split(text, '')",
    1,
    "array_distinct(transform(sequence(1, 3), n -> array_join(slice(parts, start, n), '')))",
)


def find_terms(corpus: Corpus, terms: DataFrame, strategy: MatchStrategy) -> DataFrame:
    """Return each ``_doc`` containing a ``term``, with the sorted distinct ``hit`` values as ``hits``."""
    valid_terms_df = terms.filter("term RLIKE '^[a-z0-9&/+. -]+$'")
    term_lookup = Lookup.store(
        aggregate(valid_terms_df, ["term"], "collect_list(hit) AS hits"), ["term"]
    )
    matches_df = term_lookup.attach(
        generate_candidate_spans(corpus, term_lookup.table, strategy), "hits"
    )
    hits_df = matches_df.selectExpr(DOC_ID_COL, "explode(hits) AS hit")
    return aggregate(hits_df, [DOC_ID_COL], "sort_array(collect_set(hit)) AS hits")


def generate_candidate_spans(
    corpus: Corpus, terms: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    """Return the spans of each ``_doc`` that share a ``term``'s prefix hash and token count."""
    prefix_hash_expr = f"pmod(hash(beginning), {_HEADS}) AS head"
    tokens_expr = f"{strategy.parts} AS parts"
    prefixes_df = terms.selectExpr(
        "term AS text", "1 AS start", tokens_expr
    ).selectExpr(
        "size(parts) AS span", f"element_at({strategy.heads}, -1) AS beginning"
    )
    span_lengths_df = measured(
        aggregate(prefixes_df, [prefix_hash_expr], "collect_set(span) AS spans")
    )
    return (
        corpus.documents.selectExpr(DOC_ID_COL, f"{normalize_text(KEY)} AS text")
        .selectExpr(DOC_ID_COL, tokens_expr)
        .selectExpr("*", f"explode(sequence(1, size(parts), {strategy.step})) AS start")
        .selectExpr("*", f"explode({strategy.heads}) AS beginning")
        .selectExpr("*", prefix_hash_expr)
        .join(span_lengths_df, "head")
        .selectExpr("*", "explode(spans) AS span")
        .selectExpr(DOC_ID_COL, "array_join(slice(parts, start, span), '') AS term")
    )
