"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have a very low Jaccard similarity, so comparing fixed-length
signatures finds no matches. Instead, items are partitioned by size (as in Zhu et al., 2016), and
each is sketched by its smallest shingle hashes, with a sketch size set by its partition. A
document's sketch contains all its hashes up to the largest sketched hash in the partitions whose
items it could contain.

An item's sketch is larger than the number of shingles a leak may be missing, so there are no false
negatives. Candidate pairs with enough sketch overlap are verified against all shingles. The
implementation uses only Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literal
from shelfsort.llm.columns import DOC_KEY, unnest_input, nest_input, to_exact_fraction
from shelfsort.llm.scratch import ScratchSpace, store
from shelfsort.operators.lookup import measured, with_group_totals

# Unicode ranges of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)

# Case, punctuation and spacing often change when an item is pasted, so they are ignored.
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"(?:[a-z]++|[{_WORD_CHARS}&&[^{UNSPACED_SCRIPTS}]])++|[{_WORD_CHARS}]"
_WORDS_EXPR = f"regexp_extract_all(lower(text), {literal(_WORD_PATTERN)}, 0) AS words"

_ITEM_KEY = "named_struct('item_id', item_id, 'text_hash', xxhash64(text)) AS item"

# Sketches are sized so that a leak matches at least this many hashes, if the item has enough.
_MIN_VOTES = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Find document-item pairs where the document has at least ``containment`` of the item.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document.
    A shingle is ``shingle_words`` consecutive lowercased alphanumeric words. In scripts without
    spaces, each character is a word. An item shorter than one shingle must occur in full.
    Null texts, texts without words and empty tables produce no matches. Duplicate rows on either
    side count once, and null ids are preserved.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are ignored.
        benchmark: DataFrame with ``item_id`` and ``text``.

    Returns:
        ``doc_id``, ``item_id``, the exact ``containment``, and ``is_short``, which flags items
        shorter than one shingle, such as "Yes", for which a match is not evidence of a leak.
    """
    leaks = _find_leaks(docs, benchmark, shingle_words, containment)
    return leaks.select("doc.doc_id", "item.item_id", "containment", "is_short")


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Add a per-row summary of :func:`find_leaks` to ``docs``, replacing same-named columns.

    Adds ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the item with the
    highest containment, breaking ties by smallest id. The last two are null for clean rows.
    Short items are excluded from these columns and counted separately in ``n_short_items``.
    """
    leaks = _find_leaks(docs, benchmark, shingle_words, containment)
    top_match = "min(if(is_short, NULL, struct(-containment, item.item_id, containment))) AS worst"
    count_exprs = (
        "count_if(NOT is_short) AS n_items",
        "count_if(is_short) AS n_short_items",
    )
    leak_summary = measured(aggregate(leaks, ["doc"], *count_exprs, top_match))
    return unnest_input(
        nest_input(docs, f"{DOC_KEY} AS doc").join(leak_summary, "doc", "left"),
        "worst IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.item_id",
        "worst.containment",
        "coalesce(n_short_items, 0) AS n_short_items",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` matches, ignoring short items."""
    leaks = _find_leaks(docs, benchmark, shingle_words, containment)
    contaminated = measured(leaks.filter("NOT is_short").select("doc"))
    return unnest_input(
        nest_input(docs, f"{DOC_KEY} AS doc").join(contaminated, "doc", "left_anti")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, containment: float
) -> DataFrame:
    """Return the verified (``doc``, ``item``) pairs with their ``containment``."""
    if width < 1:
        raise ValueError("shingle_words must be at least 1.")
    threshold = to_exact_fraction(containment, "containment")
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(_item_shingles(benchmark, width, threshold)).frame
        item_sketches = items.filter("sketched")
        agg_exprs = ("min(needed) AS needed", "max(shingle) AS cutoff")
        partitions = aggregate(
            item_sketches, ["width", "size_limit"], *agg_exprs
        ).collect()
        widths = sorted({partition.width for partition in partitions}) or [width]

        cutoffs = (
            f"if(n_shingles >= {p.needed}, {p.cutoff}L, NULL)" for p in partitions
        )
        doc_sketches = _document_shingles(texts, widths).filter(
            f"shingle <= {_greatest(cutoffs)}"
        )
        index = measured(
            item_sketches.select("shingle", "item", "needed", "votes_needed")
        )
        hits = doc_sketches.join(index, "shingle").filter("n_shingles >= needed")
        votes = aggregate(
            hits, ["doc", "item", "votes_needed"], "count(DISTINCT shingle) AS votes"
        )
        candidates = scratch.store(
            votes.filter("votes >= votes_needed").select("doc", "item")
        ).frame

        candidate_docs = texts.join(
            measured(candidates.select("doc")), "doc", "left_semi"
        )
        matched_shingles = _document_shingles(candidate_docs, widths).join(
            measured(items.select("shingle")), "shingle", "left_semi"
        )
        shared = candidates.join(items, "item").join(
            matched_shingles.select("doc", "shingle").distinct(), ["doc", "shingle"]
        )
        overlaps = aggregate(
            shared, ["doc", "item", "size", "needed", "width"], "count(*) shared"
        )
        leaks = overlaps.filter("shared >= needed").selectExpr(
            "doc",
            "item",
            "shared / size AS containment",
            f"width < {width} AS is_short",
        )
        return store(leaks).frame


def _item_shingles(benchmark: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per ``item`` and distinct ``shingle``, flagged ``sketched`` if in the sketch.

    A leak must match ``needed`` of an item's ``size`` shingles, including ``votes_needed`` from its
    sketch. ``size_limit`` is the power-of-two upper bound on item sizes in its partition. Shingles
    shared by many items, such as a common instruction, are ranked last for the sketch, to avoid
    pairing every document that contains the phrase with all of those items.
    """
    numerator, denominator = threshold.as_integer_ratio()
    tokenized = benchmark.selectExpr(_ITEM_KEY, _WORDS_EXPR).filter("size(words) > 0")
    with_width = tokenized.selectExpr("*", f"least(size(words), {width}) AS width")
    shingles = (
        _explode_shingles(with_width, width)
        .select("item", "width", "shingle")
        .distinct()
    )
    ranked = with_group_totals(shingles, "shingle", "count(*) AS owners").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY item) AS size",
        "row_number() OVER (PARTITION BY item ORDER BY owners, shingle) AS place",
    )
    partitioned = ranked.selectExpr(
        "*",
        f"(size * {numerator} + {denominator - 1}) div {denominator} AS needed",
        "shiftleft(1L, length(bin(size - 1))) AS size_limit",
    )
    sketch_size = f"least(size, size_limit * {denominator - numerator} div {denominator} + {_MIN_VOTES})"
    return partitioned.selectExpr(
        "* EXCEPT (owners, place)",
        f"place <= {sketch_size} AS sketched",
        f"{sketch_size} - (size - needed) AS votes_needed",
    )


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return every ``shingle`` of each ``doc``, for each item shingle width in ``widths``."""
    tokenized = texts.selectExpr("doc", _WORDS_EXPR).selectExpr(
        "*", f"explode({literal(widths)}) AS width"
    )
    return _explode_shingles(tokenized, max(widths)).select(
        "doc", "n_shingles", "shingle"
    )


def _explode_shingles(tokenized: DataFrame, max_width: int) -> DataFrame:
    """Hash each window of ``width`` ``words``, using generators to stay in whole-stage codegen."""
    word_exprs = (
        f"if(width > {i}, words[start + {i}], NULL)" for i in range(max_width)
    )
    return (
        tokenized.selectExpr("*", "array_size(words) - width + 1 AS n_shingles")
        .selectExpr(
            "*",
            "explode(if(n_shingles > 0, sequence(0, n_shingles - 1), NULL)) AS start",
        )
        .selectExpr("*", f"xxhash64({', '.join(word_exprs)}) AS shingle")
    )


def _greatest(exprs: Iterable[str]) -> str:
    """Build a SQL ``greatest`` over any number of expressions; it is null if there are none."""
    return f"greatest({', '.join(['bigint(NULL)', 'NULL', *exprs])})"
