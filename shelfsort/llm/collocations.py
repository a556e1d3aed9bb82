"""Find collocations: frequent phrases whose parts rarely occur separately.

Each phrase is split at every word boundary, and each split is scored by the Dice coefficient of
its two parts. The phrase's score is the minimum over all splits, so a strong pair does not inflate
the score of a phrase that adds an unrelated word.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate
from shelfsort.llm.columns import to_exact_fraction
from shelfsort.llm.itemsets import frequent_phrases
from shelfsort.operators.keys import KEY
from shelfsort.operators.lookup import measured
from shelfsort.operators.ordering import with_sorted_position

# Fixed-point score that corresponds to a Dice coefficient of 1.
MAX_SCORE = 1_000_000

# Casts a count to a decimal wide enough to avoid overflow in multiplication.
_AS_WIDE_DECIMAL = "CAST({} AS decimal(20, 0))".format


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_share: float = 0.8,
    top: int | None = None,
    shards: int = 3,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a language.

    Texts, nulls and duplicate rows are counted as in :func:`frequent_phrases`. A phrase is dropped
    if a longer frequent phrase containing it has at least ``absorbed_share`` of its count. All
    arithmetic is exact, and ties between splits go to the earliest. The result is empty if no
    phrase qualifies.

    Returns:
        Each phrase's ``lang``, ``phrase`` and ``count``, the ``left_count``, ``right_count`` and
        ``score`` (rounded down) of its lowest-scoring split, and the language's ``lang_words``.
        If ``top`` is set, only that many phrases per language are returned, with a 1-based
        ``rank`` ordered by score descending, count descending, then phrase in byte order.
    """
    threshold = to_exact_fraction(absorbed_share, "absorbed_share")
    phrases_df, totals_df, _ = frequent_phrases(docs, min_count, max_words, shards)
    collocations_df = score_phrases(phrases_df, threshold)
    if top is not None:
        collocations_df = _rank_collocations(collocations_df, top)
    return collocations_df.join(
        measured(totals_df.withColumnRenamed("words", "lang_words")), "lang"
    )


def score_phrases(phrases_df: DataFrame, absorbed_share: Fraction) -> DataFrame:
    """Score collocations in the materialized ``phrases_df``, which must include all subphrases."""
    candidates_df = phrases_df.filter("n_words > 1")
    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrase_expr = "explode(array({}, {})) AS phrase".format(
        *_prefix_and_suffix("n_words - 1", "n_words - 1")
    )
    subphrases_df = candidates_df.selectExpr("lang", subphrase_expr, "count")
    outer_counts_df = aggregate(
        subphrases_df, ["lang", "phrase"], "max(count) AS outer_count"
    )
    numerator, denominator = absorbed_share.as_integer_ratio()
    retained_df = candidates_df.join(
        outer_counts_df.hint("merge"), ["lang", "phrase"], "left"
    ).filter(
        f"{_AS_WIDE_DECIMAL('coalesce(outer_count, 0)')} * {denominator} < {_AS_WIDE_DECIMAL('count')} * {numerator}"
    )

    phrase_cols = ["lang", "phrase", "count"]
    parts_expr = "posexplode(array({}, {})) AS (side, part)".format(
        *_prefix_and_suffix("cut", "n_words - cut")
    )
    splits_df = retained_df.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    part_counts_df = phrases_df.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    ).hint("merge")
    split_counts_df = aggregate(
        splits_df.selectExpr(*phrase_cols, "cut", parts_expr).join(
            part_counts_df, ["lang", "part"]
        ),
        [*phrase_cols, "cut"],
        "max(if(side = 0, part_count, 0)) AS left_count",
        "max(if(side = 1, part_count, 0)) AS right_count",
    )
    dice_expr = f"{_AS_WIDE_DECIMAL('count')} * {2 * MAX_SCORE} DIV ({_AS_WIDE_DECIMAL('left_count')} + right_count)"
    score_struct = f"struct({dice_expr} AS score, cut, left_count, right_count)"
    min_split_df = aggregate(
        split_counts_df, phrase_cols, f"min({score_struct}) AS cut"
    )
    return min_split_df.select(
        *phrase_cols, "cut.left_count", "cut.right_count", "cut.score"
    )


def _prefix_and_suffix(prefix_len: str, suffix_len: str) -> tuple[str, str]:
    """Return expressions for the first ``prefix_len`` and last ``suffix_len`` words of a phrase."""
    return (
        f"substring_index(phrase, ' ', {prefix_len})",
        f"substring_index(phrase, ' ', -({suffix_len}))",
    )


def _rank_collocations(collocations_df: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` phrases per language, ranking by key range so no task sorts all of them."""
    descending_keys = (
        f"lpad(hex(~{column}), 16, '0')" for column in ("score", "count")
    )
    keyed_df = collocations_df.selectExpr(
        "*", f"concat({', '.join(descending_keys)}, phrase) AS {KEY}"
    )
    top_df = with_sorted_position(keyed_df, ["lang"]).filter(f"position < {top}")
    return top_df.selectExpr(*collocations_df.columns, "position + 1 AS rank")
