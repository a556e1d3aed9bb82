"""Exact top-k label retrieval for each key with MaxScore pruning (Turtle and Flood, 1995).

A common n-gram occurs in most label prototypes but has a high weight in few. Each posting list is
therefore split into a short head of the highest weights and a tail, whose maximum weight
(``ceiling``) gives an upper bound on its score contribution:

1. Scoring the heads alone gives each key a lower bound (``floor``) on its top-k scores.
2. The longest tails are pruned while the sum of their upper bounds stays well below that lower
   bound. A label that occurs only in pruned tails cannot reach the top k and is never scored.
3. The few candidates that could still reach the top k are rescored against the pruned tails.

Scores are summed as integers, so the bounds are exact and identical prototypes tie exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, literal
from shelfsort.operators.corpus import DOC_ID_COL, Corpus
from shelfsort.operators.lookup import Lookup
from shelfsort.operators.ordering import top_n_per_group
from shelfsort.operators.tfidf import TERM_WEIGHT
from shelfsort.session import materialize
from shelfsort.tuning import HEAD_LABELS

# The integer score that represents a cosine similarity of 1.
_FIXED_POINT_SCALE = literal(2.0**52)

# The sum of the pruned upper bounds stays below the lower bound divided by this factor. With a
# tighter margin, rescoring the extra candidates would cost more than the pruning saves.
_ROUNDING_MARGIN = 2

_SCORE = f"bigint(weight * {{}} * {_FIXED_POINT_SCALE})".format
_PRUNING_PRIORITY = f"struct(try_divide({_SCORE('ceiling')}, tail_size) AS price, gram)"


@dataclass(frozen=True)
class LabelIndex:
    """An inverted index, keyed by n-gram, over the unit vectors of any number of labels.

    Attributes:
        grams: Each n-gram's ``idf``, ``head`` and ``tail`` postings, ``tail_size`` and ``ceiling``.
    """

    grams: Lookup

    @classmethod
    def of(cls, vocabulary_df: DataFrame, postings_df: DataFrame) -> LabelIndex:
        """Index (``gram``, ``label_no``, ``loading``) postings with each ``df`` and ``idf``."""
        head_size = HEAD_LABELS.get(vocabulary_df.sparkSession)
        sorted_postings_expr = (
            "sort_array(collect_list(struct(loading, label_no)), false) AS labels"
        )
        posting_lists_df = vocabulary_df.join(
            aggregate(postings_df, ["gram"], sorted_postings_expr), "gram", "left"
        )
        index_df = posting_lists_df.selectExpr(
            *vocabulary_df.columns,
            f"slice(labels, 1, {head_size}) AS head",
            f"slice(labels, {head_size + 1}, array_size(labels)) AS tail",
            "array_size(tail) AS tail_size",
            "get(tail, 0).loading AS ceiling",
        )
        return cls(Lookup.store(index_df, ["gram"], "df", ["count(ceiling) AS tails"]))

    def best(self, corpus: Corpus, top_k: int) -> DataFrame:
        """Return ``similarity`` by ``_doc`` and ``label_no`` for at least the ``top_k`` labels.

        Labels tied for last place are included. Labels with no shared n-gram are excluded.
        """
        scores_df, pruned_df = self.partial_scores(corpus, top_k)
        if pruned_df is not None:
            scores_df = self._completed(scores_df, pruned_df, top_k)
        return scores_df.selectExpr(
            DOC_ID_COL,
            "label_no",
            f"least(1D, score / {_FIXED_POINT_SCALE}) AS similarity",
        )

    def partial_scores(
        self, corpus: Corpus, top_k: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return each candidate pair's partial ``score`` and the terms pruned per ``_doc``."""
        ngrams_df = self.grams.attach(
            corpus.grams(DOC_ID_COL), "idf", "tail_size", "ceiling"
        )
        norm_expr = f"sqrt(sum(raw * raw) OVER (PARTITION BY {DOC_ID_COL}))"
        terms_df = ngrams_df.selectExpr("*", f"{TERM_WEIGHT} * idf AS raw").selectExpr(
            DOC_ID_COL, "gram", "tail_size", "ceiling", f"raw / {norm_expr} AS weight"
        )
        head_scores_df = _sum_label_scores(self.grams.attach(terms_df, "head"), "head")
        if not self.grams.totals["tails"]:
            return head_scores_df, None
        thresholds_df = top_n_per_group(
            head_scores_df, DOC_ID_COL, "score DESC", top_k
        ).filter(f"place = {top_k}")
        pruned_df = materialize(
            _select_pruned_terms(
                terms_df, thresholds_df.selectExpr(DOC_ID_COL, "score AS floor")
            )
        )
        with_cutoff_df = terms_df.join(
            pruned_df.select(DOC_ID_COL, "last").hint("shuffle_hash"),
            DOC_ID_COL,
            "left",
        )
        postings_expr = (
            f"if(tail_size = 0 OR {_PRUNING_PRIORITY} <= last, head, head || tail)"
        )
        return (
            _sum_label_scores(
                self.grams.attach(with_cutoff_df, "head", "tail"), postings_expr
            ),
            pruned_df,
        )

    def _completed(
        self, partial_scores_df: DataFrame, pruned_df: DataFrame, top_k: int
    ) -> DataFrame:
        """Compute full scores for the candidate labels that can still reach the top k."""
        threshold_expr = f"""nth_value(score, {top_k}) OVER (PARTITION BY {DOC_ID_COL} ORDER BY score DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS floor"""
        candidates_df = (
            partial_scores_df.selectExpr("*", threshold_expr)
            .join(pruned_df.hint("shuffle_hash"), DOC_ID_COL, "left")
            .filter("score + coalesce(slack, 0) >= coalesce(floor, 0)")
            .selectExpr(DOC_ID_COL, "label_no", "score", "inline_outer(skipped)")
        )
        tail_postings_df = self.grams.table.selectExpr("gram", "inline(tail)")
        joined_df = Lookup.store(tail_postings_df, ["gram", "label_no"]).attach(
            candidates_df, "loading"
        )
        full_score_expr = f"max(score) + coalesce(sum({_SCORE('loading')}), 0) AS score"
        return aggregate(joined_df, [DOC_ID_COL, "label_no"], full_score_expr)


def _sum_label_scores(terms_df: DataFrame, postings_expr: str) -> DataFrame:
    postings_df = terms_df.selectExpr(DOC_ID_COL, "weight", f"inline({postings_expr})")
    return aggregate(
        postings_df, [DOC_ID_COL, "label_no"], f"sum({_SCORE('loading')}) AS score"
    )


def _select_pruned_terms(terms_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Select the terms whose tails can be pruned for each ``_doc``.

    ``skipped`` lists the terms, ``last`` is the pruning priority of the last one, and ``slack`` is
    the sum of their upper bounds.
    """
    slack_expr = f"sum({_SCORE('ceiling')}) OVER (PARTITION BY {DOC_ID_COL} ORDER BY {_PRUNING_PRIORITY}) AS slack"
    prunable_df = terms_df.filter("tail_size > 0").selectExpr("*", slack_expr)
    return aggregate(
        prunable_df.join(thresholds_df.hint("shuffle_hash"), DOC_ID_COL).filter(
            f"slack < floor DIV {_ROUNDING_MARGIN}"
        ),
        [DOC_ID_COL],
        "collect_list(struct(gram, weight)) AS skipped",
        f"array_max(collect_list({_PRUNING_PRIORITY})) AS last",
        "max(slack) AS slack",
    )
