"""Rule and semantic scorers for table-backed taxonomies of any size.

Each key is joined only with the entries and n-grams that it contains, and scored only for the
labels that those reference. All other labels implicitly score 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfsort.functions.sql import aggregate, quoted_column_names
from shelfsort.functions.text import normalize_text
from shelfsort.operators.corpus import DOC_ID_COL, Corpus, count_ngrams
from shelfsort.operators.keys import KEY
from shelfsort.operators.keywords import build_keyword_terms
from shelfsort.operators.lookup import Lookup, measured, with_group_totals
from shelfsort.operators.maxscore import LabelIndex
from shelfsort.operators.ordering import top_n_per_group
from shelfsort.operators.rules import vote_from_scores
from shelfsort.operators.terms import SUBSTRINGS, WHOLE_WORDS, find_terms
from shelfsort.operators.tfidf import (
    TERM_WEIGHT,
    compute_document_frequencies,
    smoothed_idf_expr,
)
from shelfsort.session import materialize, run_concurrently
from shelfsort.taxonomy import TaxonomyTables


def with_rule_vote_from_tables(
    keys_df: DataFrame, taxonomy: TaxonomyTables
) -> DataFrame:
    """Add the three ``rule_*`` columns to a DataFrame of distinct keys.

    Rules of unknown kinds, entries with unknown labels, and null or empty terms are ignored.
    """
    corpus = Corpus.of(keys_df)
    labels_df = taxonomy.labels.select("label", "label_pos")
    keyword_terms_df = build_keyword_terms(taxonomy.keywords.join(labels_df, "label"))
    exclusion_expr = "struct(rule_id, kind AS reason, amount AS confidence) AS hit"
    rule_terms_df = taxonomy.rules.selectExpr(
        "kind", exclusion_expr, "explode(any_of) AS term"
    )
    n_labels, keyword_hits_df, stop_word_hits_df, adjustments_df = run_concurrently(
        keys_df.sparkSession,
        [
            labels_df.count,
            lambda: find_terms(corpus, keyword_terms_df, WHOLE_WORDS),
            lambda: find_terms(
                corpus, rule_terms_df.filter("kind = 'stop_word'"), WHOLE_WORDS
            ),
            lambda: _match_score_adjustments(
                corpus, taxonomy.rules.join(labels_df, "label")
            ),
        ],
    )
    stop_names_df = aggregate(
        rule_terms_df.filter("kind = 'stop_name' AND term <> ''"),
        ["term AS _name"],
        "min(hit) AS _by_name",
    )
    match_dfs = [
        keyword_hits_df,
        stop_word_hits_df.selectExpr(DOC_ID_COL, "hits[0] AS _by_word"),
        adjustments_df,
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, DOC_ID_COL, "left"), match_dfs, corpus.documents
    )
    evidence_df = (
        joined_df.selectExpr("*", f"lower({KEY}) AS _name")
        .join(stop_names_df, "_name", "left")
        .selectExpr(
            *quoted_column_names(corpus.keys),
            f"{normalize_text(KEY)} AS normal_text",
            "least(_by_name, _by_word) AS exclusion",
            "coalesce(hits, array()) AS hits",
            "coalesce(changes, array()) AS changes",
        )
    )
    label_exprs = (
        f"transform({column}, e -> (e.label_pos, e.label))"
        for column in ("hits", "changes")
    )
    base_score_expr = "aggregate(hits, 0D, (total, e) -> total + if(e.label = own.label, e.weight, 0D))"
    adjustment_expr = """CASE WHEN e.label <> own.label THEN score
        WHEN e.kind = 'add' THEN score + e.amount ELSE score * e.amount END"""
    scores_expr = f"transform(_labels, own -> aggregate(changes, {base_score_expr}, (score, e) -> {adjustment_expr}))"
    zero_padding_expr = f"array_repeat(0D, if(size(_labels) < {n_labels}, 1, 0))"
    scored_df = evidence_df.selectExpr(
        "*", f"sort_array(array_union({', '.join(label_exprs)})) AS _labels"
    ).selectExpr("*", f"concat({scores_expr}, {zero_padding_expr}) AS scores")
    return vote_from_scores(
        scored_df, "_labels.label", quoted_column_names(corpus.keys)
    )


def find_nearest_prototypes(
    keys_df: DataFrame, taxonomy: TaxonomyTables, count: int
) -> DataFrame:
    """Return the top ``count`` labels by cosine similarity for each distinct key.

    Only labels with a similarity above 0 are included. ``place`` is the rank, starting at 1.
    """
    corpus = Corpus.of(keys_df)
    numbered_labels_df = taxonomy.labels.selectExpr(
        "*", "monotonically_increasing_id() AS label_no"
    )
    label_lookup = Lookup.store(numbered_labels_df, ["label_no"])
    similarities_df = build_prototype_index(
        corpus, label_lookup, taxonomy.keywords
    ).best(corpus, count)
    candidates_df = similarities_df.join(
        measured(label_lookup.table.drop("definition")), "label_no"
    )
    nearest_df = top_n_per_group(
        candidates_df, DOC_ID_COL, "similarity DESC, label_pos, label", count
    )
    return nearest_df.join(corpus.documents, DOC_ID_COL).select(
        KEY, "place", "label", "similarity"
    )


def build_prototype_index(
    corpus: Corpus, label_lookup: Lookup, keywords_df: DataFrame
) -> LabelIndex:
    """Index each ``label_no``'s TF-IDF prototype, fitting IDF on all prototypes and corpus keys."""
    prototype_ngrams_df = materialize(
        _count_prototype_ngrams(label_lookup.table, keywords_df)
    )
    doc_freqs_df = compute_document_frequencies(corpus).unionByName(
        prototype_ngrams_df.selectExpr("gram", "1L AS df")
    )
    idf_expr = smoothed_idf_expr(corpus.size + label_lookup.totals["rows"], "sum(df)")
    idf_df = materialize(
        aggregate(doc_freqs_df, ["gram"], "sum(df) AS df", f"{idf_expr} AS idf")
    )

    tfidf_df = prototype_ngrams_df.join(idf_df, "gram").selectExpr(
        "*", f"{TERM_WEIGHT} * idf AS raw"
    )
    # Decimal sums do not depend on task order, so identical prototypes tie exactly.
    l2_norm_expr = "sqrt(sum(CAST(raw * raw AS decimal(38, 18)))) AS length"
    postings_df = with_group_totals(tfidf_df, "label_no", l2_norm_expr).selectExpr(
        "*", "raw / length AS loading"
    )
    return LabelIndex.of(idf_df, postings_df)


def _match_score_adjustments(corpus: Corpus, rules_df: DataFrame) -> DataFrame:
    """Return the score adjustments that match each ``_doc``, as an ordered ``changes`` array."""
    fields = "rule_id, label_pos, label, kind, amount, coalesce(max_also > '', false) AS needs_both"
    terms_df = (
        rules_df.filter("kind IN ('add', 'multiply')")
        .selectExpr("*", "array_max(also_any_of) AS max_also")
        .selectExpr("*", "posexplode(array(any_of, also_any_of)) AS (list_no, listed)")
        .selectExpr(f"struct({fields}, list_no) AS hit", "explode(listed) AS term")
    )
    # A rule's also_any_of hit immediately follows its any_of hit.
    is_rule_satisfied = "e.list_no = 0 AND (NOT e.needs_both OR get(hits, at + 1).rule_id <=> e.rule_id)"
    hits_df = find_terms(corpus, terms_df, SUBSTRINGS)
    return hits_df.selectExpr(
        DOC_ID_COL, f"filter(hits, (e, at) -> {is_rule_satisfied}) AS changes"
    )


def _count_prototype_ngrams(labels_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
    """Compute each n-gram's term frequency ``tf`` over a label's definition and keywords.

    N-grams never span words, so the counts from the separate texts can be summed.
    """
    texts_df = labels_df.selectExpr("label_no", f"definition AS {KEY}").unionByName(
        keywords_df.join(labels_df, "label").selectExpr("label_no", f"keyword AS {KEY}")
    )
    return aggregate(
        count_ngrams(texts_df, "label_no"), ["label_no", "gram"], "sum(tf) AS tf"
    )
