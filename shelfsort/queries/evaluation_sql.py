"""DuckDB SQL for the :mod:`shelfsort.queries.evaluation` queries that need no classifier."""

from __future__ import annotations

from shelfsort.queries.inputs_sql import keyed_table_sql, strip_whitespace_sql

_LABELS = "['Food', 'Drinks', 'Home Care', 'Personal Care', 'Other']"


def canonical_label_sql(label: str) -> str:
    """Build an expression that maps a free-text ``label`` to its canonical super-category."""
    normalized = f"lower({strip_whitespace_sql(label)})"
    return f"""CASE
        WHEN {normalized} = 'food' THEN 'Food'
        WHEN {normalized} IN ('drink', 'drinks') THEN 'Drinks'
        WHEN {normalized} IN ('home care', 'homecare') THEN 'Home Care'
        WHEN {normalized} IN ('personal care', 'personalcare') THEN 'Personal Care'
        WHEN {label} IS NOT NULL THEN 'Other' END"""


def accuracy_gate_sql(pairs_sql: str, group_col: str) -> str:
    """Build SQL for metrics per ``group_col`` from a query with ``truth`` and ``predicted``."""
    return f"""
SELECT
    {group_col},
    sum(support)::BIGINT AS samples,
    coalesce(sum(n_correct) / nullif(sum(support), 0), 0) AS accuracy,
    coalesce(avg(2 * n_correct / nullif(support + n_predicted, 0)), 0) AS f1_macro,
    accuracy >= 0.9 AS target_met
FROM ({_label_counts_sql(pairs_sql, f"{group_col},")})
WHERE {group_col} IS NOT NULL
GROUP BY {group_col}
"""


def _label_counts_sql(pairs_sql: str, group_cols: str = "") -> str:
    return f"""
    SELECT
        {group_cols} label,
        count(*) FILTER (truth = label AND predicted IS NOT NULL) AS support,
        count(*) FILTER (predicted = label AND truth IS NOT NULL) AS n_predicted,
        count(*) FILTER (truth = label AND predicted = label) AS n_correct
    FROM (SELECT unnest({_LABELS}) AS label) LEFT JOIN ({pairs_sql}) ON true
    GROUP BY {group_cols} label"""


_CLAIMED_PAIRS_SQL = f"""
    SELECT
        retailer,
        {canonical_label_sql("true_super_category")} AS truth,
        {canonical_label_sql("claimed_super_category")} AS predicted
    FROM labelled_categories"""

ACCURACY_GATE_SQL = accuracy_gate_sql(_CLAIMED_PAIRS_SQL, "retailer")

PER_LABEL_SCORES_SQL = f"""
SELECT
    *,
    coalesce(n_correct / nullif(n_predicted, 0), 0) AS label_precision,
    coalesce(n_correct / nullif(support, 0), 0) AS label_recall,
    coalesce(2 * n_correct / nullif(support + n_predicted, 0), 0) AS f1
FROM ({_label_counts_sql(_CLAIMED_PAIRS_SQL)})
"""

CLAIMED_LABEL_SCORES_SQL = f"""
SELECT
    sum(support)::BIGINT AS samples,
    coalesce(sum(n_correct) / nullif(sum(support), 0), 0) AS accuracy,
    coalesce(avg(f1) FILTER (support + n_predicted > 0), 0) AS f1_macro,
    max(support) FILTER (label = 'Food') AS support_food,
    max(support) FILTER (label = 'Drinks') AS support_drinks,
    max(support) FILTER (label = 'Home Care') AS support_home_care,
    max(support) FILTER (label = 'Personal Care') AS support_personal_care,
    max(support) FILTER (label = 'Other') AS support_other
FROM ({PER_LABEL_SCORES_SQL})
"""

TRUTH_BY_KEY_SQL = f"""
SELECT
    category_key,
    first(label ORDER BY votes DESC, list_position({_LABELS}, label)) AS true_label,
    sum(votes)::BIGINT AS n_votes,
    max(votes) AS n_agreeing,
    count(*)::INTEGER AS n_labels
FROM (
    SELECT
        category_key,
        {canonical_label_sql("true_super_category")} AS label,
        count(DISTINCT example_id) AS votes
    FROM {keyed_table_sql("labelled_categories")}
    WHERE category_key <> '' AND true_super_category IS NOT NULL
    GROUP BY ALL
)
GROUP BY category_key
"""
