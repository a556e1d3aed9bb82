"""Equivalent DuckDB SQL for the batch assignment in :mod:`shelfsort.queries.annotation`."""

from shelfsort.queries.rules_sql import RULE_VOTES_SQL

ANNOTATION_BATCHES_SQL = f"""
SELECT category_key, place // 30 AS batch_no, (place % 30 + 1)::INTEGER AS item_index
FROM (
    SELECT category_key, row_number() OVER (ORDER BY category_key) - 1 AS place
    FROM ({RULE_VOTES_SQL})
    WHERE rule_confidence < 0.62 OR rule_label = 'Other'
)
"""
