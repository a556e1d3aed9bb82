"""DuckDB SQL for the final tables of the rule-based jobs in :mod:`shelfsort.queries.streams`."""

from shelfsort.queries.evaluation_sql import canonical_label_sql, accuracy_gate_sql
from shelfsort.queries.inputs_sql import keyed_table_sql
from shelfsort.queries.rules_sql import RULE_VOTES_SQL, rule_ctes_sql

KEY_REGISTRY_SQL = f"""
SELECT
    category_key,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    first(retailer ORDER BY received_at, row_id) AS first_retailer,
    count(*) AS n_rows,
    bool_or(rule_confidence < 0.62 OR rule_label = 'Other') AS is_candidate
FROM {keyed_table_sql("category_rows")} JOIN ({RULE_VOTES_SQL}) USING (category_key)
GROUP BY category_key
"""

DAILY_LABEL_COUNTS_SQL = f"""
SELECT
    recorded_at::DATE AS event_day,
    rule_label,
    count(*) AS n_rows,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
    count(*) FILTER (received_at > recorded_at + INTERVAL 48 HOURS) AS late_rows
FROM (SELECT DISTINCT * FROM {keyed_table_sql("category_rows")}) JOIN ({RULE_VOTES_SQL}) USING (category_key)
WHERE recorded_at IS NOT NULL
GROUP BY event_day, rule_label
"""

_LABELLED_KEYS_SQL = f"""
    SELECT DISTINCT category_key FROM {keyed_table_sql("labelled_categories")} WHERE category_key <> ''"""

_MONTHLY_PAIRS_SQL = f"""
    {rule_ctes_sql(_LABELLED_KEYS_SQL)}
    SELECT
        date_trunc('month', labelled_at)::DATE AS month_start,
        {canonical_label_sql("true_super_category")} AS truth,
        rule_label AS predicted
    FROM {keyed_table_sql("labelled_categories")} LEFT JOIN votes USING (category_key)"""

MONTHLY_ACCURACY_SQL = accuracy_gate_sql(_MONTHLY_PAIRS_SQL, "month_start")
