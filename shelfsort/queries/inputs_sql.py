"""DuckDB SQL for the :mod:`shelfsort.queries.inputs` queries, plus shared key derivation."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"


def strip_whitespace_sql(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def keyed_table_sql(table: str) -> str:
    """Build a subquery that adds the ``category_key`` column to ``table``."""
    return f"(SELECT *, coalesce({strip_whitespace_sql('category_name')}, 'nan') AS category_key FROM {table})"


UNIQUE_KEYS_SQL = f"""
SELECT category_key, count(*) AS n_rows
FROM {keyed_table_sql("category_rows")}
WHERE category_key <> ''
GROUP BY category_key
"""

INPUT_QUALITY_SQL = f"""
SELECT
    retailer,
    count(*) AS n_rows,
    count(*) - count(DISTINCT row_id) AS repeated_rows,
    count(*) FILTER (category_name IS NULL) AS null_names,
    count(*) FILTER (category_key = '') AS blank_names,
    count(*) FILTER (category_key <> '' AND category_key <> category_name) AS padded_names,
    count(*) FILTER (regexp_matches(category_key, '[^[:ascii:]]')) AS non_ascii_names,
    count(DISTINCT category_key) FILTER (category_key <> '') AS n_keys,
    max(length(category_key))::INTEGER AS longest_key
FROM {keyed_table_sql("category_rows")}
GROUP BY retailer
"""
