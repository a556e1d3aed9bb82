"""DuckDB SQL for the :mod:`shelfsort.queries.rules` queries.

Every keyword is tested against every key. This brute-force approach keeps the SQL simple and is
adequate for validation.
"""

from __future__ import annotations

from shelfsort.queries.evaluation_sql import TRUTH_BY_KEY_SQL
from shelfsort.queries.inputs_sql import UNIQUE_KEYS_SQL


def rule_ctes_sql(keys_sql: str, dictionary: str = "core") -> str:
    """Build a WITH clause that scores the keys from ``keys_sql``, with one CTE per step.

    DuckDB drops the combining dot when lowercasing a dotted capital I (code point 304), so that
    character is replaced explicitly.
    """
    return f"""
WITH normal AS (
    SELECT
        category_key,
        trim(regexp_replace(
            lower(replace(category_key, chr(304), 'i ')), '[^a-z0-9&/+.-]+', ' ', 'g')) AS text,
        if(text = '', 0, len(string_split(text, ' ')))::INTEGER AS n_tokens
    FROM ({keys_sql})
),
exclusions AS (
    SELECT
        category_key,
        CASE
            WHEN upper(category_key) IN ('TOTAL MARKET', 'TOTAL', 'MISC', 'OTHERS')
                THEN 'negative_term'
            WHEN regexp_matches(text, '(^|[^a-z0-9])(pet|animal)s?($|[^a-z0-9])')
                THEN 'strong_other_pattern'
        END AS reason,
        if(reason = 'negative_term', 0.95, 0.93)::DOUBLE AS confidence
    FROM normal
    WHERE reason IS NOT NULL
),
scored_labels(label, label_pos) AS (
    VALUES ('Food', 1), ('Drinks', 2), ('Home Care', 3), ('Personal Care', 4)
),
occurrences AS MATERIALIZED (
    SELECT category_key, text, keyword_id, label, label_pos, keyword
    FROM taxonomy_keywords
    JOIN scored_labels USING (label)
    JOIN normal ON contains(text, lower(keyword))
    WHERE dictionary = '{dictionary}' AND keyword <> ''
),
hits AS (
    SELECT *, if(contains(keyword, ' '), 2, 1)::DOUBLE AS weight
    FROM occurrences
    WHERE regexp_matches(
        text,
        '(^|[^a-z0-9])' || regexp_escape(lower(keyword))
            || if(lower(keyword) LIKE '%s', '', '(s|es)?') || '($|[^a-z0-9])')
),
weights AS (
    SELECT category_key, text, label, label_pos, coalesce(sum(weight), 0) AS total
    FROM (FROM normal JOIN scored_labels ON true)
    LEFT JOIN hits USING (category_key, text, label, label_pos)
    GROUP BY ALL
),
scores AS (
    SELECT category_key, label, label_pos, CASE
        WHEN reason IS NOT NULL THEN 0
        WHEN label = 'Food' THEN total * if(contains(text, 'pet'), 0.5, 1)
        WHEN label = 'Drinks' THEN total
            + if(regexp_matches(text, 'drink|beverage'), 0.6, 0)
            + if(contains(text, 'rtd'), 0.8, 0)
            + if(regexp_matches(text, 'juice|tea|coffe|hot chocolate'), 0.55, 0)
            + if(contains(text, 'milk') AND regexp_matches(text, 'drink|beverage'), 0.8, 0)
        WHEN label = 'Personal Care' THEN total
            + if(regexp_matches(text, 'hair|nail|face|skin|incontinence|shav|deodor'), 0.7, 0)
        ELSE total END AS score
    FROM weights LEFT JOIN exclusions USING (category_key)
),
ranks AS (
    SELECT
        category_key,
        first(label ORDER BY score DESC, label_pos) AS winner,
        max(score) AS best,
        best - list(score ORDER BY score DESC)[2] AS margin
    FROM scores
    GROUP BY category_key
),
terms AS (
    SELECT
        category_key,
        string_agg(label || ':' || keyword, '; ' ORDER BY label_pos, keyword_id) AS listed
    FROM hits
    GROUP BY category_key
),
votes AS (
    SELECT
        category_key,
        if(best > 0, winner, 'Other') AS rule_label,
        CASE
            WHEN reason IS NOT NULL THEN confidence
            WHEN best <= 0 THEN 0.2
            ELSE printf('%.4f', least(
                0.45 + least(0.3, best / 8) + least(0.24, margin / 5),
                if(n_tokens = 1 AND best <= 1, 0.62, 0.99)))::DOUBLE
        END AS rule_confidence,
        coalesce(reason, listed, '') AS rule_terms
    FROM normal
    JOIN ranks USING (category_key)
    LEFT JOIN exclusions USING (category_key)
    LEFT JOIN terms USING (category_key)
)
"""


_RULE_CTES_SQL = rule_ctes_sql(UNIQUE_KEYS_SQL)

NORMAL_TEXT_SQL = (
    f"{_RULE_CTES_SQL} SELECT category_key, text AS normal_text, n_tokens FROM normal"
)

EXCLUSIONS_SQL = f"{_RULE_CTES_SQL} SELECT * FROM exclusions"

KEYWORD_HITS_SQL = f"{_RULE_CTES_SQL} SELECT category_key, keyword_id, label, keyword, weight FROM hits"

RULE_SCORES_SQL = f"{_RULE_CTES_SQL} SELECT category_key, label, score FROM scores"

RULE_VOTES_SQL = f"{_RULE_CTES_SQL} SELECT * FROM votes"

LARGE_DICTIONARY_VOTES_SQL = (
    f"{rule_ctes_sql(UNIQUE_KEYS_SQL, 'large')} SELECT * FROM votes"
)

KEYWORD_REPORT_SQL = f"""
WITH reach AS (
    SELECT
        keyword_id,
        count(*) AS n_keys,
        sum(n_rows)::BIGINT AS n_rows,
        count(*) FILTER (key_hits = 1) AS n_sole_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY category_key) AS key_hits FROM ({KEYWORD_HITS_SQL}))
    JOIN ({UNIQUE_KEYS_SQL}) USING (category_key)
    GROUP BY keyword_id
),
checked AS (
    SELECT keyword_id, count(*) AS n_labelled_keys, avg((label = true_label)::INTEGER) AS share
    FROM ({rule_ctes_sql(TRUTH_BY_KEY_SQL)} SELECT * FROM hits)
    JOIN ({TRUTH_BY_KEY_SQL}) USING (category_key)
    GROUP BY keyword_id
)
SELECT
    keyword_id,
    label,
    keyword,
    coalesce(n_keys, 0) AS n_keys,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_sole_keys, 0) AS n_sole_keys,
    coalesce(n_labelled_keys, 0) AS n_labelled_keys,
    share AS hit_precision
FROM taxonomy_keywords LEFT JOIN reach USING (keyword_id) LEFT JOIN checked USING (keyword_id)
WHERE dictionary = 'core'
"""

KEYWORD_SUGGESTIONS_SQL = f"""
{rule_ctes_sql(TRUTH_BY_KEY_SQL)},
words AS (
    SELECT true_label, unnest(list_distinct(regexp_extract_all(text, '[a-z]{{3,}}'))) AS word
    FROM ({TRUTH_BY_KEY_SQL}) JOIN normal USING (category_key) JOIN votes USING (category_key)
    WHERE rule_label = 'Other' AND rule_confidence = 0.2
)
SELECT word, arg_max(true_label, n) AS label, sum(n)::BIGINT AS n_keys, max(n) AS n_agreeing
FROM (SELECT word, true_label, count(*) AS n FROM words GROUP BY ALL)
GROUP BY word
HAVING n_keys >= 3 AND 5 * n_agreeing >= 4 * n_keys AND label <> 'Other'
"""
