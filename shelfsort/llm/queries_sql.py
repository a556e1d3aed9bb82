"""DuckDB SQL reference queries that define the expected output of selected corpus jobs."""

from shelfsort.llm.decontamination import UNSPACED_SCRIPTS

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SPACED_TEXT_SQL = (
    rf"regexp_replace(lower(coalesce(text, '')), '[{UNSPACED_SCRIPTS}]', ' \0 ', 'g')"
)
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all({_SPACED_TEXT_SQL}, '[\pL\pM\pN]+')"

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
marked AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 2, 1)
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, count(*) AS component_size
FROM reached
GROUP BY doc_id
"""

BENCHMARK_LEAKS_SQL = f"""
WITH texts AS (
    SELECT doc_id, ' ' || array_to_string({_NORMALIZED_WORDS_SQL}, ' ') || ' ' AS plain FROM documents
),
items AS (SELECT DISTINCT item_id, text, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
shingles AS (
    SELECT DISTINCT item_id, text, len(words) < 5 AS is_short,
        ' ' || array_to_string(words[place : place + 4], ' ') || ' ' AS shingle
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM items)
    WHERE place <= greatest(len(words) - 4, 1)
),
sets AS (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size FROM shingles),
leaks AS (
    SELECT doc_id, is_short, if(is_short, NULL, item_id) AS long_item,
        if(is_short, NULL, count(*) / size) AS containment
    FROM texts JOIN sets ON contains(plain, shingle)
    GROUP BY doc_id, item_id, text, size, is_short
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(long_item ORDER BY containment DESC, long_item NULLS FIRST) AS item_id,
    max(containment) AS containment, count(*) FILTER (is_short) AS n_short_items
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        '<P>' || substr(whole, 1, low) AS prefix,
        '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
        WHEN 'spm' THEN suffix || prefix || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, regexp_extract_all(part, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS part
        FROM documents)
),
placed AS (
    SELECT piece, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces
),
ahead AS (
    SELECT lang, [word, lead(word) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run] AS next
    FROM placed
    WINDOW run AS (PARTITION BY piece ORDER BY place)
),
counts AS (
    SELECT lang, next[1 : size] AS words, count(*) AS f
    FROM ahead, (VALUES (1), (2), (3), (4)) AS sizes(size)
    WHERE next[size] IS NOT NULL
    GROUP BY ALL
    HAVING f >= 30
),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1 : k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 : 4]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase <> scored.phrase AND 100 * longer.f >= 80 * a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000
"""
