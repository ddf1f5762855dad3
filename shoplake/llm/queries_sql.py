"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used by the tests."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# DuckDB has no CRC-32, so this query reads each ``doc_id``'s ``held_out`` flag from a precomputed ``folds`` table.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_TOKENS_SQL}, ' end ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT n + 0.1 * (v + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0),
worded AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM passages NATURAL JOIN windows),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""
