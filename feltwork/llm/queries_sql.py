"""Straightforward DuckDB SQL reference implementations of corpus queries, used by tests to compute expected results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1), lambda i: array_to_string(words[i : i + 12], ' '))) AS passage
    FROM split WHERE side = 'item' AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE side = 'document'
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + width)) AS word
    FROM stretches JOIN windows USING (width, passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals ON id = totals.doc_id WHERE side = 'document'
"""

FIXED_PATTERN_SECRETS = r"""
WITH kinds(place, kind, pattern, shortest) AS (VALUES
    (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 8),
    (2, 'access', 'AKIA[A-Z0-9]+', 16),
    (3, 'hex', '[0-9a-f]{32,}', 32)
), matches AS (
    SELECT doc_id, place, kind, shortest, unnest(found) AS found, unnest(gaps) AS gap,
        generate_subscripts(found, 1) AS number
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found, regexp_split_to_array(text, pattern) AS gaps
          FROM documents JOIN kinds ON regexp_matches(text, pattern))
), spans AS (
    SELECT *, sum(length(gap) + length(found)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop,
        stop - length(found) AS start
    FROM matches WHERE found IS NOT NULL
    QUALIFY length(regexp_replace(found, '^[^:=]*[:=] *["'']?', '')) >= shortest
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""
