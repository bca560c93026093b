"""DuckDB reference implementations of the queries that can be expressed in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(
        [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
    ) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), positioned AS (
    SELECT number, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM worded WHERE NOT is_item
), ahead AS (
    SELECT number, start, list(word) OVER (
        PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM positioned
), phrases AS (
    SELECT number, start, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT number, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase, size)
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (number) WHERE NOT is_item
"""
