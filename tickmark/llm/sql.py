"""Brute-force DuckDB reference queries for testing the corpus operations expressible in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes
    FROM split WHERE side = 'item' AND len(words) > 0
), sized AS (
    SELECT side, id, words, unnest(
        CASE side WHEN 'item' THEN [least(len(words), 10)] ELSE (SELECT sizes FROM sizes) END
    ) AS size
    FROM split WHERE len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(
        [{'first': i, 'quote': array_to_string(words[i:i + size - 1], ' ')}
         FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM sized
), hit_words AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item_id,
        unnest(range(d.first, d.first + d.size)) AS word
    FROM windows d JOIN windows i USING (quote) WHERE d.side = 'doc' AND i.side = 'item'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id WHERE side = 'doc'
"""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(
        [{'first': i, 'run': array_to_string(words[i:i + 7], ' ')}
         FOR i IN range(1, len(words) - 6)], recursive := true)
    FROM split
), twins AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS word FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
