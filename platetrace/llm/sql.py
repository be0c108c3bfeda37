"""DuckDB reference queries for testing the operators that can be expressed in plain SQL.

Each input table is read from a view of the same name.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), tails AS (
    SELECT is_item, id, start, total, list(word) OVER (
        PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS tail
    FROM (
        SELECT number, is_item, id, len(words) AS total, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM split
    )
), windows AS (
    SELECT is_item, id, size, start, array_to_string(tail[:size], ' ') AS passage
    FROM tails, sizes
    WHERE len(tail) >= size AND (NOT is_item OR size = least(total, 13))
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id,
        unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own JOIN windows item USING (passage)
    WHERE item.is_item AND NOT own.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(own) AS line, generate_subscripts(own, 1) AS number
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS own FROM documents)
    )
), boilerplate AS (
    SELECT content, true AS shared FROM lines
    WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
), articles AS (
    SELECT doc_id, list(content ORDER BY number) FILTER (shared) AS passage
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
    HAVING sum(length(line)) FILTER (shared) >= greatest(100, 0.9 * sum(length(line)))
), marked AS (
    SELECT *, shared IS NOT NULL
        AND doc_id NOT IN (SELECT min(doc_id) FROM articles GROUP BY passage) AS cut
    FROM lines LEFT JOIN boilerplate USING (content)
)
SELECT doc_id,
    if(bool_and(cut), '', string_agg(line, chr(10) ORDER BY number) FILTER (NOT cut)) AS text,
    count(*) FILTER (cut) AS n_removed_lines
FROM marked
GROUP BY doc_id
"""
