"""DuckDB reference implementations of this package's queries, where expressible in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
items AS (SELECT *, least(len(words), 5) AS width FROM texts WHERE item_id NOTNULL AND width > 0),
sought AS (
    SELECT item_id, unnest(shingles) AS shingle, len(shingles) AS size
    FROM (
        SELECT item_id, list_distinct(list_transform(range(len(words) - width + 1),
            lambda i: array_to_string(words[i + 1:i + width], ' '))) AS shingles
        FROM items)),
present AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(len(words) - width + 1),
        lambda i: array_to_string(words[i + 1:i + width], ' '))) AS shingle
    FROM texts, (SELECT DISTINCT width FROM items) WHERE doc_id NOTNULL),
leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM sought JOIN present USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id NOTNULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 2, sign(len(words)))),
        lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links USING (source))
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(source) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

WARC_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS original,
        payload_bytes >= 100 AND original < page_id AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM payloads
"""
