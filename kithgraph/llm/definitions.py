"""DuckDB reference implementations of the corpus queries expressible in SQL, for validation on small datasets."""

NEAR_DUPLICATE_TEXTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT s.doc_id, other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.size >= 85 * (a.size + b.size - s.size)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(origin) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""
