WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM (${lowered_texts})
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word_1, word_2, word_3, word_4) AS shingle
    FROM (${word_runs})
    WHERE word_4 IS NOT NULL OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
