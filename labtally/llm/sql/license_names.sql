WITH texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (${lowered_texts})
), mentions AS (
    SELECT doc_id, place AS first_word,
           CASE WHEN concat_ws(' ', word_1, word_2, word_3, word_4) = 'gnu general public license'
                THEN 'gpl'
                WHEN word_1 = 'apache' AND word_2 = 'license' THEN 'apache'
                WHEN word_1 = 'cc' AND word_2 = 'by' THEN 'cc-by'
                WHEN word_1 = 'mit' AND word_2 = 'license' THEN 'mit'
           END AS license
    FROM (${word_runs})
    WHERE license IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(license) AS n_base,
       min(mentions.first_word) AS first_word, max(mentions.first_word) AS last_word,
       coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
