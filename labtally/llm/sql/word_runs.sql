-- For each place, from 0, in the `words` of `texts`: the word there and the next four, or nulls.
SELECT doc_id, place, word AS word_1,
       lead(word, 1) OVER in_text AS word_2, lead(word, 2) OVER in_text AS word_3,
       lead(word, 3) OVER in_text AS word_4, lead(word, 4) OVER in_text AS word_5
FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
