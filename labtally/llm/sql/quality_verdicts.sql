WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, concat_ws(' ', word_1, word_2, word_3, word_4, word_5) AS phrase
    FROM (${word_runs})
    WHERE word_5 IS NOT NULL
), repeated_windows AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated_windows)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, content, line,
           regexp_extract_all(
               regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+'
           ) AS normal_words
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
        FROM texts
    )
    WHERE len(normal_words) > 0
), judged_lines AS (
    SELECT doc_id, line, len(normal_words) AS n_words,
           count(DISTINCT content) OVER (PARTITION BY source, normal_words)
               > greatest(3, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS removed
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS removed_lines,
           sum(n_words) FILTER (removed) AS removed_words
    FROM judged_lines
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, 0) AS n_removed_lines,
           coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.3 * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM measures
