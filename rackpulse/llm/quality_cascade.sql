-- Every document's text measures, and whether it passes all rules, in whatever order they run.
WITH texts AS (
    SELECT doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS filled
    FROM documents
),
phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
),
repeated_phrases AS (
    SELECT doc_id, place
    FROM phrases
    WHERE len(phrase) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated_phrases)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND n_symbols <= 0.05::DOUBLE * length(body)
        AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.3::DOUBLE * length(body)
        AND len(regexp_extract_all(body, '[0-9]')) <= 0.3::DOUBLE * length(body)
        AND 2 * n_dup_lines <= len(filled)
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
