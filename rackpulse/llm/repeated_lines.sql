-- Every document without the lines that also occur earlier, and the blank ones in repeated runs.
WITH texts AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS parts FROM documents
),
placed_lines AS (
    SELECT doc_id, unnest(range(len(parts))) AS place, unnest(parts) AS line FROM texts
),
filled AS (
    SELECT * FROM placed_lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
ahead AS (
    SELECT doc_id, place, list(line) OVER three AS run, list(place) OVER three AS places
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeats AS (
    SELECT doc_id, range(place, places[n_lines] + 1) AS spanned
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS n_lines FROM ahead)
    QUALIFY row_number() OVER (PARTITION BY run[:n_lines] ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(spanned) AS place, true AS is_removed FROM repeats
),
rests AS (
    SELECT doc_id,
        count(is_removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') AS rest
    FROM placed_lines LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, rest AS text
FROM texts LEFT JOIN rests USING (doc_id)
