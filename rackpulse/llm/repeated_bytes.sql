-- Per document, the bytes that lie in 50 of an earlier document, and a digest of the others.
-- Bytes are written as two hexadecimal digits each.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS octets FROM documents
),
placed_bytes AS (
    SELECT doc_id, unnest(range(len(octets))) AS place, unnest(octets) AS octet FROM texts
),
strings AS (
    SELECT *, string_agg(octet, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS digits
    FROM placed_bytes
),
judged AS (
    SELECT doc_id, place, octet,
        length(digits) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY digits) AS is_repeat
    FROM strings
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (along ROWS 49 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(octet) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
