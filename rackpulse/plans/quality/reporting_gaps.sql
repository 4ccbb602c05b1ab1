WITH intervals AS (
    SELECT server_id, lag(t) OVER (PARTITION BY server_id ORDER BY t) AS gap_start, t AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT server_id, t FROM samples)
),
usual AS (
    SELECT server_id, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM intervals
    WHERE gap_start IS NOT NULL
    GROUP BY server_id
)
SELECT * FROM intervals JOIN usual USING (server_id)
WHERE gap_seconds > 30 AND round(gap_seconds * 1e6) > 3 * round(usual_seconds * 1e6)
