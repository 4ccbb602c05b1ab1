WITH windows AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back + INTERVAL 30 SECOND AS window_end,
           avg(mem_pct) AS level
    FROM mem, steps_back
    WHERE isfinite(mem_pct)
    GROUP BY 1, 2
),
until_clear AS (
    SELECT *, min(window_end) FILTER (level < 70) OVER (PARTITION BY server_id ORDER BY window_end DESC) AS cleared_at
    FROM windows
),
since_raise AS (
    SELECT *, min(window_end) FILTER (level > 78.92) OVER (PARTITION BY server_id, cleared_at) AS raised_at
    FROM until_clear
)
SELECT server_id, raised_at, cleared_at, count(*) AS windows, max(level) AS peak_mean
FROM since_raise
WHERE window_end >= raised_at AND level >= 70
GROUP BY 1, 2, 3
