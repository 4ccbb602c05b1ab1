WITH RECURSIVE slots AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) AS slot_start, avg(cpu_pct) AS slot_mean,
           row_number() OVER (PARTITION BY server_id ORDER BY slot_start) AS n
    FROM cpu
    WHERE isfinite(cpu_pct)
    GROUP BY 1, 2
),
walk AS (
    SELECT *, slot_mean AS smoothed FROM slots WHERE n = 1
    UNION ALL
    SELECT s.*, 0.2 * s.slot_mean + 0.8 * smoothed
    FROM walk JOIN slots s ON s.server_id = walk.server_id AND s.n = walk.n + 1
)
SELECT * EXCLUDE (n), smoothed - 83.45 > 1e-9 AS alerting FROM walk
