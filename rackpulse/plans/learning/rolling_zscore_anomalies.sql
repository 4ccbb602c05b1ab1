WITH slots AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) AS slot_start, avg(cpu_pct) AS slot_mean
    FROM samples
    WHERE isfinite(cpu_pct)
    GROUP BY 1, 2
)
SELECT s.*, avg(b.slot_mean) AS baseline_mean, greatest(stddev_samp(b.slot_mean), 1) AS baseline_spread,
       (s.slot_mean - baseline_mean) / baseline_spread AS z_score
FROM slots s
JOIN slots b ON b.server_id = s.server_id
            AND b.slot_start BETWEEN s.slot_start - INTERVAL 300 SECOND AND s.slot_start - INTERVAL 10 SECOND
GROUP BY 1, 2, 3
HAVING count(*) >= 6 AND abs(z_score) - 3 > 1e-6
