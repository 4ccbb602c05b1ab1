WITH RECURSIVE alerting AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start, max(disk_io) AS peak
    FROM disk, steps_back
    WHERE isfinite(disk_io)
    GROUP BY 1, 2
    HAVING peak > 1925.47
),
notified AS (
    SELECT server_id, min(window_start) AS sent FROM alerting GROUP BY server_id
    UNION ALL
    SELECT server_id, min(window_start)
    FROM notified JOIN alerting USING (server_id)
    WHERE window_start >= sent + INTERVAL 120 SECOND
    GROUP BY server_id
)
SELECT server_id, sent AS window_start, arg_min(peak, a.window_start) AS max_disk_io, count(*) - 1 AS suppressed
FROM notified JOIN alerting a USING (server_id)
WHERE a.window_start >= sent AND a.window_start < sent + INTERVAL 120 SECOND
GROUP BY server_id, sent
