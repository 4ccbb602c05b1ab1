SELECT server_id, window_start, date_diff('second', anchor, window_start) // 10 + 1 AS window_no,
       count(*) AS readings, max(disk_io) FILTER (isfinite(disk_io)) AS max_disk_io
FROM (
    SELECT *, date_trunc('second', min(t) OVER (PARTITION BY server_id)) AS anchor,
           time_bucket(INTERVAL 10 SECOND, t, anchor) - back AS window_start
    FROM disk, steps_back
)
WHERE window_start >= anchor
GROUP BY server_id, anchor, window_start
