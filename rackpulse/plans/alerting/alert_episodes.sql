SELECT server_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 30 SECOND AS episode_end,
       alert, count(*) AS windows, max(max_net_in) AS peak_net_in, max(max_disk_io) AS peak_disk_io
FROM (
    SELECT *, epoch(window_start) - 10 * row_number() OVER (PARTITION BY server_id, alert ORDER BY window_start) AS run
    FROM net_disk_windows
    WHERE alert <> ''
)
GROUP BY server_id, alert, run
