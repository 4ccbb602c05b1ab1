-- A double's text is its shortest decimal form, which the cast to a decimal then rounds.
SELECT server_id, strftime(w.window_start, '%H:%M:%S') AS window_start,
       strftime(w.window_start + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
       coalesce(TRY_CAST(max_net_in::VARCHAR AS DECIMAL(15, 2))::DOUBLE, max_net_in) AS max_net_in,
       coalesce(TRY_CAST(max_disk_io::VARCHAR AS DECIMAL(15, 2))::DOUBLE, max_disk_io) AS max_disk_io,
       alert
FROM net_disk_windows w
WHERE window_rank BETWEEN 3 AND 722
