SELECT server_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
       CASE WHEN max_net_in IS NULL OR max_disk_io IS NULL THEN ''
            WHEN max_net_in > 4149.79 AND max_disk_io > 1925.47 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 4149.79 THEN 'Possible DDoS'
            WHEN max_disk_io > 1925.47 THEN 'Disk thrash suspected'
            ELSE '' END AS alert
FROM net_disk_message_pairs
WHERE least(net_time, disk_time) >= t - INTERVAL 10 MINUTE AND greatest(net_time, disk_time) <= t + INTERVAL 10 MINUTE
GROUP BY server_id, window_start
