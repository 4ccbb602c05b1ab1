SELECT server_id, window_start, max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
       max_net_in IS NOT NULL AND max_disk_io IS NOT NULL
           AND (max_net_in > 4149.79 OR max_disk_io > 1925.47) AS alerting,
       date_trunc('hour', max(greatest(net_time, disk_time))) AS last_run
FROM net_disk_message_pairs
GROUP BY server_id, window_start
