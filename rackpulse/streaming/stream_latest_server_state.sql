SELECT server_id, metric, t AS event_time, latest_value
FROM message_readings UNPIVOT (latest_value FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io))
QUALIFY row_number() OVER (PARTITION BY server_id, metric ORDER BY t DESC, broker_time DESC, latest_value DESC) = 1
