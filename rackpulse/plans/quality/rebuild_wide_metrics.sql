SELECT server_id, t AS event_time,
       (max(cpu_pct) FILTER (isfinite(cpu_pct)))::FLOAT AS cpu_pct,
       (max(mem_pct) FILTER (isfinite(mem_pct)))::FLOAT AS mem_pct,
       max(net_in) FILTER (isfinite(net_in)) AS net_in,
       max(net_out) FILTER (isfinite(net_out)) AS net_out,
       max(disk_io) FILTER (isfinite(disk_io)) AS disk_io,
       count(DISTINCT origin)::INTEGER AS topics_present
FROM usable
WHERE origin <> 'source'
GROUP BY server_id, t
