SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, count(*) AS readings,
       avg(cpu_pct) AS avg_cpu_pct, max(cpu_pct) AS max_cpu_pct,
       avg(mem_pct) AS avg_mem_pct, max(mem_pct) AS max_mem_pct,
       avg(net_in) AS avg_net_in, max(net_in) AS max_net_in,
       avg(net_out) AS avg_net_out, max(net_out) AS max_net_out,
       avg(disk_io) AS avg_disk_io, max(disk_io) AS max_disk_io
FROM (
    SELECT server_id, t,
           if(isfinite(cpu_pct), cpu_pct, NULL) AS cpu_pct, if(isfinite(mem_pct), mem_pct, NULL) AS mem_pct,
           if(isfinite(net_in), net_in, NULL) AS net_in, if(isfinite(net_out), net_out, NULL) AS net_out,
           if(isfinite(disk_io), disk_io, NULL) AS disk_io
    FROM samples
), steps_back
GROUP BY 1, 2
