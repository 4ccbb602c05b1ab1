WITH host AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
           avg(cpu_pct) > 83.45 AS cpu_over, avg(mem_pct) > 78.92 AS mem_over
    FROM cpu JOIN mem USING (server_id, t), steps_back
    GROUP BY 1, 2
),
traffic AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
           max(net_in) > 4149.79 AS net_over, max(disk_io) > 1925.47 AS disk_over
    FROM net JOIN disk USING (server_id, t), steps_back
    GROUP BY 1, 2
)
SELECT server_id, window_start,
       if(mem_over IS NULL, NULL, cpu_over) AS cpu_high, if(cpu_over IS NULL, NULL, mem_over) AS mem_high,
       if(disk_over IS NULL, NULL, net_over) AS net_high, if(net_over IS NULL, NULL, disk_over) AS disk_high,
       len([flag FOR flag IN [cpu_high, mem_high, net_high, disk_high] IF flag])::INTEGER AS breaches
FROM host FULL JOIN traffic USING (server_id, window_start)
