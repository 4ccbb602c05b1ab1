WITH published AS (SELECT * FROM samples WHERE isfinite(COLUMNS('_pct|net_|disk_'))),
pairs AS (
    SELECT server_id, a.cpu_pct, b.mem_pct, a.net_in, b.disk_io,
           time_bucket(INTERVAL 10 SECOND, t, date_trunc('second', min(t) OVER ())) - back AS window_start
    FROM published a JOIN published b USING (server_id, t), steps_back
),
written AS (
    SELECT server_id, avg(cpu_pct::FLOAT) > 83.45 AS cpu_high, avg(mem_pct::FLOAT) > 78.92 AS mem_high,
           max(net_in) > 4149.79 AS net_high, max(disk_io) > 1925.47 AS disk_high
    FROM pairs
    GROUP BY server_id, window_start
    QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY window_start) BETWEEN 3 AND 722
)
SELECT job, server_id, count(*) AS windows, count(*) FILTER (a AND b) AS both_high,
       count(*) FILTER (a AND NOT b) AS first_only, count(*) FILTER (b AND NOT a) AS second_only
FROM (
    SELECT 'cpu_mem' AS job, server_id, cpu_high AS a, mem_high AS b FROM written
    UNION ALL SELECT 'net_disk', server_id, net_high, disk_high FROM written
)
GROUP BY job, server_id
