SELECT server_id, window_start, row_number() OVER (PARTITION BY server_id ORDER BY window_start) AS window_rank,
       count(*) AS pairs,
       avg(cpu_pct) FILTER (isfinite(cpu_pct)) AS avg_cpu, avg(mem_pct) FILTER (isfinite(mem_pct)) AS avg_mem
FROM cpu_mem_pairs
GROUP BY server_id, window_start
QUALIFY window_start >= date_trunc('second', min(min(t)) OVER (PARTITION BY server_id))
