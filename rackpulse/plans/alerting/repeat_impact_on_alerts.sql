WITH clean AS (
    SELECT server_id, window_start, count(*) AS pairs, avg(cpu_pct) AS avg_cpu, avg(mem_pct) AS avg_mem
    FROM (SELECT DISTINCT * FROM cpu_mem_pairs)
    GROUP BY 1, 2
)
SELECT server_id, window_start, r.pairs AS raw_pairs, c.pairs AS clean_pairs,
       r.avg_cpu AS raw_avg_cpu, c.avg_cpu AS clean_avg_cpu,
       r.avg_mem AS raw_avg_mem, c.avg_mem AS clean_avg_mem,
       coalesce((r.avg_cpu > 83.45)::INTEGER + 2 * (r.avg_mem > 78.92)::INTEGER, 0)
           <> coalesce((c.avg_cpu > 83.45)::INTEGER + 2 * (c.avg_mem > 78.92)::INTEGER, 0) AS alert_changed
FROM cpu_mem_windows r JOIN clean c USING (server_id, window_start)
WHERE r.pairs <> c.pairs
