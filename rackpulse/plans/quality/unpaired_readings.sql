SELECT metric, server_id, t AS event_time, count(*) AS copies, max(v) FILTER (isfinite(v)) AS peak,
       coalesce(peak > threshold, false) AS over_limit
FROM (
    SELECT 'cpu_pct' AS metric, server_id, t, cpu_pct AS v, 83.45 AS threshold
    FROM cpu ANTI JOIN mem USING (server_id, t)
    UNION ALL SELECT 'mem_pct', server_id, t, mem_pct, 78.92 FROM mem ANTI JOIN cpu USING (server_id, t)
    UNION ALL SELECT 'net_in', server_id, t, net_in, 4149.79 FROM net ANTI JOIN disk USING (server_id, t)
    UNION ALL SELECT 'disk_io', server_id, t, disk_io, 1925.47 FROM disk ANTI JOIN net USING (server_id, t)
)
GROUP BY metric, server_id, t, threshold
