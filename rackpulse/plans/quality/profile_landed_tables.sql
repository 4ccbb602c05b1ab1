WITH landed AS (
    SELECT 'cpu_pct' AS of_metric, ts, server_id, cpu_pct::DOUBLE AS v FROM cpu_readings
    UNION ALL SELECT 'mem_pct', ts, server_id, mem_pct FROM mem_readings
    UNION ALL SELECT 'net_in', ts, server_id, net_in FROM net_readings
    UNION ALL SELECT 'net_out', ts, server_id, net_out FROM net_readings
    UNION ALL SELECT 'disk_io', ts, server_id, disk_io FROM disk_readings
)
SELECT metric, count(of_metric) AS total_rows,
       total_rows - count(*) FILTER (regexp_full_match(ts, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'))
           AS bad_ts,
       total_rows - count(nullif(server_id, '')) AS no_server,
       count(DISTINCT nullif(server_id, '')) AS servers,
       total_rows - count(v) AS null_values,
       count(*) FILTER (NOT isfinite(v)) AS non_finite,
       count(*) FILTER (isfinite(v) AND (v < 0 OR (metric LIKE '%pct' AND v > 100))) AS out_of_range,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM (SELECT unnest(['cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io']) AS metric)
LEFT JOIN landed ON of_metric = metric
GROUP BY metric
