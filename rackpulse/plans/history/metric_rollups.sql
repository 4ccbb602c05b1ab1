SELECT grain_seconds, time_bucket(to_seconds(grain_seconds), t) AS period_start, metric,
       coalesce(server_id, '') AS server_id,
       count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT *, unnest([60, 600, 3600]) AS grain_seconds FROM sample_values) s
GROUP BY grain_seconds, period_start, metric, ROLLUP (s.server_id)
