SELECT metric, date_trunc('hour', t) AS hour_start, count(*) AS records, count(DISTINCT server_id) AS servers,
       min(t) AS first_time, max(t) AS last_time, sum(v) AS value_sum
FROM (SELECT DISTINCT * FROM finite_values WHERE origin <> 'source')
GROUP BY 1, 2
