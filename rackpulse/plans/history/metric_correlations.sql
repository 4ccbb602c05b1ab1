WITH metrics AS (
    SELECT * FROM unnest(['cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io']) WITH ORDINALITY m(name, i)
),
pairs AS (
    SELECT server_id, a.name AS first_metric, b.name AS second_metric, vals[a.i] AS x, vals[b.i] AS y
    FROM (SELECT server_id, [cpu_pct, mem_pct, net_in, net_out, disk_io] AS vals FROM samples),
         metrics a JOIN metrics b ON a.i < b.i
)
SELECT server_id, first_metric, second_metric, count(*) AS samples,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs
WHERE isfinite(x) AND isfinite(y)
GROUP BY 1, 2, 3
HAVING count(*) >= 10
