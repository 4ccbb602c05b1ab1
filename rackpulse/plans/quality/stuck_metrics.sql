WITH points AS (SELECT server_id, metric, t, max(v) AS v FROM sample_values GROUP BY 1, 2, 3),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, metric ORDER BY t)
            - row_number() OVER (PARTITION BY server_id, metric, v ORDER BY t) AS run
    FROM points
)
SELECT server_id, metric, min(t) AS run_start, max(t) AS run_end, count(*) AS points, v AS stuck_value
FROM runs
GROUP BY server_id, metric, v, run
HAVING count(*) >= 6 AND run_end - run_start >= INTERVAL 30 SECOND
