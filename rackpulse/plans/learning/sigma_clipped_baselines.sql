WITH RECURSIVE passes AS (
    SELECT server_id, metric, 0 AS rounds, list(v) AS vals, count(*) AS total
    FROM sample_values
    GROUP BY 1, 2
    HAVING total >= 10
    UNION ALL
    SELECT server_id, metric, rounds + 1, inside, total
    FROM (
        SELECT *, [v FOR v IN vals IF abs(v - centre) <= 3 * spread + 1e-9] AS inside
        FROM (SELECT *, list_avg(vals) AS centre, list_stddev_pop(vals) AS spread FROM passes)
    )
    WHERE rounds < 10 AND len(inside) < len(vals)
)
SELECT server_id, metric, rounds, len(vals) AS kept, total - kept AS discarded, list_avg(vals) AS baseline_mean,
       if(list_min(vals) = list_max(vals), 0, list_stddev_pop(vals)) AS baseline_sd
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY server_id, metric)
