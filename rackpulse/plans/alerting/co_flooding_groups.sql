WITH RECURSIVE onsets AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) AS slot
    FROM (SELECT DISTINCT server_id, t FROM net WHERE isfinite(net_in) AND net_in > 4149.79)
    QUALIFY coalesce(t - lag(t) OVER (PARTITION BY server_id ORDER BY t) > INTERVAL 60 SECOND, true)
),
links AS (
    SELECT x.server_id AS a, y.server_id AS b
    FROM onsets x JOIN onsets y ON x.slot = y.slot AND x.server_id <> y.server_id
    GROUP BY 1, 2
    HAVING count(*) >= 3
),
reached AS (
    SELECT a AS server_id, a FROM links
    UNION
    SELECT server_id, b FROM reached JOIN links USING (a)
)
SELECT server_id, min(a) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM onsets o WHERE o.server_id = reached.server_id) AS onsets
FROM reached
GROUP BY server_id
