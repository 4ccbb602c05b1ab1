WITH points AS (SELECT server_id, t, max(mem_pct) AS v FROM mem WHERE isfinite(mem_pct) GROUP BY 1, 2),
grid AS (
    SELECT server_id,
           unnest(generate_series(time_bucket(INTERVAL 5 SECOND, min(t)), max(t), INTERVAL 5 SECOND)) AS grid_time
    FROM points
    GROUP BY server_id
)
SELECT grid.server_id, grid_time, t AS source_time,
       CASE WHEN grid_time - t <= INTERVAL 30 SECOND THEN v::FLOAT END AS mem_pct
FROM grid ASOF JOIN points ON grid.server_id = points.server_id AND grid_time >= t
