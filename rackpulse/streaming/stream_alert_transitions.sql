WITH states AS (
    SELECT server_id, window_start,
           CASE WHEN avg_cpu IS NULL OR avg_mem IS NULL THEN 'normal'
                WHEN avg_cpu > 83.45 AND avg_mem > 78.92 THEN 'both'
                WHEN avg_cpu > 83.45 THEN 'cpu'
                WHEN avg_mem > 78.92 THEN 'memory'
                ELSE 'normal' END AS new_state
    FROM live_cpu_mem_windows
)
SELECT server_id, window_start,
       lag(new_state, 1, 'normal') OVER (PARTITION BY server_id ORDER BY window_start) AS old_state, new_state
FROM states
QUALIFY old_state <> new_state
