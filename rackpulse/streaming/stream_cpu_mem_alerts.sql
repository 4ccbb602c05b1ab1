SELECT server_id, window_start, window_start + INTERVAL 30 SECOND AS window_end, avg_cpu, avg_mem,
       CASE WHEN avg_cpu IS NULL OR avg_mem IS NULL THEN ''
            WHEN avg_cpu > 83.45 AND avg_mem > 78.92 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 83.45 THEN 'CPU spike suspected'
            WHEN avg_mem > 78.92 THEN 'Memory saturation suspected'
            ELSE '' END AS alert
FROM live_cpu_mem_windows
