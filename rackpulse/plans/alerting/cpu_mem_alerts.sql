-- Printing 60 decimals spells out the binary value, which the cast to a decimal then rounds.
SELECT server_id, strftime(w.window_start, '%H:%M:%S') AS window_start,
       strftime(w.window_start + INTERVAL 30 SECOND, '%H:%M:%S') AS window_end,
       coalesce(TRY_CAST(printf('%.60f', avg_cpu) AS DECIMAL(15, 2))::DOUBLE, avg_cpu)::FLOAT AS avg_cpu,
       coalesce(TRY_CAST(printf('%.60f', avg_mem) AS DECIMAL(15, 2))::DOUBLE, avg_mem)::FLOAT AS avg_mem,
       alert
FROM cpu_mem_windows w
WHERE window_rank BETWEEN 3 AND 722
