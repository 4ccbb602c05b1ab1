SELECT alert, (row_number() OVER (PARTITION BY alert ORDER BY count(*) DESC, server_id))::INTEGER AS place,
       server_id, count(*) AS alert_windows, count(*) / all_windows AS alert_share
FROM (SELECT *, count(*) OVER (PARTITION BY server_id) AS all_windows FROM cpu_mem_windows)
WHERE alert <> ''
GROUP BY alert, server_id, all_windows
QUALIFY place <= 20
