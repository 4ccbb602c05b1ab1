WITH labels AS (
    SELECT 'cpu_mem' AS job,
           unnest(['CPU spike suspected', 'Memory saturation suspected', 'High CPU + Memory stress']) AS alert
    UNION ALL
    SELECT 'net_disk', unnest(['Possible DDoS', 'Disk thrash suspected', 'Network flood + Disk thrash suspected'])
),
alerts AS (
    SELECT server_id, alert, NOT EXISTS (
        FROM incident_labels i
        WHERE i.server_id = w.server_id AND window_start + INTERVAL 15 SECOND BETWEEN began_at AND ended_at
    ) AS is_false
    FROM (FROM cpu_mem_windows UNION ALL BY NAME FROM net_disk_windows) w
    WHERE alert <> '' AND window_rank BETWEEN 3 AND 722
)
SELECT job, alert, count(is_false) AS alert_windows, count(*) FILTER (is_false) AS false_windows,
       avg(is_false::INT) AS false_share, count(DISTINCT server_id) FILTER (is_false) AS noisy_servers
FROM labels LEFT JOIN alerts USING (alert)
GROUP BY 1, 2
