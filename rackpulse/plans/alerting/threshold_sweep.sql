SELECT cpu_limit, mem_limit,
       count(*) FILTER (avg_cpu > cpu_limit AND avg_mem > mem_limit) AS both_high,
       count(*) FILTER (avg_cpu > cpu_limit AND avg_mem <= mem_limit) AS cpu_only,
       count(*) FILTER (avg_cpu <= cpu_limit AND avg_mem > mem_limit) AS mem_only,
       count(*) FILTER (avg_cpu <= cpu_limit AND avg_mem <= mem_limit) AS normal,
       count(DISTINCT server_id) FILTER (avg_cpu > cpu_limit OR avg_mem > mem_limit) AS alerted_servers
FROM (
    SELECT *, unnest([70, 75, 78.92, 85, 90]::DOUBLE[]) AS mem_limit
    FROM (SELECT unnest([70, 75, 80, 83.45, 90, 95]::DOUBLE[]) AS cpu_limit)
)
LEFT JOIN cpu_mem_windows ON avg_cpu IS NOT NULL AND avg_mem IS NOT NULL
GROUP BY cpu_limit, mem_limit
