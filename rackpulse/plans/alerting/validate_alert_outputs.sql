WITH servers AS (
    SELECT DISTINCT if(origin IN ('topic-cpu', 'topic-mem'), 'cpu_mem', 'net_disk') AS job, server_id
    FROM usable
    WHERE origin <> 'source'
),
windows AS (
    SELECT 'cpu_mem' AS job, server_id, window_rank FROM cpu_mem_windows
    UNION ALL SELECT 'net_disk', server_id, window_rank FROM net_disk_windows
),
counted AS (
    SELECT job, server_id, count(*) FILTER (window_rank BETWEEN 3 AND 722) AS output_rows
    FROM servers LEFT JOIN windows USING (job, server_id)
    GROUP BY job, server_id
)
SELECT *, output_rows = 720 AS complete,
       (sum(output_rows) OVER (PARTITION BY job))::BIGINT AS job_rows,
       count(nullif(output_rows, 0)) OVER (PARTITION BY job) AS job_servers
FROM counted
