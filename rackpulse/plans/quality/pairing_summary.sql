WITH jobs(job, first_topic, second_topic) AS (
    VALUES ('cpu_mem', 'topic-cpu', 'topic-mem'), ('net_disk', 'topic-net', 'topic-disk')
),
instants AS (
    SELECT job, t, count(*) FILTER (origin = first_topic) AS a, count(*) FILTER (origin = second_topic) AS b
    FROM jobs JOIN usable ON origin IN (first_topic, second_topic)
    GROUP BY job, server_id, t
)
SELECT job, coalesce(sum(a), 0)::BIGINT AS first_rows, coalesce(sum(b), 0)::BIGINT AS second_rows,
       coalesce(sum(a * b), 0)::BIGINT AS pairs, count(*) FILTER (a * b > 0) AS paired_instants,
       count(*) FILTER (a * b > 1) AS multiplied_instants, count(*) FILTER (a * b = 0) AS unpaired_instants,
       min(t) FILTER (a * b > 0) AS first_pair, second(first_pair) % 10 AS grid_offset_seconds
FROM jobs LEFT JOIN instants USING (job)
GROUP BY job
