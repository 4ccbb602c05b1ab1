WITH steps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY server_id ORDER BY t) AS step
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, server_id, t FROM timely_readings)
)
SELECT server_id, min(t) AS first_seen, max(t) AS last_seen, count(*) AS messages,
       count(DISTINCT topic)::INTEGER AS topics_seen
FROM (
    SELECT *, count(*) FILTER (step > INTERVAL 90 SECOND) OVER (PARTITION BY server_id ORDER BY t) AS session_no
    FROM steps
)
GROUP BY server_id, session_no
