SELECT topic, date_trunc('minute', broker_time) AS minute_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT partition_id) AS active_partitions, max(in_second) AS peak_per_second
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('second', broker_time)) AS in_second
    FROM (SELECT DISTINCT * FROM topic_messages)
)
GROUP BY 1, 2
