WITH starts AS (
    SELECT topic, partition_id,
           coalesce(max(msg_offset) FILTER (broker_time <= TIMESTAMP '2025-03-12 23:00:00') + 1, min(msg_offset))
               AS start_offset
    FROM topic_messages
    WHERE topic IN ('topic-cpu', 'topic-mem', 'topic-net', 'topic-disk')
    GROUP BY 1, 2
)
SELECT topic, partition_id, start_offset,
       count(DISTINCT msg_offset) FILTER (msg_offset < start_offset) AS skipped,
       count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset) AS delivered
FROM starts JOIN topic_messages USING (topic, partition_id)
GROUP BY 1, 2, 3
