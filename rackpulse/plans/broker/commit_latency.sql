WITH subscriptions AS (SELECT DISTINCT group_id, topic FROM offset_commits),
latencies AS (
    SELECT s.group_id, s.topic, msg_offset, (epoch_us(min(commit_time)) - epoch_us(broker_time)) / 1e3 AS ms
    FROM subscriptions s
    JOIN topic_messages m USING (topic)
    LEFT JOIN offset_commits c
           ON c.group_id = s.group_id AND c.topic = s.topic AND c.partition_id = m.partition_id
          AND committed_offset > msg_offset
    GROUP BY s.group_id, s.topic, m.partition_id, msg_offset, broker_time
)
SELECT group_id, topic, count(ms) AS committed_messages, count(msg_offset) - count(ms) AS pending_messages,
       count(*) FILTER (ms < 100) AS under_100ms,
       list(ms ORDER BY ms NULLS LAST)[(count(ms) + 1) // 2] AS p50_ms,
       list(ms ORDER BY ms NULLS LAST)[(99 * count(ms) + 99) // 100] AS p99_ms,
       max(ms) AS max_ms
FROM subscriptions LEFT JOIN latencies USING (group_id, topic)
GROUP BY 1, 2
