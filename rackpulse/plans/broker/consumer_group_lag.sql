WITH positions AS (
    SELECT group_id, topic, partition_id,
           first(committed_offset ORDER BY commit_time DESC, committed_offset DESC) AS current_offset
    FROM offset_commits
    GROUP BY 1, 2, 3
),
log_ends AS (SELECT topic, partition_id, max(msg_offset) + 1 AS log_end_offset FROM topic_messages GROUP BY 1, 2),
followed AS (
    SELECT group_id, topic, partition_id FROM positions
    UNION SELECT group_id, topic, e.partition_id FROM positions JOIN log_ends e USING (topic)
)
SELECT *, log_end_offset - current_offset AS offset_lag
FROM followed
LEFT JOIN positions USING (group_id, topic, partition_id)
LEFT JOIN log_ends USING (topic, partition_id)
