WITH committed AS (
    SELECT group_id, topic, partition_id,
           first(committed_offset ORDER BY commit_time DESC, committed_offset DESC) AS resume_at
    FROM offset_commits
    WHERE commit_time <= TIMESTAMP '2025-03-13 00:20:00'
    GROUP BY 1, 2, 3
),
messages AS (
    SELECT *, max(msg_offset) FILTER (broker_time <= TIMESTAMP '2025-03-13 00:30:00')
                  OVER (PARTITION BY topic, partition_id) + 1 AS log_end
    FROM (SELECT DISTINCT * FROM topic_messages)
)
SELECT group_id, topic, partition_id, msg_offset, payload, resume_at IS NOT NULL AS from_commit
FROM (SELECT DISTINCT group_id, topic FROM committed)
JOIN messages USING (topic)
LEFT JOIN committed USING (group_id, topic, partition_id)
WHERE msg_offset >= coalesce(resume_at, log_end, msg_offset)
