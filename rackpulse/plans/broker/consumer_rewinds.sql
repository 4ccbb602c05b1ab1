SELECT group_id, topic, partition_id, commit_time,
       lag(to_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_time) AS from_offset,
       to_offset, from_offset - to_offset AS offsets_back
FROM (
    SELECT group_id, topic, partition_id, commit_time, max(committed_offset) AS to_offset
    FROM offset_commits
    GROUP BY ALL
)
QUALIFY to_offset < from_offset
