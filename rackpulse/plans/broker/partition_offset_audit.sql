WITH offsets AS (
    SELECT topic, partition_id, msg_offset, count(*) AS copies,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1, 0)
               AS hole
    FROM topic_messages
    GROUP BY 1, 2, 3
)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (hole > 0) AS holes, sum(hole)::BIGINT AS missing_offsets, max(hole) AS longest_hole,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM offsets
GROUP BY topic, partition_id
