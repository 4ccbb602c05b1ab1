WITH ticks AS (SELECT DISTINCT date_trunc('minute', broker_time) + INTERVAL 1 MINUTE AS tick FROM topic_messages),
log_ends AS (
    SELECT tick, topic, partition_id, max(msg_offset) + 1 AS log_end
    FROM ticks JOIN topic_messages ON broker_time < tick
    GROUP BY 1, 2, 3
),
positions AS (
    SELECT tick, group_id, topic, partition_id,
           first(committed_offset ORDER BY commit_time DESC, committed_offset DESC) AS committed
    FROM ticks JOIN offset_commits ON commit_time < tick
    GROUP BY 1, 2, 3, 4
)
SELECT group_id, topic, tick, count(*) AS partitions_seen,
       sum(greatest(log_end - committed, 0))::BIGINT AS total_lag,
       max(greatest(log_end - committed, 0)) AS max_lag
FROM log_ends JOIN positions USING (tick, topic, partition_id)
GROUP BY 1, 2, 3
