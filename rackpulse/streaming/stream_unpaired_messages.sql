WITH used AS (SELECT * FROM distinct_readings WHERE topic IN ('topic-cpu', 'topic-mem'))
SELECT topic, partition_id, msg_offset, server_id, t AS event_time
FROM used m
WHERE NOT EXISTS (
    SELECT 1 FROM used p
    WHERE p.server_id = m.server_id AND p.t = m.t AND p.topic <> m.topic
      AND abs(epoch_us(p.broker_time) - epoch_us(m.broker_time)) <= 60000000
)
