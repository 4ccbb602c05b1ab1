SELECT topic, drift_seconds, count(*) AS usable_messages,
       count(*) FILTER (delay < -drift_seconds) AS too_far_ahead,
       count(*) FILTER (delay > drift_seconds) AS too_far_behind,
       count(DISTINCT server_id) FILTER (abs(delay) > drift_seconds) AS servers_affected
FROM (
    SELECT topic, server_id, (epoch_us(broker_time) - epoch_us(t)) / 1e6 AS delay,
           unnest([1, 10, 60, 120, 300, 600, 1800]) AS drift_seconds
    FROM distinct_readings
)
GROUP BY 1, 2
