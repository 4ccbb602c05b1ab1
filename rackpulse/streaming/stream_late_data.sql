WITH judged AS (
    SELECT server_id, t, if('disk_io' IN present, disk_io, 0) AS v,
           coalesce(t < max(t) OVER earlier - INTERVAL 60 SECOND, false) AS late
    FROM distinct_readings
    WHERE topic = 'topic-disk'
    WINDOW earlier AS (
        PARTITION BY server_id ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
       count(*) FILTER (NOT late) AS on_time_messages, count(*) FILTER (late) AS late_messages,
       max(v) FILTER (NOT late) AS max_disk_io
FROM judged, steps_back
GROUP BY 1, 2
