SELECT server_id, count(*) AS messages, min(delay) AS min_delay,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay, max(delay) AS max_delay,
       abs(median_delay) > 10 AS skewed
FROM (SELECT server_id, (epoch_us(broker_time) - epoch_us(t)) / 1e6 AS delay FROM distinct_readings)
GROUP BY server_id
