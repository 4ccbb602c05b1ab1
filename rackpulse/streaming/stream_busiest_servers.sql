SELECT date_trunc('minute', t) AS minute_start,
       (row_number() OVER (PARTITION BY minute_start ORDER BY max(net_in) DESC, server_id))::INTEGER AS place,
       server_id, max(net_in) AS peak_net_in, peak_net_in > 4149.79 AS over_limit
FROM message_readings
WHERE net_in IS NOT NULL
GROUP BY minute_start, server_id
QUALIFY place <= 10
