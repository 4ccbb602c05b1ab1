SELECT incident_id, i.server_id, kind, count(window_start) AS alert_windows,
       min(window_start) + INTERVAL 30 SECOND AS detected_at,
       (epoch_us(detected_at) - epoch_us(began_at)) / 1e6 AS delay_seconds
FROM incident_labels i
LEFT JOIN net_disk_windows w
       ON w.server_id = i.server_id AND alert <> ''
      AND window_start <= ended_at AND window_start + INTERVAL 30 SECOND > began_at
WHERE kind IN ('network', 'disk', 'network_disk') AND i.server_id IS NOT NULL AND began_at <= ended_at
GROUP BY incident_id, i.server_id, kind, began_at
