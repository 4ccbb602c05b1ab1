SELECT now.window_start, count(*) AS servers,
       count(*) FILTER (now.alert = 'Network flood + Disk thrash suspected') AS both_high,
       count(*) FILTER (now.alert = 'Possible DDoS') AS net_only,
       count(*) FILTER (now.alert = 'Disk thrash suspected') AS disk_only,
       count(*) FILTER (now.alert <> '' AND coalesce(earlier.alert, '') = '') AS newly_alerting,
       count(*) FILTER (now.alert <> '') / count(*) AS alert_share
FROM net_disk_windows now
LEFT JOIN net_disk_windows earlier
       ON earlier.server_id = now.server_id AND earlier.window_start = now.window_start - INTERVAL 10 SECOND
GROUP BY now.window_start
