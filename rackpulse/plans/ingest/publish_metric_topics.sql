SELECT topic, texts[1] AS ts, texts[2] AS server_id,
       CASE topic WHEN 'topic-cpu' THEN metrics[1] END AS cpu_pct,
       CASE topic WHEN 'topic-mem' THEN metrics[2] END AS mem_pct,
       CASE topic WHEN 'topic-net' THEN metrics[3] END AS net_in,
       CASE topic WHEN 'topic-net' THEN metrics[4] END AS net_out,
       CASE topic WHEN 'topic-disk' THEN metrics[5] END AS disk_io
FROM (
    SELECT *, unnest(['topic-cpu', 'topic-mem', 'topic-net', 'topic-disk']) AS topic
    FROM (SELECT texts, metrics FROM export_lines WHERE status = 'good')
)
