WITH data_lines AS (
    SELECT *, if(topic = 'topic-net', 4, 3) AS width
    FROM csv_lines
    WHERE origin = 'landed' AND trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)
SELECT file_name, line_no, topic, nullif(fields[1], '') AS ts, nullif(fields[2], '') AS server_id,
       CASE topic WHEN 'topic-cpu' THEN numbers[3]::FLOAT END AS cpu_pct,
       CASE topic WHEN 'topic-mem' THEN numbers[3]::FLOAT END AS mem_pct,
       CASE topic WHEN 'topic-net' THEN numbers[3] END AS net_in,
       CASE topic WHEN 'topic-net' THEN numbers[4] END AS net_out,
       CASE topic WHEN 'topic-disk' THEN numbers[3] END AS disk_io,
       len(fields) <> width
           OR (fields[3] <> '' AND numbers[3] IS NULL)
           OR (fields[width] <> '' AND numbers[width] IS NULL) AS malformed
FROM data_lines
WHERE topic IN ('topic-cpu', 'topic-mem', 'topic-net', 'topic-disk')
