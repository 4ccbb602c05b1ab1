SELECT topic, nullif(ts, '') AS ts, nullif(server_id, '') AS server_id,
       if('net_in' IN own AND 'net_in' NOT IN present, 0, net_in) AS net_in,
       if('net_out' IN own AND 'net_out' NOT IN present, 0, net_out) AS net_out,
       if('disk_io' IN own AND 'disk_io' NOT IN present, 0, disk_io) AS disk_io
FROM decoded
WHERE topic IN ('topic-net', 'topic-disk')
  AND json_type(body, '$.ts') IN ('VARCHAR', 'NULL') AND json_type(body, '$.server_id') IN ('VARCHAR', 'NULL')
