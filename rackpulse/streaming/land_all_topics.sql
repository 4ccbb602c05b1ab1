SELECT topic, nullif(ts, '') AS ts, nullif(server_id, '') AS server_id, cpu_pct, mem_pct, net_in, net_out, disk_io
FROM decoded
WHERE list_has_all(present, own)
  AND json_type(body, '$.ts') IN ('VARCHAR', 'NULL') AND json_type(body, '$.server_id') IN ('VARCHAR', 'NULL')
