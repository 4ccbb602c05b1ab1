SELECT DISTINCT topic, partition_id, msg_offset,
       CASE WHEN own IS NULL THEN 'unknown_topic'
            WHEN coalesce(payload, '') = '' THEN 'empty_payload'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN NOT list_has_all(present, ['ts', 'server_id'] || own) THEN 'missing_key'
            WHEN coalesce(server_id, '') = '' THEN 'bad_server'
            WHEN t IS NULL THEN 'bad_ts'
            WHEN NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], [json_type(body, '$.' || m) FOR m IN own])
                THEN 'bad_metric' END AS reason,
       payload
FROM timed
WHERE reason IS NOT NULL
