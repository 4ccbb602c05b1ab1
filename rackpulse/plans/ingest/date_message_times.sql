SELECT DISTINCT topic, partition_id, msg_offset,
       CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
                 AND ts NOT LIKE '0000%'
            THEN TRY_CAST(ts AS TIMESTAMP) ELSE t END AS event_time,
       (event_time::DATE - broker_time::DATE)::INTEGER AS day_shift
FROM timed
WHERE ts IS NOT NULL
