-- Named subqueries that the SQL definitions of the reports share.
WITH
-- Rows that name a server and a valid time of day, dated on the default day.
usable AS NOT MATERIALIZED (
    SELECT *, TRY_CAST('2025-03-11 ' || ts AS TIMESTAMP) AS t
    FROM (
        SELECT 'source' AS origin, * FROM server_metrics
        UNION ALL BY NAME SELECT 'topic-cpu' AS origin, * FROM cpu_readings
        UNION ALL BY NAME SELECT 'topic-mem' AS origin, * FROM mem_readings
        UNION ALL BY NAME SELECT 'topic-net' AS origin, * FROM net_readings
        UNION ALL BY NAME SELECT 'topic-disk' AS origin, * FROM disk_readings
    )
    WHERE server_id <> '' AND regexp_full_match(ts, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
),
samples AS (
    SELECT server_id, t, cpu_pct, mem_pct, net_in, net_out, disk_io FROM usable WHERE origin = 'source'
),
cpu AS (SELECT server_id, t, cpu_pct FROM usable WHERE origin = 'topic-cpu'),
mem AS (SELECT server_id, t, mem_pct FROM usable WHERE origin = 'topic-mem'),
net AS (SELECT server_id, t, net_in, net_out FROM usable WHERE origin = 'topic-net'),
disk AS (SELECT server_id, t, disk_io FROM usable WHERE origin = 'topic-disk'),

finite_values AS NOT MATERIALIZED (
    SELECT origin, server_id, t, metric, v
    FROM usable UNPIVOT (v FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io))
    WHERE isfinite(v)
),
sample_values AS (SELECT * EXCLUDE (origin) FROM finite_values WHERE origin = 'source'),

-- An instant lies in the window that starts in its 10 s slot, and in the two before.
steps_back AS (SELECT to_seconds(unnest([0, 10, 20])) AS back),

watched_windows AS (
    SELECT metric, server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
           CASE WHEN metric IN ('cpu_pct', 'mem_pct') THEN avg(v) ELSE max(v) END AS v
    FROM sample_values, steps_back
    WHERE metric <> 'net_out'
    GROUP BY 1, 2, 3
),

-- Pairs, each in its three windows on the grid through the earliest pair's whole second.
cpu_mem_pairs AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, t, date_trunc('second', min(t) OVER ())) - back AS window_start
    FROM cpu JOIN mem USING (server_id, t), steps_back
),
net_disk_pairs AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, t, date_trunc('second', min(t) OVER ())) - back AS window_start
    FROM net JOIN disk USING (server_id, t), steps_back
),
cpu_mem_windows AS (
    SELECT server_id, window_start, count(*) AS pairs, avg(cpu_pct) AS avg_cpu, avg(mem_pct) AS avg_mem,
           row_number() OVER (PARTITION BY server_id ORDER BY window_start) AS window_rank,
           CASE WHEN avg_cpu > 83.45 AND avg_mem > 78.92 THEN 'High CPU + Memory stress'
                WHEN avg_cpu > 83.45 AND avg_mem IS NOT NULL THEN 'CPU spike suspected'
                WHEN avg_mem > 78.92 AND avg_cpu IS NOT NULL THEN 'Memory saturation suspected'
                ELSE '' END AS alert
    FROM cpu_mem_pairs
    GROUP BY 1, 2
),
net_disk_windows AS (
    SELECT server_id, window_start, max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
           row_number() OVER (PARTITION BY server_id ORDER BY window_start) AS window_rank,
           CASE WHEN max_net_in > 4149.79 AND max_disk_io > 1925.47 THEN 'Network flood + Disk thrash suspected'
                WHEN max_net_in > 4149.79 AND max_disk_io IS NOT NULL THEN 'Possible DDoS'
                WHEN max_disk_io > 1925.47 AND max_net_in IS NOT NULL THEN 'Disk thrash suspected'
                ELSE '' END AS alert
    FROM net_disk_pairs
    GROUP BY 1, 2
),

-- Messages with their top-level keys; body is null unless the payload is a JSON object.
decoded AS (
    SELECT *, json_keys(body) AS present,
           CASE topic WHEN 'topic-cpu' THEN ['cpu_pct'] WHEN 'topic-mem' THEN ['mem_pct']
                      WHEN 'topic-net' THEN ['net_in', 'net_out'] WHEN 'topic-disk' THEN ['disk_io'] END AS own,
           CASE WHEN json_type(body, '$.ts') = 'VARCHAR' THEN body ->> '$.ts' END AS ts,
           CASE WHEN json_type(body, '$.server_id') = 'VARCHAR' THEN body ->> '$.server_id' END AS server_id,
           CASE WHEN topic = 'topic-cpu' THEN TRY_CAST((body -> '$.cpu_pct')::VARCHAR AS DOUBLE) END AS cpu_pct,
           CASE WHEN topic = 'topic-mem' THEN TRY_CAST((body -> '$.mem_pct')::VARCHAR AS DOUBLE) END AS mem_pct,
           CASE WHEN topic = 'topic-net' THEN TRY_CAST((body -> '$.net_in')::VARCHAR AS DOUBLE) END AS net_in,
           CASE WHEN topic = 'topic-net' THEN TRY_CAST((body -> '$.net_out')::VARCHAR AS DOUBLE) END AS net_out,
           CASE WHEN topic = 'topic-disk' THEN TRY_CAST((body -> '$.disk_io')::VARCHAR AS DOUBLE) END AS disk_io
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
        FROM topic_messages
    )
),
timed AS (
    SELECT *, CASE WHEN same_day - broker_time >= INTERVAL 12 HOUR THEN same_day - INTERVAL 1 DAY
                   WHEN broker_time - same_day > INTERVAL 12 HOUR THEN same_day + INTERVAL 1 DAY
                   ELSE same_day END AS t
    FROM (
        SELECT *, CASE WHEN regexp_full_match(ts, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
                       THEN broker_time::DATE + TRY_CAST(ts AS TIME) END AS same_day
        FROM decoded
    )
),
message_readings AS (SELECT * FROM timed WHERE own IS NOT NULL AND server_id <> '' AND t IS NOT NULL),
distinct_readings AS (SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM message_readings),
timely_readings AS (
    SELECT * FROM message_readings WHERE abs(epoch_us(t) - epoch_us(broker_time)) <= 600000000
),
net_disk_message_pairs AS (
    SELECT server_id, t, n.broker_time AS net_time, d.broker_time AS disk_time,
           time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
           if('net_in' IN n.present, n.net_in, 0) AS net_in,
           if('disk_io' IN d.present, d.disk_io, 0) AS disk_io
    FROM message_readings n JOIN message_readings d USING (server_id, t), steps_back
    WHERE n.topic = 'topic-net' AND d.topic = 'topic-disk'
),
live_cpu_mem_windows AS (
    SELECT server_id, time_bucket(INTERVAL 10 SECOND, t) - back AS window_start,
           avg(c.cpu_pct::FLOAT) AS avg_cpu, avg(m.mem_pct::FLOAT) AS avg_mem
    FROM timely_readings c JOIN timely_readings m USING (server_id, t), steps_back
    WHERE c.topic = 'topic-cpu' AND 'cpu_pct' IN c.present AND m.topic = 'topic-mem' AND 'mem_pct' IN m.present
    GROUP BY 1, 2
),

-- CSV lines as lists of fields, and of the finite decimal numbers that those fields hold.
csv_lines AS NOT MATERIALIZED (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
        FOR field IN fields
    ] AS numbers
    FROM (
        SELECT *, [
            if(regexp_full_match(raw, '"([^"]|"")*"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM (
            SELECT 'export' AS origin, * FROM dataset_lines
            UNION ALL BY NAME SELECT 'landed' AS origin, * FROM landed_lines
        )
    )
),
export_lines AS (
    SELECT *, [fields[p] FOR p IN positions] AS texts, [numbers[p] FOR p IN positions[3:]] AS metrics,
           CASE WHEN line_no = header_no OR line_text = '' THEN NULL
                WHEN list_count(texts) < 7 THEN 'incomplete'
                WHEN list_count(metrics) < 5 THEN 'bad_number'
                ELSE 'good' END AS status
    FROM (
        SELECT *, [
            len(header) + 1 - list_position(list_reverse(header), name)
            FOR name IN ['ts', 'server_id', 'cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io']
        ] AS positions
        FROM (
            SELECT *, first(line_no) OVER in_file AS header_no, first(fields) OVER in_file AS header
            FROM csv_lines
            WHERE origin = 'export'
            WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
        )
    )
)
