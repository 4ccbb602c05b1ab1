WITH sides AS (
    SELECT *, unnest(if(origin = 'source', ['topic-cpu', 'topic-mem', 'topic-net', 'topic-disk'], [origin])) AS topic
    FROM usable
),
instants AS (
    SELECT topic, server_id, count(*) FILTER (origin = 'source') AS s, count(*) FILTER (origin = topic) AS l
    FROM sides
    GROUP BY topic, server_id, t
)
SELECT topic, server_id, sum(s)::BIGINT AS source_rows, sum(l)::BIGINT AS landed_rows,
       sum(greatest(s - l, 0))::BIGINT AS lost_rows,
       sum(if(s = 0, l, 0))::BIGINT AS unexpected_rows,
       sum(if(s > 0, greatest(l - s, 0), 0))::BIGINT AS surplus_rows
FROM instants
GROUP BY topic, server_id
