SELECT server_id, t AS event_time, net_in, net_out, count(*) OVER instant AS copies,
       count(DISTINCT (net_in, net_out)) OVER instant > 1 AS conflicting
FROM net
WINDOW instant AS (PARTITION BY server_id, t)
QUALIFY row_number() OVER (instant ORDER BY net_in DESC NULLS LAST, net_out DESC NULLS LAST) = 1
