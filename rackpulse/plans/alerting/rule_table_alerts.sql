WITH valid AS (
    SELECT * FROM alert_rules
    WHERE agg_name IN ('avg', 'max') AND slide_seconds BETWEEN 1 AND window_seconds
      AND isfinite(first_limit) AND isfinite(second_limit)
),
placed AS (
    SELECT *, unnest(range(at_second - at_second % slide_seconds, at_second - window_seconds, -slide_seconds)) AS start
    FROM (SELECT *, epoch_us(t) // 1000000 AS at_second FROM sample_values)
    JOIN valid ON metric IN (first_metric, second_metric)
),
windows AS (
    SELECT rule_id, server_id, start, metric, if(agg_name = 'avg', avg(v), max(v)) AS v
    FROM placed
    GROUP BY rule_id, agg_name, server_id, start, metric
)
SELECT rule_id, server_id, make_timestamp(start * 1000000) AS window_start,
       a.v AS first_value, b.v AS second_value,
       CASE WHEN b.v - second_limit <= 1e-9 THEN first_label
            WHEN a.v - first_limit <= 1e-9 THEN second_label
            ELSE both_label END AS alert
FROM windows a JOIN windows b USING (rule_id, server_id, start) JOIN valid USING (rule_id)
WHERE a.metric = first_metric AND b.metric = second_metric
  AND (a.v - first_limit > 1e-9 OR b.v - second_limit > 1e-9)
