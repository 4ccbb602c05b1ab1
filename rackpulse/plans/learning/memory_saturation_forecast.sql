SELECT server_id, count(*) AS readings,
       if(min(mem_pct) = max(mem_pct), 0, regr_slope(mem_pct, hours_ago)) AS slope_per_hour,
       regr_intercept(mem_pct, hours_ago) AS fitted_now,
       CASE WHEN fitted_now >= 78.92 THEN 0
            WHEN slope_per_hour > 0.01 THEN (78.92 - fitted_now) / slope_per_hour END AS hours_to_limit
FROM (
    SELECT *, (epoch_us(t) - epoch_us(max(t) OVER (PARTITION BY server_id))) / 3.6e9 AS hours_ago
    FROM mem
    WHERE isfinite(mem_pct)
)
GROUP BY server_id
HAVING count(DISTINCT t) >= 30
