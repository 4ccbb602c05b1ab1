SELECT net_in + 0 AS net_in, count(*) AS readings,
       coalesce(TRY_CAST(printf('%.60f', net_in) AS DECIMAL(38, 2))::VARCHAR::DOUBLE, net_in) AS binary_rounded,
       coalesce(TRY_CAST(net_in::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, net_in) AS decimal_rounded,
       binary_rounded <> decimal_rounded AS differs
FROM net_readings
WHERE isfinite(net_in)
GROUP BY net_readings.net_in
