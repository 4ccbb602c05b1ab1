SELECT metric, coalesce(server_id, '') AS server_id, count(*) AS windows,
       list_sort(list(v))[(95 * windows + 99) // 100] AS p95,
       list_sort(list(v))[(99 * windows + 99) // 100] AS p99
FROM watched_windows w
GROUP BY metric, ROLLUP (w.server_id)
