WITH profiles AS (
    SELECT server_id, (count(*) + 1) // 2 AS middle,
           [list_sort(list(cpu_pct))[middle] / 83.45, list_sort(list(mem_pct))[middle] / 78.92,
            list_sort(list(net_in))[middle] / 4149.79, list_sort(list(disk_io))[middle] / 1925.47] AS profile
    FROM samples
    WHERE isfinite(cpu_pct) AND isfinite(mem_pct) AND isfinite(net_in) AND isfinite(disk_io)
    GROUP BY server_id
    HAVING count(*) >= 10
),
distances AS (
    SELECT a.server_id, b.server_id AS peer_id, list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.server_id <> b.server_id
)
SELECT server_id, (row_number() OVER (PARTITION BY server_id ORDER BY distance, peer_id))::INTEGER AS place,
       peer_id, distance
FROM distances
QUALIFY place <= 5
