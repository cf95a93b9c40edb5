WITH legs AS (SELECT * FROM route_economics UNION ALL BY NAME SELECT * FROM route_archive)
SELECT corridor_id, year, count(*) AS pairings,
       avg(100 * (o.distance_nm::BIGINT - p.distance_nm) / o.distance_nm) AS mean_saving,
       1 / (1 + exp(-(mean_saving - 25) / 15)) AS route_index
FROM legs p JOIN legs o USING (corridor_id, year, origin_port, dest_port)
WHERE p.route = 'polar' AND o.route <> 'polar' AND p.distance_nm IS NOT NULL AND o.distance_nm <> 0
GROUP BY corridor_id, year
