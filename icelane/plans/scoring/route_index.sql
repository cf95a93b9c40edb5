WITH means AS (
    SELECT corridor_id, count(polar_leg_id) AS pairings, avg(saving_pct) AS mean_saving,
           corridor_id IN (SELECT corridor_id FROM route_economics) AS has_routes
    FROM corridors LEFT JOIN ${pairings} USING (corridor_id)
    GROUP BY corridor_id
)
SELECT corridor_id, unnest(range(2014, 2025))::INT AS year, pairings, mean_saving,
       CASE WHEN has_routes THEN 1 / (1 + exp(-(mean_saving - 25) / 15)) ELSE 0.5 END AS route_index
FROM means
