WITH facts AS (
    SELECT corridor_id, 'ice' AS component, count(year) AS inputs,
           count(mean_extent) AS observed_years, count(mean_extent) > 0 AS defined
    FROM corridors c
    LEFT JOIN ${ice_years} i ON i.region = c.region AND year BETWEEN 2014 AND 2024
    GROUP BY corridor_id
    UNION ALL
    SELECT c.corridor_id, 'trade', count(year), count(volume_mt), count(DISTINCT volume_mt) > 1
    FROM corridors c
    LEFT JOIN ${scored_cargo} s ON s.corridor_id = c.corridor_id AND year BETWEEN 2014 AND 2024
    GROUP BY c.corridor_id
    UNION ALL
    SELECT c.corridor_id, 'geo', count(year), count(packages), count(packages) > 0
    FROM corridors c
    LEFT JOIN sanction_counts s ON s.corridor_id = c.corridor_id AND year BETWEEN 2014 AND 2024
    GROUP BY c.corridor_id
    UNION ALL
    SELECT corridor_id, 'route', (corridor_id IN (SELECT corridor_id FROM route_economics))::INT,
           count(mean_saving), count(mean_saving) > 0
    FROM ${route_index}
    GROUP BY corridor_id
)
SELECT corridor_id, component, observed_years::INT AS observed_years,
       CASE WHEN inputs = 0 THEN 'neutral' WHEN NOT defined THEN 'undefined'
            WHEN observed_years < 11 THEN 'imputed' ELSE 'observed' END AS basis
FROM facts
