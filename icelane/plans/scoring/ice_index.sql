WITH years AS (
    SELECT corridor_id, year, mean_extent,
           min(mean_extent) OVER corridor AS low, max(mean_extent) OVER corridor AS high
    FROM corridors JOIN ${ice_years} USING (region)
    WHERE year BETWEEN 2014 AND 2024
    WINDOW corridor AS (PARTITION BY corridor_id)
)
SELECT corridor_id, year, mean_extent,
       CASE WHEN mean_extent IS NULL THEN NULL WHEN low = high THEN 0.5
            ELSE 1 - (mean_extent - low) / (high - low) END AS ice_index
FROM years
UNION ALL
SELECT corridor_id, unnest(range(2014, 2025))::INT, NULL, 0.5
FROM corridors ANTI JOIN years USING (corridor_id)
