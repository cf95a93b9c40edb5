WITH years AS (
    SELECT corridor_id, year, packages,
           min(packages::BIGINT) OVER corridor AS low, max(packages) OVER corridor AS high
    FROM corridors JOIN sanction_counts USING (corridor_id)
    WHERE year BETWEEN 2014 AND 2024
    WINDOW corridor AS (PARTITION BY corridor_id)
)
SELECT corridor_id, year, packages,
       CASE WHEN packages IS NULL THEN NULL WHEN low = high THEN 1
            ELSE 1 - (packages - low) / (high - low) END AS geo_risk
FROM years
UNION ALL
SELECT corridor_id, unnest(range(2014, 2025))::INT, NULL, 0.5
FROM corridors ANTI JOIN years USING (corridor_id)
