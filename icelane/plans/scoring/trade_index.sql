WITH rises AS (
    SELECT corridor_id, year,
           (volume_mt - min(volume_mt) OVER (PARTITION BY corridor_id))::DOUBLE AS rise
    FROM corridors JOIN ${scored_cargo} USING (corridor_id)
    WHERE year BETWEEN 2014 AND 2024
)
SELECT corridor_id, year,
       (rise - avg(rise) OVER corridor) / nullif(stddev_pop(rise) OVER corridor, 0) AS z_score,
       1 / (1 + exp(-z_score)) AS trade_index
FROM rises
WINDOW corridor AS (PARTITION BY corridor_id)
UNION ALL
SELECT corridor_id, unnest(range(2014, 2025))::INT, NULL, 0.5
FROM corridors ANTI JOIN rises USING (corridor_id)
