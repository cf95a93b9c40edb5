WITH kinds AS (
    SELECT corridor_id, year, sum(volume_mt)::DECIMAL(20, 3) AS kinds_mt
    FROM shipping_stats
    WHERE route = 'polar' AND volume_mt IS NOT NULL
      AND cargo_type IN ('gas', 'oil', 'ore', 'containers', 'general')
    GROUP BY corridor_id, year
)
SELECT corridor_id, year, volume_mt AS total_mt, kinds_mt,
       (total_mt - kinds_mt)::DECIMAL(20, 3) AS difference_mt,
       CASE WHEN total_mt IS NULL THEN 'no_total' WHEN difference_mt > 0 THEN 'kinds_short'
            WHEN difference_mt < 0 THEN 'kinds_over' END AS finding
FROM kinds LEFT JOIN ${scored_cargo} USING (corridor_id, year)
WHERE finding IS NOT NULL
