WITH copies AS (
    SELECT *, unnest(['year_route', 'year', 'route', 'all']) AS level
    FROM shipping_stats
    WHERE cargo_type = 'total'
)
SELECT level,
       CASE WHEN contains(level, 'year') THEN year END AS year,
       CASE WHEN contains(level, 'route') THEN route END AS route,
       count(DISTINCT corridor_id) AS n_corridors,
       sum(volume_mt)::DECIMAL(20, 3) AS volume_mt, sum(vessel_count)::BIGINT AS vessels
FROM copies
GROUP BY 1, 2, 3
