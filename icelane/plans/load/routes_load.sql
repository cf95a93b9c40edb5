WITH quotes AS (
    SELECT DISTINCT *, try_cast(avg_transit_days::VARCHAR AS DECIMAL(5, 1)) AS days
    FROM route_quotes
)
SELECT quote_id AS leg_id, corridor_id, 2024 AS year, route, origin_port, dest_port,
       distance_nm, distance_eca_nm, days AS avg_transit_days,
       'route survey 2024' AS source, TIMESTAMP '2025-04-01' AS loaded_at
FROM quotes
WHERE corridor_id IS NOT NULL AND length(route) <= 30
  AND coalesce(length(origin_port), 0) <= 100 AND coalesce(length(dest_port), 0) <= 100
  AND (days IS NOT NULL OR quotes.avg_transit_days IS NULL OR isnan(quotes.avg_transit_days))
