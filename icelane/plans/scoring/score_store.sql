WITH scored AS (
    SELECT corridor_id, year, NULL::INT AS month,
           COLUMNS('_index|geo_risk|potential')::DECIMAL(18, 10)::DECIMAL(6, 4),
           0.300 AS w_ice, 0.250 AS w_trade, 0.250 AS w_route, 0.200 AS w_geo,
           TIMESTAMP '2025-04-01' AS calculated_at
    FROM ${composite_index}
)
SELECT * EXCLUDE (metric_id)
FROM (SELECT * FROM scored UNION ALL BY NAME SELECT * FROM corridor_metrics)
QUALIFY row_number() OVER (
    PARTITION BY corridor_id, year, month ORDER BY metric_id DESC NULLS FIRST
) = 1
