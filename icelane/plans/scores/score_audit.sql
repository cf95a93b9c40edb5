WITH sums AS (
    SELECT *, w_ice * ice_index + w_trade * trade_index + w_route * route_index
              + w_geo * geo_risk AS total
    FROM corridor_metrics
)
SELECT metric_id, corridor_id, year, potential,
       (CASE WHEN total < 0 THEN 0 WHEN total > 1 THEN 1 ELSE total END)::DECIMAL(8, 7) AS expected,
       CASE WHEN potential IS NULL AND expected IS NULL THEN NULL
            WHEN expected IS NULL THEN 'unverifiable'
            WHEN potential IS NULL THEN 'missing_score'
            WHEN abs(potential - expected) > 0.0001 THEN 'mismatch' END AS finding
FROM sums
WHERE finding IS NOT NULL
