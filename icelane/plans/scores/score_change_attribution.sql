WITH scores AS ${current_scores}, effects AS (
    SELECT b.corridor_id, b.year,
           ((b.ice_index - a.ice_index) * 0.30)::DECIMAL(9, 6) AS ice_effect,
           ((b.trade_index - a.trade_index) * 0.25)::DECIMAL(9, 6) AS trade_effect,
           ((b.route_index - a.route_index) * 0.25)::DECIMAL(9, 6) AS route_effect,
           ((b.geo_risk - a.geo_risk) * 0.20)::DECIMAL(9, 6) AS geo_effect,
           (ice_effect + trade_effect + route_effect + geo_effect)::DECIMAL(9, 6) AS total_effect,
           [abs(ice_effect), abs(trade_effect), abs(route_effect), abs(geo_effect)] AS sizes
    FROM scores a JOIN scores b ON a.corridor_id = b.corridor_id AND a.year::BIGINT + 1 = b.year
)
SELECT * EXCLUDE (sizes),
       CASE WHEN list_max(sizes) > 0
            THEN ['ice', 'trade', 'route', 'geo'][list_position(sizes, list_max(sizes))]
       END AS driver
FROM effects
WHERE total_effect IS NOT NULL
