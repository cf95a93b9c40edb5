WITH filled AS (
    SELECT corridor_id, year,
           coalesce(ice_index, median(ice_index) OVER corridor) AS ice_index,
           coalesce(trade_index, median(trade_index) OVER corridor) AS trade_index,
           route_index,
           coalesce(geo_risk, median(geo_risk) OVER corridor) AS geo_risk
    FROM ${route_index}
    LEFT JOIN ${ice_index} USING (corridor_id, year)
    LEFT JOIN ${trade_index} USING (corridor_id, year)
    LEFT JOIN ${risk_index} USING (corridor_id, year)
    WINDOW corridor AS (PARTITION BY corridor_id)
)
-- These weights sum to 1, so there is nothing to clip.
SELECT *, 0.30 * ice_index + 0.25 * trade_index + 0.25 * route_index + 0.20 * geo_risk AS potential
FROM filled
