SELECT metric_id, m.corridor_id, m.year, ice_index, trade_index, route_index, geo_risk, potential,
       extent_mkm2 AS ice_extent_mkm2, anomaly_mkm2 AS ice_anomaly,
       volume_mt AS shipping_volume_mt, vessel_count
FROM corridor_metrics m
LEFT JOIN corridors c ON c.corridor_id = m.corridor_id
LEFT JOIN ice_extent i ON i.region = c.region AND i.year = m.year AND i.month = 9
LEFT JOIN ${scored_cargo} s ON s.corridor_id = m.corridor_id AND s.year = m.year
WHERE m.month IS NULL
