SELECT corridor_id, year,
       unnest(['ice_index', 'trade_index', 'route_index', 'geo_risk']) AS component,
       unnest([ice_index * 0.30, trade_index * 0.25, route_index * 0.25, geo_risk * 0.20])
           ::DECIMAL(9, 6) AS contribution,
       potential,
       CASE WHEN potential > 0.67 THEN 'high' WHEN potential > 0.33 THEN 'medium'
            WHEN potential <= 0.33 THEN 'low' END AS band
FROM ${current_scores}
