WITH sums AS (
    SELECT corridor_id, year, s.scenario_id,
           s.w_ice * ice_index + s.w_trade * trade_index + s.w_route * route_index
               + s.w_geo * geo_risk AS total
    FROM (
        SELECT *, unnest((SELECT list(weight_scenarios) FROM weight_scenarios)) AS s
        FROM ${current_scores}
    )
), ranked AS (
    SELECT corridor_id, year, least(greatest(total, 0), 1)::DECIMAL(8, 7) AS score,
           rank() OVER (PARTITION BY year, scenario_id ORDER BY score DESC) AS place
    FROM sums
    WHERE total IS NOT NULL
)
SELECT corridor_id, year, min(score) AS min_score, max(score) AS max_score,
       min(place) AS best_rank, max(place) AS worst_rank
FROM ranked
GROUP BY corridor_id, year
