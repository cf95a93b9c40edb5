WITH cells AS (
    SELECT corridor_id, year,
           unnest(['ice_index', 'trade_index', 'route_index', 'geo_risk', 'potential']) AS measure,
           unnest([ice_index, trade_index, route_index, geo_risk, potential]) AS x
    FROM ${current_scores}
)
SELECT corridor_id, a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS n_years,
       CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1
            THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (corridor_id, year)
GROUP BY corridor_id, a.measure, b.measure
