WITH cargo AS ${cargo_cagr}, scores AS ${current_scores}, findings AS (
    SELECT DISTINCT corridor_id, 'ice' AS section, 'trend_per_decade' AS metric,
           NULL::VARCHAR AS label, slope_per_decade AS value
    FROM corridors JOIN ${ice_trend_report} USING (region)
    UNION ALL
    SELECT corridor_id, 'cargo', 'first', first_year::VARCHAR, first_volume FROM cargo
    UNION ALL
    SELECT corridor_id, 'cargo', 'last', last_year::VARCHAR, last_volume FROM cargo
    UNION ALL
    SELECT corridor_id, 'cargo', 'cagr', NULL, cagr_pct FROM cargo
    UNION ALL
    SELECT corridor_id, 'routes', 'top_' || place, origin_port || ' → ' || dest_port, saving_pct
    FROM ${top_routes}
    UNION ALL
    SELECT corridor_id, 'score', 'first', year::VARCHAR, potential FROM scores
    QUALIFY year = min(year) OVER (PARTITION BY corridor_id)
    UNION ALL
    SELECT corridor_id, 'score', 'last', year::VARCHAR, potential FROM scores
    QUALIFY year = max(year) OVER (PARTITION BY corridor_id)
    UNION ALL
    SELECT corridor_id, 'score', 'peak', year::VARCHAR, potential FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY corridor_id ORDER BY potential DESC NULLS LAST, year
    ) = 1
)
SELECT * FROM findings SEMI JOIN corridors USING (corridor_id) WHERE value IS NOT NULL
