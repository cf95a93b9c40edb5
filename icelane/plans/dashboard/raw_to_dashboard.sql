WITH loaded_ice AS MATERIALIZED ${ice_load},
     loaded_cargo AS MATERIALIZED ${cargo_load},
     loaded_routes AS MATERIALIZED ${routes_load}
SELECT * FROM (
    WITH ice_extent AS (SELECT * FROM loaded_ice),
         shipping_stats AS (SELECT * FROM loaded_cargo),
         route_economics AS (SELECT * FROM loaded_routes),
         stored AS MATERIALIZED ${score_store}
    SELECT * FROM (
        WITH corridor_metrics AS (SELECT NULL AS metric_id, * FROM stored)
        SELECT * EXCLUDE (metric_id) FROM ${dashboard_view}
    )
)
