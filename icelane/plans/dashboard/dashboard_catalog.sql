WITH loaded_cargo AS MATERIALIZED ${cargo_load},
     loaded_routes AS MATERIALIZED ${routes_load}
SELECT 'published' AS stage, * FROM ${dataset_totals}
UNION ALL
SELECT 'refreshed', * FROM (
    WITH shipping_stats AS (SELECT * FROM loaded_cargo),
         route_economics AS (SELECT * FROM loaded_routes),
         stored AS MATERIALIZED ${score_store}
    SELECT * FROM (
        WITH corridor_metrics AS (SELECT NULL AS metric_id, * FROM stored)
        SELECT * FROM ${dataset_totals}
    )
)
