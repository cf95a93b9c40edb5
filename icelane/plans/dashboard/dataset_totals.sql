SELECT dataset, corridor_id, count(*) AS n_rows, sum(measure)::DECIMAL(28, 4) AS total
FROM (
    SELECT 'v_dashboard_main' AS dataset, corridor_id, shipping_volume_mt AS measure
    FROM ${dashboard_view}
    UNION ALL SELECT 'v_route_comparison', corridor_id, saving_pct FROM ${route_comparison_view}
    UNION ALL SELECT 'corridor_metrics', corridor_id, potential FROM corridor_metrics
)
GROUP BY dataset, corridor_id
