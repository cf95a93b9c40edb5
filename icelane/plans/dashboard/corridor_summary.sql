SELECT corridor_id, count(metric_id) AS score_rows, max(potential) AS best_potential,
       min(ice_extent_mkm2) AS least_september_ice, max(shipping_volume_mt) AS peak_volume_mt,
       count(saving_rank) AS port_pairs, count(*) FILTER (saving_pct > 0) AS shorter_pairs
FROM (SELECT * FROM ${dashboard_view} UNION ALL BY NAME SELECT * FROM ${route_comparison_view})
GROUP BY corridor_id
