-- DuckDB may answer isnan() from Parquet statistics, which leave NaN out, so the text is tested.
WITH known AS (SELECT port_name, latitude FROM ports WHERE latitude::VARCHAR NOT LIKE '%nan')
SELECT corridor_id, origin_port, dest_port,
       CASE WHEN o.latitude > 35 OR d.latitude > 35 THEN true
            WHEN o.latitude <= 35 AND d.latitude <= 35 THEN false END AS far_north,
       coalesce(bool_or(
           route IN ('canal_east', 'canal_west') OR (route <> 'polar' AND distance_nm > 5000)
       ), false) AS long_haul,
       coalesce(far_north AND long_haul, false) AS selected
FROM route_economics
LEFT JOIN known o ON o.port_name = origin_port
LEFT JOIN known d ON d.port_name = dest_port
WHERE origin_port IS NOT NULL AND dest_port IS NOT NULL
GROUP BY corridor_id, origin_port, dest_port, far_north
