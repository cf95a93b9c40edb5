SELECT leg_id, corridor_id, year::INT AS year, route, origin_port, dest_port, distance_nm,
       NULL::INT AS distance_eca_nm, avg_transit_days::DECIMAL(5, 1) AS avg_transit_days,
       source, loaded_at
FROM route_archive
