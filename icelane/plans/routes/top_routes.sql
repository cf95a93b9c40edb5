SELECT corridor_id,
       row_number() OVER (
           PARTITION BY corridor_id ORDER BY exact_order DESC, polar_leg_id, other_leg_id
       )::INT AS place,
       polar_leg_id, other_leg_id, origin_port, dest_port, other_route, saving_pct
FROM ${pairings}
WHERE saving_pct IS NOT NULL
QUALIFY place <= 3
