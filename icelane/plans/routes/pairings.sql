-- Every polar leg with every rival leg between the same ports of its corridor.
SELECT corridor_id, origin_port, dest_port,
       p.leg_id AS polar_leg_id, o.leg_id AS other_leg_id, o.route AS other_route,
       o.distance_nm::HUGEINT AS other_nm,
       other_nm - p.distance_nm AS saved_nm,
       100 * saved_nm / nullif(other_nm, 0) AS saving_pct,
       saved_nm * 10000000000000000000000 // nullif(other_nm, 0) AS exact_order,
       CASE WHEN saving_pct > 25 THEN 'high' WHEN saving_pct > 10 THEN 'medium'
            WHEN saving_pct > 0 THEN 'low' WHEN saving_pct <= 0 THEN 'none' END AS saving_zone,
       (o.avg_transit_days - p.avg_transit_days)::DECIMAL(6, 1) AS saving_days,
       o.distance_eca_nm::BIGINT - p.distance_eca_nm AS saving_eca
FROM route_economics p JOIN route_economics o USING (corridor_id, origin_port, dest_port)
WHERE p.route = 'polar' AND o.route <> 'polar'
