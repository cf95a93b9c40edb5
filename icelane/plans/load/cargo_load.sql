WITH fed AS (SELECT *, 'total' AS cargo_type, 'polar' AS route FROM ${cargo_winners})
SELECT corridor_id, year, cargo_type, route, fed.volume AS volume_mt, old.vessel_count, fed.source,
       CASE WHEN old.corridor_id IS NULL THEN TIMESTAMP '2025-04-01'
            ELSE old.loaded_at END AS loaded_at
FROM fed LEFT JOIN shipping_stats old USING (corridor_id, year, cargo_type, route)
UNION ALL
SELECT corridor_id, year, cargo_type, route, volume_mt, vessel_count, source, loaded_at
FROM shipping_stats ANTI JOIN fed USING (corridor_id, year, cargo_type, route)
