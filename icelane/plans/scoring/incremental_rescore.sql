WITH loaded AS MATERIALIZED ${cargo_load}, changed AS (
    SELECT corridor_id, year, cargo_type, route, volume_mt FROM loaded
    EXCEPT
    SELECT corridor_id, year, cargo_type, route, volume_mt FROM shipping_stats
), rescored AS (
    WITH shipping_stats AS (SELECT * FROM loaded) SELECT * FROM ${composite_index}
)
SELECT corridor_id, year,
       scored.potential AS potential_before, rescored.potential AS potential_after
FROM ${composite_index} scored JOIN rescored USING (corridor_id, year)
WHERE corridor_id IN (SELECT corridor_id FROM changed WHERE year BETWEEN 2014 AND 2024)
