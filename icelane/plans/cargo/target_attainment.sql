WITH compared AS (
    SELECT corridor_id, year,
           unnest([2024, 2030]) AS target_year, unnest([80, 150]) AS target_mt, volume_mt
    FROM ${scored_cargo}
)
SELECT *, volume_mt / target_mt AS attainment, (target_mt - volume_mt)::DECIMAL(11, 3) AS gap_mt,
       volume_mt >= target_mt AS reached
FROM compared
