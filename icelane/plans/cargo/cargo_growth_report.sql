WITH steps AS (
    SELECT corridor_id, year, lag(year) OVER own AS previous_year, volume_mt,
           (volume_mt / nullif(lag(volume_mt) OVER own, 0) - 1) * 100 AS growth_pct
    FROM ${scored_cargo}
    WINDOW own AS (PARTITION BY corridor_id ORDER BY year)
)
SELECT *, growth_pct >= 0 AS is_growing FROM steps WHERE growth_pct IS NOT NULL
