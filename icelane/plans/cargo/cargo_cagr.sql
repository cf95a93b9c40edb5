SELECT corridor_id, min(year) AS first_year, max(year) AS last_year,
       first(volume_mt ORDER BY year) AS first_volume, last(volume_mt ORDER BY year) AS last_volume,
       CASE WHEN first_year < last_year AND last_volume / nullif(first_volume, 0) >= 0
            THEN ((last_volume / first_volume) ^ (1 / (last_year::BIGINT - first_year)) - 1) * 100
       END AS cagr_pct
FROM ${scored_cargo}
GROUP BY corridor_id
