WITH years AS (SELECT * FROM ${scored_cargo} WHERE volume_mt IS NOT NULL), peaks AS (
    SELECT corridor_id, peak.year AS peak_year, peak.volume_mt AS peak_mt,
           min(y.year) FILTER (y.year > peak.year AND y.volume_mt >= peak.volume_mt) AS recovered
    FROM years peak JOIN years y USING (corridor_id)
    WHERE peak.volume_mt > 0
    GROUP BY corridor_id, peak.year, peak.volume_mt
    HAVING peak.volume_mt = max(y.volume_mt) FILTER (y.year <= peak.year)
)
SELECT corridor_id, peak_year, peak_mt, first(year ORDER BY volume_mt, year) AS trough_year,
       (min(volume_mt) / peak_mt - 1) * 100 AS depth_pct, recovered AS recovered_year
FROM peaks JOIN years USING (corridor_id)
WHERE year > peak_year AND (recovered IS NULL OR year < recovered)
GROUP BY corridor_id, peak_year, peak_mt, recovered
