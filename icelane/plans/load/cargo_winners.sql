-- The accepted report that counts for each corridor and year.
SELECT corridor_id, year, source,
       try_cast(volume_mt::VARCHAR AS DECIMAL(10, 3)) AS volume
FROM cargo_reports
WHERE corridor_id IS NOT NULL AND year IS NOT NULL
  AND (volume IS NOT NULL OR volume_mt IS NULL OR isnan(volume_mt))
QUALIFY row_number() OVER (
    PARTITION BY corridor_id, year ORDER BY reported_at DESC, report_id DESC
) = 1
