SELECT corridor_id, year, mean_extent, volume_mt
FROM ${current_scores}
JOIN corridors USING (corridor_id)
JOIN ${ice_years} USING (region, year)
JOIN ${scored_cargo} USING (corridor_id, year)
WHERE n_months = 12 AND mean_extent IS NOT NULL AND volume_mt IS NOT NULL
