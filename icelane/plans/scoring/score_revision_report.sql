WITH compared AS (
    SELECT corridor_id, year, fresh.potential::DECIMAL(18, 10)::DECIMAL(6, 4) AS new_potential,
           stored.potential AS stored_potential,
           IF(stored.corridor_id IS NULL, 'add', 'change') AS action
    FROM ${composite_index} fresh LEFT JOIN ${current_scores} stored USING (corridor_id, year)
)
SELECT *, (new_potential - stored_potential)::DECIMAL(7, 4) AS change,
       CASE WHEN new_potential > 0.67 THEN 'high' WHEN new_potential > 0.33 THEN 'medium'
            WHEN new_potential <= 0.33 THEN 'low' END AS new_band,
       CASE WHEN stored_potential > 0.67 THEN 'high' WHEN stored_potential > 0.33 THEN 'medium'
            WHEN stored_potential <= 0.33 THEN 'low' END AS stored_band
FROM compared
WHERE action = 'add' OR new_potential IS DISTINCT FROM stored_potential
