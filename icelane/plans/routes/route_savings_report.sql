WITH rounded AS (
    SELECT *, (2000 * abs(saved_nm) + abs(other_nm)) // nullif(2 * abs(other_nm), 0) AS tenths
    FROM ${pairings}
)
SELECT polar_leg_id, other_leg_id, corridor_id, origin_port || ' → ' || dest_port AS label,
       saving_pct, saving_days, saving_zone,
       CASE WHEN saving_days > 5 THEN 'high' WHEN saving_days > 0 THEN 'low'
            WHEN saving_days <= 0 THEN 'none' END AS days_band,
       CASE WHEN saving_pct < 0 AND tenths > 0 THEN '-' ELSE '+' END
           || tenths // 10 || '.' || tenths % 10 || '%' AS saving_text,
       rank() OVER (PARTITION BY corridor_id ORDER BY exact_order NULLS LAST) AS saving_order
FROM rounded
