SELECT corridor_id, year, packages, packages > 1 AS escalated, geo_risk, potential
FROM ${current_scores} LEFT JOIN sanction_counts USING (corridor_id, year)
