WITH shocks AS (
    SELECT b.corridor_id, b.year AS shock_year, b.packages::BIGINT - a.packages AS packages_added
    FROM sanction_counts a
    JOIN sanction_counts b ON a.corridor_id = b.corridor_id AND a.year::BIGINT + 1 = b.year
    WHERE b.packages > a.packages
    QUALIFY row_number() OVER (PARTITION BY b.corridor_id ORDER BY packages_added DESC, b.year) = 1
), scores AS (
    SELECT corridor_id,
           avg(potential) FILTER (year::BIGINT - shock_year IN (-3, -2, -1)) AS potential_before,
           avg(potential) FILTER (year::BIGINT - shock_year IN (0, 1, 2)) AS potential_after
    FROM shocks JOIN ${current_scores} USING (corridor_id)
    GROUP BY corridor_id
), volumes AS (
    SELECT corridor_id,
           avg(volume_mt) FILTER (year::BIGINT - shock_year IN (-3, -2, -1)) AS volume_before,
           avg(volume_mt) FILTER (year::BIGINT - shock_year IN (0, 1, 2)) AS volume_after
    FROM shocks JOIN ${scored_cargo} USING (corridor_id)
    GROUP BY corridor_id
)
SELECT * FROM shocks LEFT JOIN scores USING (corridor_id) LEFT JOIN volumes USING (corridor_id)
