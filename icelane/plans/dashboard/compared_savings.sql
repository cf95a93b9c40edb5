-- The rows of a relation `maxima` with their saving, rounded half away from zero in whole numbers.
WITH differences AS (
    SELECT *, dist_current_nm::BIGINT - dist_polar_nm AS saved,
           nullif(dist_current_nm::BIGINT, 0) AS base
    FROM maxima
)
SELECT * EXCLUDE (saved, base),
       (sign(saved) * sign(base) * ((2000 * abs(saved) + abs(base)) // (2 * abs(base))) * 0.1)
           ::DECIMAL(14, 1) AS saving_pct
FROM differences
