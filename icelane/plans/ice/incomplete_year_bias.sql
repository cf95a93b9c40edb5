WITH normals AS (
    SELECT region, month, baseline_mkm2 - avg(baseline_mkm2) OVER (PARTITION BY region) AS excess
    FROM ${seasonal_baseline}
    QUALIFY count(*) OVER (PARTITION BY region) = 12
)
SELECT region, year, count(*) AS n_months, avg(extent_mkm2) AS mean_extent, avg(excess) AS bias,
       avg(extent_mkm2 - excess) AS adjusted_extent
FROM ice_extent JOIN normals USING (region, month)
WHERE extent_mkm2 IS NOT NULL
GROUP BY region, year
HAVING n_months < 12
