WITH years AS (SELECT * FROM ${ice_years} WHERE n_extents = 12), splits AS (
    SELECT region, cut.year AS break_year,
           count(*) FILTER (y.year < cut.year) AS n_before,
           count(*) FILTER (y.year >= cut.year) AS n_after,
           avg(y.mean_extent) FILTER (y.year < cut.year) AS mean_before,
           avg(y.mean_extent) FILTER (y.year >= cut.year) AS mean_after,
           1 - (n_before * var_pop(y.units) FILTER (y.year < cut.year)
                + n_after * var_pop(y.units) FILTER (y.year >= cut.year))
               / (count(*) * var_pop(y.units)) AS explained
    FROM years cut JOIN years y USING (region)
    GROUP BY region, cut.year
    HAVING n_before >= 5 AND n_after >= 5 AND min(y.units) < max(y.units)
)
SELECT region, break_year, mean_before, mean_after, explained
FROM splits
QUALIFY row_number() OVER (PARTITION BY region ORDER BY round(explained, 11) DESC, break_year) = 1
