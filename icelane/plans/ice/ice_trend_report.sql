WITH years AS (SELECT * FROM ${ice_years} WHERE n_months = 12), lines AS (
    SELECT region, regr_slope(mean_extent, year) AS slope,
           regr_intercept(mean_extent, year) AS intercept
    FROM years
    GROUP BY region
    HAVING count(mean_extent) > 1
)
SELECT region, year, mean_extent, mean_anomaly, mean_anomaly < 0 AS below_normal,
       intercept + slope * year AS fitted_extent,
       slope AS slope_per_year, 10 * slope AS slope_per_decade
FROM years LEFT JOIN lines USING (region)
