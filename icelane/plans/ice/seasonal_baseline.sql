SELECT region, month, count(*) AS n_years, avg(extent_mkm2) AS baseline_mkm2
FROM ice_extent
WHERE year BETWEEN 1981 AND 2010 AND extent_mkm2 IS NOT NULL
GROUP BY region, month
