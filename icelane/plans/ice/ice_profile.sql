SELECT region, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (extent_mkm2 IS NULL) AS null_extents,
       count(*) FILTER (anomaly_mkm2 IS NULL) AS null_anomalies,
       count(DISTINCT year) FILTER (n_months = 12) AS complete_years
FROM ice_extent JOIN ${ice_years} USING (region, year)
GROUP BY region
