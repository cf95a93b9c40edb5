-- Each region's years. Whole numbers are divided once, so equal means come out equal.
SELECT region, year, count(*) AS n_months, count(extent_mkm2) AS n_extents,
       sum(extent_mkm2 * 10000)::BIGINT AS units,
       units / (nullif(n_extents, 0) * 10000) AS mean_extent,
       sum(anomaly_mkm2 * 10000)::BIGINT / (nullif(count(anomaly_mkm2), 0) * 10000) AS mean_anomaly
FROM ice_extent
GROUP BY region, year
