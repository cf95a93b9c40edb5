SELECT region, since || '-' || until AS era, month,
       count(extent_mkm2) AS n_values, avg(extent_mkm2) AS mean_extent
FROM ice_extent
JOIN (VALUES (1979, 1999), (2000, 2011), (2012, 2024)) eras(since, until)
  ON year BETWEEN since AND until
GROUP BY region, era, month
