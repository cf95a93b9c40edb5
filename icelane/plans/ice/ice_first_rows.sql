SELECT region, row_number() OVER (PARTITION BY region ORDER BY year, month)::INT AS place,
       year, month, extent_mkm2, anomaly_mkm2
FROM ice_extent
QUALIFY place <= 10
