SELECT region, year, month,
       extent_mkm2 - baseline_mkm2 AS anomaly, anomaly - anomaly_mkm2 AS correction
FROM ice_extent LEFT JOIN ${seasonal_baseline} USING (region, month)
