-- The record that is stored for each region, year and month.
SELECT region, year, month, extent_mkm2, anomaly_mkm2, file_id
FROM ${ice_records}
WHERE wins AND length(region) <= 50
