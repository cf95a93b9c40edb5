SELECT year, month, region, extent AS extent_mkm2, 'ice feed v4' AS source, anomaly AS anomaly_mkm2
FROM ${ice_records}
