WITH fed AS ${ice_winners}
SELECT region, year, month, fed.extent_mkm2, fed.anomaly_mkm2,
       CASE WHEN old.region IS NULL THEN 'ice feed v4' ELSE old.source END AS source,
       TIMESTAMP '2025-04-01' AS loaded_at
FROM fed LEFT JOIN ice_extent old USING (region, year, month)
UNION ALL
SELECT region, year, month, extent_mkm2, anomaly_mkm2, source, loaded_at
FROM ice_extent ANTI JOIN fed USING (region, year, month)
