WITH normals AS (
    SELECT region, month, avg(extent_mkm2) AS mean, stddev_samp(extent_mkm2) AS deviation
    FROM ice_extent
    WHERE year BETWEEN 2014 AND 2023
    GROUP BY region, month
    HAVING count(extent_mkm2) >= 8 AND count(DISTINCT extent_mkm2) > 1
)
SELECT file_id, region, year, month, extent AS extent_mkm2, (extent - mean) / deviation AS z_score
FROM ${ice_records} JOIN normals USING (region, month)
WHERE year >= 2024 AND z_score NOT BETWEEN -2 AND 2
