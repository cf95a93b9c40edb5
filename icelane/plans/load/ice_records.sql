-- Every valid line with its anomaly, unrounded and as stored. Units are 1e-12 million km2.
WITH valid AS (
    SELECT file_id, line_no, region, fetched_at, year, file_name[3:4]::INT AS month,
           extent_text::DOUBLE AS extent,
           (try_cast(extent_text AS DECIMAL(24, 12)) * 1000000000000)::HUGEINT AS units
    FROM ${ice_judged_lines} JOIN ice_files USING (file_id)
    WHERE reason IS NULL
), normals AS (
    SELECT file_id, count(*) AS n, sum(units) AS total
    FROM valid WHERE year BETWEEN 1981 AND 2010 GROUP BY file_id
)
SELECT file_id, region, year, month, extent,
       (units * n - total) / n / 1e12 AS anomaly,
       (((units + 50000000) // 100000000)::BIGINT * 0.0001)::DECIMAL(8, 4) AS extent_mkm2,
       ((sign(units * n - total)
           * ((abs(units * n - total) + n * 50000000) // (n * 100000000)))::BIGINT
           * 0.0001)::DECIMAL(8, 4) AS anomaly_mkm2,
       row_number() OVER (
           PARTITION BY region, year, month ORDER BY fetched_at DESC, file_id DESC, line_no DESC
       ) = 1 AS wins
FROM valid LEFT JOIN normals USING (file_id)
