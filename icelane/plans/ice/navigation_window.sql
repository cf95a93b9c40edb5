WITH normals AS (
    SELECT region, sum(extent_mkm2) AS total, count(*) AS n
    FROM ice_extent
    WHERE year BETWEEN 1981 AND 2010 AND extent_mkm2 IS NOT NULL
    GROUP BY region
), open_months AS (
    SELECT region, year, month,
           month - row_number() OVER (PARTITION BY region, year ORDER BY month) AS run
    FROM ice_extent JOIN normals USING (region)
    WHERE extent_mkm2 * n * 4 < total * 3
), runs AS (
    SELECT region, year, min(month) AS start, count(*) AS size
    FROM open_months
    GROUP BY region, year, run
)
SELECT region, year, coalesce(sum(size), 0)::INT AS open_months,
       coalesce(max(size), 0)::INT AS window_months,
       first(start ORDER BY size DESC, start) AS window_start
FROM ${ice_years} JOIN normals USING (region) LEFT JOIN runs USING (region, year)
WHERE n_extents = 12
GROUP BY region, year
