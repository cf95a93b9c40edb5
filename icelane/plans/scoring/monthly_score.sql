WITH months AS (
    SELECT region, year, month,
           coalesce((max(extent_mkm2) OVER own - extent_mkm2)
               / nullif(max(extent_mkm2) OVER own - min(extent_mkm2) OVER own, 0), 0.5) AS ice
    FROM ice_extent
    WHERE year BETWEEN 2014 AND 2024 AND extent_mkm2 IS NOT NULL
    WINDOW own AS (PARTITION BY region)
), sums AS (
    SELECT corridor_id, year, months.month, ice,
           0.30 * ice + 0.25 * trade_index + 0.25 * route_index + 0.20 * geo_risk AS total
    FROM ${current_scores} JOIN corridors USING (corridor_id) JOIN months USING (region, year)
)
SELECT corridor_id, year, month, ice AS ice_index,
       CASE WHEN total < 0 THEN 0 WHEN total > 1 THEN 1 ELSE total END AS potential
FROM sums
