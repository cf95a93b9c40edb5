WITH spine AS (
    SELECT corridor_id, year, route_index, unnest(range(greatest(year, 2016), 2025))::INT AS edition
    FROM ${route_index}
), inputs AS (
    SELECT spine.*, mean_extent AS ice, packages::BIGINT AS packages,
           (volume_mt - min(volume_mt) OVER own)::DOUBLE AS rise,
           count(i.year) OVER own > 0 AS has_ice,
           count(c.year) OVER own > 0 AS has_cargo,
           count(s.year) OVER own > 0 AS has_sanctions
    FROM spine
    JOIN corridors USING (corridor_id)
    LEFT JOIN ${ice_years} i USING (region, year)
    LEFT JOIN ${scored_cargo} c USING (corridor_id, year)
    LEFT JOIN sanction_counts s USING (corridor_id, year)
    WINDOW own AS (PARTITION BY corridor_id, edition)
), indices AS (
    SELECT corridor_id, edition, year, route_index,
           CASE WHEN NOT has_ice THEN 0.5 WHEN ice IS NOT NULL THEN coalesce(
               (max(ice) OVER own - ice) / nullif(max(ice) OVER own - min(ice) OVER own, 0), 0.5)
           END AS ice_index,
           CASE WHEN NOT has_cargo THEN 0.5 ELSE
               1 / (1 + exp((avg(rise) OVER own - rise) / nullif(stddev_pop(rise) OVER own, 0)))
           END AS trade_index,
           CASE WHEN NOT has_sanctions THEN 0.5 WHEN packages IS NOT NULL THEN coalesce(
               (max(packages) OVER own - packages)
                   / nullif(max(packages) OVER own - min(packages) OVER own, 0), 1)
           END AS geo_risk
    FROM inputs
    WINDOW own AS (PARTITION BY corridor_id, edition)
), scores AS (
    SELECT corridor_id, edition, year,
           0.30 * coalesce(ice_index, median(ice_index) OVER own)
           + 0.25 * coalesce(trade_index, median(trade_index) OVER own)
           + 0.25 * route_index
           + 0.20 * coalesce(geo_risk, median(geo_risk) OVER own) AS potential
    FROM indices
    WINDOW own AS (PARTITION BY corridor_id, edition)
)
SELECT scores.*, final.potential - scores.potential AS revision
FROM scores JOIN ${composite_index} final USING (corridor_id, year)
