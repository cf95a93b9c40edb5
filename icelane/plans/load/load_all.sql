WITH counts AS (
    SELECT 'ice_extent' AS table_name, (SELECT count(*) FROM ice_extent) AS rows_before,
           count(*) - count(old.year) AS rows_inserted, count(old.year) AS rows_matched,
           0::BIGINT AS rows_deleted
    FROM ${ice_winners} LEFT JOIN ice_extent old USING (region, year, month)
    UNION ALL
    SELECT 'shipping_stats', (SELECT count(*) FROM shipping_stats),
           count(*) - count(old.year), count(old.year), 0
    FROM ${cargo_winners} LEFT JOIN ${scored_cargo} old USING (corridor_id, year)
    UNION ALL
    SELECT 'route_economics', count(*), (SELECT count(*) FROM ${routes_load}), 0, count(*)
    FROM route_economics
)
SELECT *, rows_before + rows_inserted - rows_deleted AS rows_after FROM counts
