WITH cells AS (
    SELECT 'ice_extent' AS table_name, *
    FROM (SELECT COLUMNS(*) IS NULL FROM ice_extent) UNPIVOT (missing FOR column_name IN (*))
    UNION ALL
    SELECT 'shipping_stats', *
    FROM (SELECT COLUMNS(*) IS NULL FROM shipping_stats) UNPIVOT (missing FOR column_name IN (*))
    UNION ALL
    SELECT 'route_economics', *
    FROM (SELECT COLUMNS(*) IS NULL FROM route_economics) UNPIVOT (missing FOR column_name IN (*))
    UNION ALL
    SELECT 'corridor_metrics', *
    FROM (SELECT COLUMNS(*) IS NULL FROM corridor_metrics) UNPIVOT (missing FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) FILTER (missing) AS n_null, count(*) AS n_rows,
       n_null / n_rows AS null_share
FROM cells
GROUP BY table_name, column_name
HAVING n_null > 0
