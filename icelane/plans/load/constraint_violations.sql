WITH cargo AS (
    SELECT count(*) FILTER (corridor_id IS NULL) AS corridor_id_not_null,
           count(*) FILTER (year IS NULL) AS year_not_null,
           count(*) FILTER (
               NOT isnan(volume_mt) AND try_cast(volume_mt::VARCHAR AS DECIMAL(10, 3)) IS NULL
           ) AS volume_mt_range,
           count(*) - count(DISTINCT (corridor_id, year)) AS unique_key
    FROM cargo_reports
), quotes AS (
    SELECT count(*) FILTER (corridor_id IS NULL) AS corridor_id_not_null,
           count(*) FILTER (route IS NULL) AS route_not_null,
           count(*) FILTER (length(route) > 30) AS route_length,
           count(*) FILTER (length(origin_port) > 100) AS origin_port_length,
           count(*) FILTER (length(dest_port) > 100) AS dest_port_length,
           count(*) FILTER (
               NOT isnan(avg_transit_days)
               AND try_cast(avg_transit_days::VARCHAR AS DECIMAL(5, 1)) IS NULL
           ) AS avg_transit_days_range
    FROM route_quotes
), scores AS (
    SELECT count(*) FILTER (month < 1 OR month > 12) AS month_range,
           count(*) - count(DISTINCT (corridor_id, year, month)) AS unique_key
    FROM corridor_metrics
)
SELECT 'cargo_reports' AS table_name, * FROM cargo UNPIVOT (violations FOR rule IN (*))
UNION ALL
SELECT 'route_quotes', * FROM quotes UNPIVOT (violations FOR rule IN (*))
UNION ALL
SELECT 'corridor_metrics', * FROM scores UNPIVOT (violations FOR rule IN (*))
