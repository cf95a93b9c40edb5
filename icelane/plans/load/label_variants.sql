WITH legs AS (
    FROM route_economics UNION ALL BY NAME FROM route_archive UNION ALL BY NAME FROM route_quotes
), labels AS (
    SELECT 'region' AS kind, region AS label FROM corridors
    UNION ALL SELECT 'region', region FROM ice_extent
    UNION ALL SELECT 'region', region FROM ice_files
    UNION ALL SELECT 'cargo_type', cargo_type FROM shipping_stats
    UNION ALL SELECT 'route', route FROM shipping_stats
    UNION ALL SELECT 'route', route FROM legs
    UNION ALL SELECT 'port', port_name FROM ports
    UNION ALL SELECT 'port', origin_port FROM legs
    UNION ALL SELECT 'port', dest_port FROM legs
), spellings AS (
    SELECT kind, label, count(*) AS uses FROM labels GROUP BY kind, label
)
SELECT *, first(label) OVER alike AS usual_label, first(uses) OVER alike AS usual_uses
FROM spellings
WINDOW alike AS (
    PARTITION BY kind, lower(regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    ORDER BY uses DESC, label
)
QUALIFY label <> usual_label
